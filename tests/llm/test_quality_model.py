"""The quality classifier on made-up good and bad texts."""

import random

import numpy as np
import pytest

from geopush.llm import quality_model


def texts(seed, n):
    """Made-up sentences, every third one spoilt by symbols, capitals or one word said again and again."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = ["".join(rng.choices("aeioubcdrst", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 80))]
        kind = i % 9
        if kind == 0:
            words = [w + "$$$" for w in words]
        elif kind == 3:
            words = [w.upper() + "!!" for w in words]
        elif kind == 6:
            words = [w for w in words for _ in range(6)]
        out.append((" ".join(words), int(i % 3 > 0)))
    return out


@pytest.fixture(scope="module")
def model(spark):
    return quality_model.fit_quality(spark.createDataFrame([*texts(1, 600), (None, 1), ("", 0), ("no label", None)], "text string, quality int").repartition(3))


def test_held_out_texts_are_told_apart(spark, model):
    rows = [(i, t, q, "kept") for i, (t, q) in enumerate(texts(2, 300))]
    scored = quality_model.score_quality(spark.createDataFrame(rows, "doc_id long, text string, quality int, score string"), model).collect()
    right = [(r["score"] >= 0.5) == (r["quality"] == 1) for r in scored]
    assert len(scored) == 300 and sum(right) > 285
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_null_empty_and_long_texts_have_scores(spark, model):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "a"), (4, "long words " * 50_000), (4, "a")], "doc_id long, text string")
    scored = [r["score"] for r in quality_model.score_quality(rows, model).orderBy("doc_id", "text").collect()]
    assert len(scored) == 5 and all(0 <= s <= 1 for s in scored)
    assert scored[0] == scored[1]
    assert quality_model.score_quality(rows.limit(0), model).collect() == []


def test_the_model_does_not_depend_on_the_order_of_rows(spark):
    rows = spark.createDataFrame(texts(3, 120), "text string, quality int")
    one, two = quality_model.fit_quality(rows.repartition(1)), quality_model.fit_quality(rows.repartition(5, "text"))
    assert np.array_equal(one.weights, two.weights) and one.offset == two.offset


def test_one_class_gives_its_share(spark):
    for n, least, most in ((0, 0.4, 0.6), (9, 0.85, 1.0)):
        rows = spark.createDataFrame([("fine words", 1)] * n, "text string, quality int")
        model = quality_model.fit_quality(rows)
        scored = quality_model.score_quality(spark.createDataFrame([(1, "any")], "doc_id long, text string"), model).first()
        assert least <= scored["score"] <= most


def test_each_feature_is_taken_once():
    features = np.array([5, 7, 5, 5, 9, 7])
    assert sorted(quality_model._distinct(features).tolist()) == [5, 7, 9]

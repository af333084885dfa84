"""The cleaning pipeline and its stages on made-up documents with repeated rows and clashing columns."""

import random

import pytest

import corpus_pipeline
from geopush.llm import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxic_score string, n_words int, n_removed int, passes boolean, whole_text string, symbol_share double, block string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n))
    near = prose(100)
    texts = [None, "", "one", prose(60), near, f"{near} end", near, prose(5000), "same words " * 40]
    rows = [(i, t, "en", None, len(t or ""), "own", 7, 8, False, "kept", 0.5, "b") for i, t in enumerate(texts)]
    folder = tmp_path_factory.mktemp("tables")
    # document 3 stands there three times
    spark.createDataFrame([*rows, rows[3], rows[3]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(8)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), texts


def test_stages_keep_columns_and_lose_no_text(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        # each stage gets rows of its own, so that no lazy plan is run again
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), SCHEMA)
        rows = docs.collect()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        assert {tuple(r)[5:] for r in rows} == {("own", 7, 8, False, "kept", 0.5, "b")}, name
    left = sorted((r["doc_id"], r["text"] or "") for r in rows)
    assert left == [(0, ""), (1, ""), (2, "one"), (3, texts[3]), (4, texts[4]), (7, texts[7])]


def test_quality_measures_each_text_once(spark, tables, monkeypatch):
    folder, texts = tables
    measure, measured = corpus_pipeline.quality.measure_texts, []
    monkeypatch.setattr(corpus_pipeline.quality, "measure_texts", lambda rows: measured.append(rows.count()) or measure(rows))
    corpus_pipeline.drop_low_quality(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()
    assert measured == [len(texts) + 2]


def test_the_whole_pipeline_packs_what_is_left(spark, tables):
    folder, _ = tables
    placed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in placed} == {0, 1, 2, 3, 4, 7}
    assert len({(r["doc_id"], r["start"]) for r in placed}) == len(placed)


def test_no_documents(spark, tables, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_words_made_by_swapping_letters_have_different_hashes():
    # each step appends the word with its letters swapped, which sums modulo a power of two cannot tell apart
    one, two = "a", "b"
    for _ in range(11):
        one, two = one + two, two + one
        assert len(set(words.split_words(words.pa.array([one, two], words.pa.large_string())).hashes.tolist())) == 2


def test_equal_words_have_equal_hashes_anywhere():
    text = "word other word\nword Word " + "x" * 5000 + " word"
    found = words.split_words(words.pa.array(["", text, None, "word"], words.pa.large_string()).fill_null(""), fold_case=True)
    assert len(found.hashes) == 8 and len({found.hashes[i] for i in (0, 2, 3, 4, 6, 7)}) == 1 and len(set(found.hashes.tolist())) == 3

"""The training-data operators against brute force, round trips and known answers, on small made-up rows."""

import collections
import os
import random

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from geopush.llm import byte_bpe, chat, language_model, licenses, neighbours, packing, quality, similarity_join, substrings, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCUMENTS = "doc_id bigint, text string, block string"  # one column is named like an internal one


@pytest.fixture(scope="module")
def words():
    return byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def marked():
    return chat.chat_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def sequence_text(sequence, vocabulary):
    return vocabulary.decode(np.array(sequence["ids"]), np.array([0, len(sequence["ids"])]))[0].tobytes().decode()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice("abcdefghij") + rng.choice("xyz") * rng.randint(1, 3) for _ in range(n))
    shared = prose(50)
    near = prose(120)
    made = [None, "", " \n", "one", f"{prose(30)}\n{shared} {prose(9)}", f"{shared}\t{prose(40)}", near, near + " end", near, prose(3000)]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], DOCUMENTS)


def test_encoding_equals_tiktoken_and_decodes(spark, docs, texts, words):
    pieces = [words.data[a:b].tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})
    odd = {100: "don't 've'll  x\n\n y　z aaaa½é😀 " * 3, 101: "a" * 3000, 102: "'s", 103: "  "}
    rows = docs.union(spark.createDataFrame([(i, t, None) for i, t in odd.items()], DOCUMENTS))
    encoded = byte_bpe.encode_texts(rows, words)
    decoded = byte_bpe.decode_ids(encoded, words).collect()
    for r in encoded.collect():
        assert r["ids"] == expected.encode_ordinary((texts | odd)[r["doc_id"]] or "")
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in decoded} == {i: t or "" for i, t in (texts | odd).items()}


def test_repeated_passages_equal_brute_force(docs, texts):
    split = {i: (t or "").split() for i, t in texts.items()}
    seen = collections.Counter(tuple(w[i : i + 35]) for w in split.values() for i in range(len(w) - 34))
    for r in substrings.remove_repeated_passages(docs).collect():
        own = split[r["doc_id"]]
        gone = {i + k for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for k in range(35)}
        assert r["text"].split() == [w for i, w in enumerate(own) if i not in gone]
        assert (r["n_words"], r["n_removed"], r["block"]) == (len(own), len(gone), "x")


def test_similar_texts_form_groups_and_empty_ones_do_not(docs):
    found = {r["doc_id"]: r["component_id"] for r in similarity_join.similar_texts(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 6, 9: 9}


def test_language_model_counts_equal_brute_force(spark, docs, texts):
    from math import log10

    tokens = {i: [w.lower() for w in (t or "").split()] + [None] for i, t in texts.items()}
    counts = collections.Counter(w for i, own in tokens.items() if i % 4 for w in own)
    total, smooth = sum(counts.values()), lambda w: log10((counts[w] + 0.5) / (sum(counts.values()) + 0.5 * (len(counts) + 1)))
    scored = language_model.score_texts(docs, train=spark_column("doc_id % 4 != 0"), tune=spark_column("doc_id % 4 = 1")).collect()
    assert len(scored) == len(texts)
    for r in scored:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(sum(map(smooth, own)), rel=1e-9)


def test_language_model_probabilities(spark):
    rows = [(i, t, None) for i, t in enumerate(["a b a b", "a b", "a b b", "c", None] * 4)]
    scored = {r["doc_id"]: r for r in language_model.score_texts(spark.createDataFrame(rows, DOCUMENTS), train=spark_column("doc_id < 15"), tune=spark_column("doc_id % 3 = 0")).collect()}
    assert all(r["score"] < 0 for r in scored.values())
    assert scored[16]["n_tokens"] == 3 and scored[16]["n_known"] == 3 and scored[19]["n_tokens"] == 1
    assert scored[16]["score"] > scored[16]["base_score"]


def spark_column(text):
    from pyspark.sql import functions as F

    return F.expr(text)


def test_packing_covers_every_text_without_gaps(docs, words):
    rows = packing.pack_texts(docs, words, capacity=64).collect()
    by_sequence = collections.defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert {r["doc_id"] for r in rows} == set(range(10))
    assert len(by_sequence) <= -(-sum(r["length"] for r in rows) // 64) + 2


def test_plan_uses_up_the_histogram():
    histogram = np.bincount(np.random.default_rng(1).integers(1, 101, 5000), minlength=101)
    used = np.zeros(101, int)
    for lengths, times in packing.plan_sequences(histogram, 100):
        assert sum(lengths) <= 100
        np.add.at(used, list(lengths), times)
    assert (used == histogram).all()


def test_quality_measures_and_binomial_bound(spark, docs, texts):
    from pyspark.sql import functions as F

    for r in quality.measure_texts(docs).collect():
        own = (texts[r["doc_id"]] or "").split()
        seen = collections.Counter(zip(own, own[1:], own[2:]))
        repeated = {i + k for i in range(len(own) - 2) if seen[tuple(own[i : i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(own), sum(map(len, own)), len(repeated))
    tail = spark.range(1).select(quality.binomial_tail(F.lit(3), F.lit(400), 0.02)).first()[0]
    from math import comb

    assert tail == pytest.approx(sum(comb(400, k) * 0.02**k * 0.98 ** (400 - k) for k in range(4)), rel=1e-6)


def test_quality_stage_covers_languages_with_few_labels(spark, tmp_path):
    # made-up texts: clean ones, one full of symbols and one that repeats itself
    clean = "these few words say one thing only"
    rows = [(i, "en" if i < 2000 else "de", clean) for i in range(2020)]
    rows += [(3000, "de", "a # b $ c % d & e"), (3001, "de", "one two three " * 9), (3002, "fi", clean), (3003, "fi", "epäjärjestelmällisyys"), (3004, None, "# $ %")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    for name, labelled in (("none", 0), ("some", 2020)):
        labels = spark.createDataFrame([(i, 1) for i in range(labelled)], "doc_id bigint, quality int")
        labels.write.parquet(str(tmp_path / name / "labels.parquet"))
    dropped = lambda name: {r[0] for r in rows} - {r["doc_id"] for r in corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path / name)).collect()}
    assert dropped("none") == {3001}
    assert dropped("some") == {3000, 3001, 3004}


def test_neutral_mentions_of_a_group_do_not_count_as_toxic(spark):
    # made-up labelled sentences in which toxic ones mention one group more often
    rows = [(f"you are a {w} said {g}", 1) for w in ("moron", "idiot") for g in ("muslims", "muslims", "muslims", "christians")] * 5
    rows += [(f"the {w} was visited by {g}", 0) for w in ("house", "garden") for g in ("christians", "jews", "friends", "muslims")] * 5
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    test = spark.createDataFrame([("muslims at the garden",), ("christians at the garden",), ("what a moron",), (None,)], "text string")
    neutral, other, toxic, empty = [r["score"] for r in toxicity.score_toxicity(test, model).collect()]
    assert toxic > 0.5 > max(neutral, other) and abs(neutral - other) < 0.05 and 0 <= empty <= 1


def test_licence_phrases_and_notices(spark):
    rows = [(1, "x\nReleased under the MIT License. mit license", None), (2, f"a\n{dict(licenses.TEMPLATES)['bsd']}", None), (3, None, None), (4, "mit\nlicenses", None)]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["base_labels"]) == (2, 4, 6, "mit")
    assert (found[2]["n_base"], found[2]["base_labels"], found[2]["labels"]) == (0, "", "bsd")
    assert found[3]["n_words"] == 0 and found[4]["labels"] == "" and found[4]["first_word"] is None


def test_licence_notices_run_over_line_breaks(spark):
    notices = dict(licenses.TEMPLATES)
    wrap = lambda notice, lead: "\n".join(lead + " ".join(notice.split()[i : i + 6]) for i in range(0, len(notice.split()), 6))
    half = len(notices["bsd"]) // 2
    apart = "\n".join(f"{w} and so on for many more words" for w in notices["mpl"].split())
    made = [wrap(notices["bsd"], " * "), "x = 1\n" + wrap(notices["mpl"], "rem "), notices["bsd"][:half], notices["bsd"][half:], apart]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame([(i, t, None) for i, t in enumerate(made)], DOCUMENTS).coalesce(1)).collect()}
    assert [found[i]["labels"] for i in range(5)] == ["bsd", "mpl", "", "", ""]
    assert [found[i]["score"] for i in range(5)] == [1, 1, 0, 0, 0]


def test_word_runs_equal_brute_force():
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(list("abcdefgh"), n)) for n in rng.integers(0, 60, 300)]
    templates = (("one", "a b c d e a"), ("two", "c d e f g h a b"))
    split = licenses.split_words(licenses.pa.array(texts, licenses.pa.large_string()))
    words = np.unique(split.hashes)
    index = licenses.TemplateIndex(templates, words, np.arange(len(words)), 0.8)
    found = {(t, k): share for t, k, share in index.runs(split, np.repeat(np.arange(300), np.diff(split.bounds)))}
    expected = {}
    for t, text in enumerate(texts):
        for k, (_, notice) in enumerate(templates):
            own, width = set(notice.split()), -(-len(notice.split()) * 5 // 4)
            best = max((len(own & set(text.split()[i : i + width])) for i in range(len(text.split()))), default=0)
            if best >= 0.8 * len(own):
                expected[t, k] = best / len(own)
    assert found == expected and 0 < len(found) < 600


def test_conversations_are_merged_and_read_back(spark, marked):
    # made-up turns, some holding the template's own control strings
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|end|>yes\\"), (2, 0, "user", "hi"), (2, 1, "assistant", "</s>[INST] <\\|text|>"), (3, 0, None, None)]
    sequences = chat.merge_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), marked)
    assert sum(sequence_text(r, marked).count("hi") for r in sequences.collect()) == 1
    back = {r["conv_id"]: [(t["role"], t["text"]) for t in r["turns"]] for r in chat.read_conversations(sequences, marked).collect()}
    assert back == {1: [("user", "hi"), ("assistant", "<|end|>yes\\")], 2: [("user", "hi"), ("assistant", "</s>[INST] <\\|text|>")], 3: [("", "")]}


def test_crowded_conversations_share_later_turns(spark, marked):
    # made-up turns: all begin alike, ten share six turns each, some say no more than the first
    rows = [(c, t, "user", "start" if t == 0 else f"group {c // 10} turn {t}" if t < 6 else f"own {c}") for c in range(200) for t in range(7)]
    rows += [(c, 0, "user", "start") for c in range(200, 260)]
    sequences = chat.merge_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), marked, tree_size=20)
    made = sequences.collect()
    whole = "".join(sequence_text(r, marked) for r in made)
    assert all(whole.count(f"group {g} turn {t}<") == 1 for g in range(20) for t in range(1, 6))
    assert 5 <= len(made) == whole.count("start") <= 13
    back = {r["conv_id"]: [t["text"] for t in r["turns"]] for r in chat.read_conversations(sequences, marked).collect()}
    assert back == {c: [r[3] for r in rows if r[0] == c] for c in range(260)}


@pytest.mark.parametrize("max_tokens", [60, 16_384])
def test_tokens_attend_to_their_own_conversation(spark, marked, max_tokens):
    # made-up turns: each conversation must be what its last turn and the intervals before it hold, in order
    rng = random.Random(4)
    rows = [(c, t, ("user", "assistant")[t % 2], f"turn {rng.randint(0, 2)} é" if t else "") for c in range(40) for t in range(rng.randint(1, 6))]
    rows += [(90, t, "assistant", "word " * 50) for t in range(2)] + [(91, 0, "", None), (92, 0, None, "")]
    own = collections.defaultdict(list)
    for c, _, role, text in rows:
        own[c].append(f"<|turn|>{role or ''}<|text|>{text or ''}<|end|>")
    made = chat.merge_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), marked, max_tokens=max_tokens).collect()
    found = {}
    for r in made:
        assert len(r["ids"]) <= max_tokens or len(r["conversations"]) == 1
        for c in r["conversations"]:
            last = r["turns"][c["last_turn"]]
            at = [i for a in [*last["ancestors"], last] for i in range(a["start"], a["end"])]
            assert [r["positions"][i] for i in at] == list(range(len(at)))
            found[c["conv_id"]] = marked.decode(np.array([r["ids"][i] for i in at]), np.array([0, len(at)]))[0].tobytes().decode()
    assert found == {c: "".join(turns) for c, turns in own.items()}
    assert sum(len(r["conversations"]) for r in made) == len(own)


def test_no_conversations_give_no_sequences(spark, marked):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat.read_conversations(chat.merge_conversations(none, marked), marked).count() == 0


def test_graph_search_finds_the_nearest(spark):
    points = np.random.default_rng(5).normal(size=(1500, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9000, None), (9001, [0.0] * 16), (9002, points[0].tolist())]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = collections.defaultdict(set)
    for r in neighbours.search(neighbours.build_index(vectors, copies=6, shard_size=800), vectors.where("vec_id % 50 = 0"), k=5).collect():
        found[r["query_id"]].add(r["vec_id"])
    unit = np.vstack([points, points[:1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, hits = np.append(np.arange(1500), 9002), 0
    for q in range(0, 1500, 50):
        near = np.argsort(-(unit @ unit[q]))
        hits += len(found[q] & {int(ids[i]) for i in [j for j in near if ids[j] != q][:5]})
    assert hits >= 0.9 * 150


def test_cosines_of_very_large_and_small_vectors(spark):
    made = [[1.0, 0.0, 1.0], [1e-200, 0.0, 1e-200], [1e200, 1e200, 1e200], [5e-324, 0.0, 0.0], [1.7e308, 0.0, 1.7e308], [-3.0, 0.0, -3.0]]
    vectors = neighbours.usable(spark.createDataFrame(list(enumerate(made)), "vec_id bigint, embedding array<double>"))
    found = {(r["query_id"], r["vec_id"]): r["score"] for r in neighbours.search(neighbours.build_index(vectors, copies=6), vectors, k=5).collect()}
    direction = {i: np.array(v) / max(map(abs, v)) for i, v in enumerate(made)}
    assert len(found) == 30
    for (a, b), score in found.items():
        own, other = direction[a], direction[b]
        assert score == pytest.approx(own @ other / np.linalg.norm(own) / np.linalg.norm(other), abs=1e-12)


def test_empty_tables(spark, words):
    none = spark.createDataFrame([], DOCUMENTS)
    assert substrings.remove_repeated_passages(none).count() == 0
    assert similarity_join.similar_texts(none).count() == 0
    assert packing.pack_texts(none, words).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert language_model.score_texts(none, train=spark_column("true"), tune=spark_column("false")).count() == 0

"""Token alignment compared with a plain walk over both tokenizers' tokens, on made-up texts."""

import collections
import hashlib
import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from geopush.llm import alignment

TEXTS = [
    None, "", " ", "  x", "a ", "one two", "one two", "one  two\n\n  three \t", "héllo wörld, naïve café 漢字かな交じり文 😀👍🏽 ᚠᛇ",
    "x　y  z   w", "<s> </s> <|endoftext|> <unk>", "keeps▁marks", "▁", "don't we'll 12345 67", "ｆｕｌｌ é ́ \x00 \x1c a",
    "aaaaaaaaaa" * 300, "\n", "\r\n a\r\n", "the cat " * 400,
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def walk(texts, paths):
    """What every text should give, from the libraries' ids alone."""
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    letters = alignment.byte_letters()
    own = {i: bytes(letters.get(c, 0) for c in t) for t, i in a.get_vocab().items()}
    other = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found, counts = {}, collections.Counter()
    for n, text in texts.items():
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        left, right = [own[i] for i in ids_a], [other(i) for i in ids_b]
        if not b"".join(left) == b"".join(right) == (" " + text if text else "").encode():
            left, right = [], []
        links, groups, i, j, at_a, at_b, part = [], [], 0, 0, 0, 0, ([], [])
        while i < len(left):
            links.append((ids_a[i], ids_b[j]))
            end_a, end_b = at_a + len(left[i]), at_b + len(right[j])
            if end_a <= end_b:
                part[0].append(str(ids_a[i]))
                i, at_a = i + 1, end_a
            if end_b <= end_a:
                part[1].append(str(ids_b[j]))
                j, at_b = j + 1, end_b
            if end_a == end_b:
                groups.append("|".join(map(",".join, part)))
                part = ([], [])
        counts.update(links)
        found[n] = (len(left), len(right), links, groups)
    best = collections.Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return {
        n: (x, y, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for n, (x, y, links, groups) in found.items()
    }


def test_alignment_equals_a_walk_over_the_tokens(spark, paths, monkeypatch):
    texts = dict(enumerate(TEXTS))
    # columns named like internal ones
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in texts.items()], "doc_id long, text string, block string, kind int").repartition(3)
    files = alignment.Tokenizers.read(*paths)
    expected = walk(texts, paths)
    assert {r[0]: tuple(r)[1:] for r in alignment.align_texts(docs, files).collect()} == expected
    digests = {r["doc_id"]: r["groups"] for r in alignment.align_texts(docs, files, digest=True).collect()}
    assert digests == {i: hashlib.sha256(e[-1].encode()).hexdigest() if e[-1] else "" for i, e in expected.items()}


def test_many_blocks_and_small_calls_give_the_same(paths, monkeypatch):
    texts = [t for t in TEXTS if t and "▁" not in t]
    tools = alignment.Aligner(alignment.Tokenizers.read(*paths))
    whole = tools.align(texts)
    for i, text in enumerate(texts):
        pieces = tools.align(tools.split(text))
        assert b"".join(pieces.groups) == whole.groups[i]
        assert pieces.sizes.sum(axis=0).tolist() == whole.sizes[i].tolist()


def test_texts_that_cannot_be_read_back_have_no_tokens(paths):
    tools = alignment.Aligner(alignment.Tokenizers.read(*paths))
    found = tools.align(["fine", "a▁b", "good"])
    assert found.sizes[1].tolist() == [0, 0, 0, 0] and found.groups[1] == b""
    assert found.sizes[[0, 2]].min() > 0 and len(found.links) == found.sizes[:, 3].sum()


def test_no_texts(spark, paths):
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in alignment.align_texts(blank, alignment.Tokenizers.read(*paths)).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 2
    docs = blank.limit(0)
    assert alignment.align_texts(docs, alignment.Tokenizers.read(*paths)).collect() == []

"""Source divergences compared with plain sums over all words, on made-up texts."""

import collections
import random
import re

import pytest

from geopush.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, share int"  # two columns are named like internal ones


def plain_sums(rows, top):
    letters = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts, texts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, *_ in rows:
        words = [w.translate(lower) for w in letters.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        texts[lang or ""].update(set(words))
    differ = lambda p, q: (p - q) ** 2 // q
    ranked = lambda values: enumerate(sorted(values, key=lambda v: (-v[1], v[0].encode())), 1)
    out = set()
    for lang, seen in texts.items():
        kept = [w for w, n in seen.items() if n >= 3]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(count, kept=kept):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 1) // (total + len(kept)) for w in kept}

        of = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), collections.Counter()))
        for s, p in of.items():
            pairs = [(o, sum(differ(p[w], q[w]) for w in kept)) for o, q in of.items() if o != s]
            terms = [(w, differ(p[w], whole[w])) for w in kept if groups[s][w] and p[w] > whole[w]]
            out |= {(lang, s, "pair", item, value, n) for n, (item, value) in ranked(pairs)}
            out |= {(lang, s, "term", item, value, n) for n, (item, value) in ranked(terms) if n <= top}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["The", "the", "tHE", "Ünder", "ünder", "naïve", "a1b", "x_y", "漢字", "rare"] + [f"w{chr(97 + i)}" for i in range(20)]
    made = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "", None]), "t", 1) for i in range(200)]
    return [*made, (200, None, "en", "only null", None, None), (201, "lonely words", "xx", "s1", None, None), (202, "lonely", "xx", "s2", None, None), made[0], made[0]]


@pytest.mark.parametrize("per_block", [(64, 16_384), (2, 3)])
def test_divergences_equal_plain_sums(spark, rows, monkeypatch, per_block):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", per_block[0])
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", per_block[1])
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), top_terms=6).collect()
    assert {tuple(r) for r in found} == plain_sums(rows, 6)
    assert len(found) == len({tuple(r) for r in found})


def test_shares_stay_exact_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    n, total, terms = 30_000_000_000, 70_000_000_001, 12_345
    row = spark.range(1).select(divergence.share(F.lit(n), F.lit(total), F.lit(terms))).first()
    assert row[0] == 1 + 10**9 * (n + 1) // (total + terms)


def test_no_texts(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []

"""How much the sources of each language differ in their words.

Every source of a language gets a smoothed share for each word, in whole
billionths so that sums do not depend on the order of addition. A source is
compared with every other source over all words, and with its language as a
whole word by word.

The comparison of sources is cut into a cube: a task owns a block of sources,
another block of sources and a block of words. Shares are copied to the cells
that need them, a cell adds up its part of the divergences, and the parts are
summed along the words. No task holds all sources or all words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopush.plans.workspace import scratch_dir

#: Runs of ASCII letters and of characters beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Shares are counted in parts of this.
WHOLE = 1_000_000_000
#: Distinct words that a task counts before it passes them on.
HELD_TERMS = 300_000
SOURCES_PER_BLOCK = 64
TERMS_PER_BLOCK = 16_384


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and texts of each word by language and source, added up as far as memory allows.

    Each language and source met also gets a row with the empty word.
    """
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter({b"": 0}), Counter({b"": 0})))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, texts) in counts.items():
            n = len(occurrences)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang], pa.string()).take(pa.array([0] * n)), pa.array([source], pa.string()).take(pa.array([0] * n)),
                 pa.array(occurrences.keys(), pa.binary()).cast(pa.string()), pa.array(occurrences.values(), pa.int64()),
                 pa.array([texts[t] for t in occurrences], pa.int64())],
                names=["lang", "source", "term", "n", "texts"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
            occurrences, texts = counts[lang, source]
            found = TERM.findall(text.as_buffer().to_pybytes().lower())
            occurrences.update(found)
            texts.update(set(found))
            if len(occurrences) > HELD_TERMS // 8 and sum(len(o) for o, _ in counts.values()) > HELD_TERMS:
                yield from rows()
    yield from rows()


def share(n: Column, total: Column, terms: Column) -> Column:
    """One more than the smoothed share of a word, in whole billionths; exact for any count."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.when(total + terms > 0, F.lit(1) + F.call_function("div", wide(n + 1) * F.lit(WHOLE).cast("decimal(10,0)"), wide(total + terms)))


def term_counts(docs: DataFrame, least_texts: int = 3, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang, source, term, n, lang_n, first``: kept words by language and source.

    A word is kept in a language where at least ``least_texts`` texts hold it;
    ``lang_n`` counts it there and ``first`` marks one row of each word. Every
    language and source also has a row with an empty word.
    """
    named = docs.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"), (text, "text"))])
    counted = named.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, texts bigint")
    # tasks have added up their own rows, so even the most frequent word has few; both steps below use this one shuffle
    dealt = counted.repartition("lang", "term")
    cells = dealt.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    word = Window.partitionBy("lang", "term")
    return (
        cells.withColumns({"all_texts": F.sum("texts").over(word), "lang_n": F.sum("n").over(word), "place": F.row_number().over(word.orderBy("source"))})
        .where((F.col("all_texts") >= least_texts) | (F.col("term") == ""))
        .select("lang", "source", "term", "n", "lang_n", ((F.col("place") == 1) & (F.col("term") != "")).alias("first"))
    )


def _group_sizes(cells: DataFrame) -> DataFrame:
    """Per language and source its number of words, beside its language's, and how many blocks each axis of the cube has."""
    groups = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("new_terms"))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("new_terms").alias("terms"), F.count("*").alias("sources"))
    sized = langs.withColumns({
        "source_blocks": F.ceil(F.col("sources") / SOURCES_PER_BLOCK).cast("int"),
        "term_blocks": F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS_PER_BLOCK)).cast("int"),
    })
    block = F.pmod(F.xxhash64("source"), F.col("source_blocks")).cast("int")
    return groups.drop("new_terms").join(sized, "lang").withColumns({"source_block": block, "absent": F.coalesce(share(F.lit(0), F.col("total"), F.col("terms")), F.lit(1))})


def _compare_cell(table: pa.Table) -> pa.Table:
    """Divergences between the sources of two blocks over one block of words, less what they would be if no word occurred."""
    left, right = table["left"][0].as_py(), table["right"][0].as_py()
    names = table["source"].combine_chunks().dictionary_encode()
    terms = table["term"].combine_chunks().dictionary_encode()
    row, column = names.indices.to_numpy(), terms.indices.to_numpy()
    sources, blocks, absent = names.dictionary.to_pylist(), np.zeros(len(names.dictionary), int), np.zeros(len(names.dictionary), np.int64)
    blocks[row], absent[row] = table["source_block"].to_numpy(), table["absent"].to_numpy()
    shares = np.repeat(absent[:, None], len(terms.dictionary), axis=1)
    shares[row, column] = table["share"].to_numpy()  # the empty word has the share of an absent one
    out: dict[str, list] = {"source": [], "item": [], "part": [], "base": []}

    def add(own: np.ndarray, others: np.ndarray) -> None:
        theirs, without = shares[others], absent[others]
        for g in own.tolist():
            base = (absent[g] - without) ** 2 // without
            part = ((shares[g] - theirs) ** 2 // theirs).sum(axis=1) - base * shares.shape[1]
            other = others != g
            out["source"] += [sources[g]] * int(other.sum())
            out["item"] += [sources[h] for h in others[other].tolist()]
            out["part"] += part[other].tolist()
            out["base"] += base[other].tolist()

    one, two = np.flatnonzero(blocks == left), np.flatnonzero(blocks == right)
    add(one, two)
    if left != right:
        add(two, one)
    n = len(out["source"])
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * n, pa.string()), "source": pa.array(out["source"], pa.string()), "item": pa.array(out["item"], pa.string()),
                     "part": pa.array(out["part"], pa.int64()), "base": pa.array(out["base"], pa.int64())})


def _source_pairs(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language, in both directions."""
    axes = ["source_block", "source_blocks", "term_block", "absent", "source", "lang"]
    shares = (
        cells.where("term != ''").join(groups, ["lang", "source"])
        .withColumn("term_block", F.pmod(F.xxhash64("term"), F.col("term_blocks")).cast("int"))
        .select(*axes, "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"))
    )
    everywhere = groups.withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
    slices = shares.unionByName(everywhere.select(*axes, F.lit("").alias("term"), F.col("absent").alias("share")))
    copied = slices.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1))).select(
        "lang", "source", "term", "share", "absent", "source_block", "term_block",
        F.least("source_block", "with").alias("left"), F.greatest("source_block", "with").alias("right"))
    parts = copied.groupBy("lang", "left", "right", "term_block").applyInArrow(_compare_cell, "lang string, source string, item string, part bigint, base bigint")
    summed = parts.groupBy("lang", "source", "item").agg(F.sum("part").alias("part"), F.max("base").alias("base"))
    terms = groups.select("lang", "source", "terms")
    return summed.join(terms, ["lang", "source"]).select("lang", "source", "item", (F.col("part") + F.col("base") * F.col("terms")).alias("value"))


def _marked_terms(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` of the words that a source uses more than its language does."""
    own, whole = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    rows = cells.where("term != '' and n > 0").join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), own.alias("p"), whole.alias("q"))
    return rows.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))


def source_divergence(docs: DataFrame, least_texts: int = 3, top_terms: int = 200, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    With p the source's share of a word and q the other's, a word adds
    ``(p - q)^2 div q``. Part ``pair`` has a row for each other source of the
    language, summed over all kept words; part ``term`` has the ``top_terms``
    words that the source uses more than its language as a whole. Rank 1 has
    the greatest value, equal ones stand in byte order.

    Null texts, languages and sources count as empty strings. A source without
    words still takes part; a language without kept words has pairs of value 0.
    Repeated rows count as often as they occur. Other columns are ignored.
    """
    folder = scratch_dir(docs.sparkSession, "term-counts")
    term_counts(docs, least_texts, lang, source, text).write.parquet(folder)
    cells = docs.sparkSession.read.parquet(folder)
    groups = _group_sizes(cells)
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(_source_pairs(cells, groups), "pair").unionByName(ranked(_marked_terms(cells, groups), "term").where(F.col("rank") <= top_terms))

"""Score texts with a word-pair language model smoothed by deleted interpolation.

The probability of a word mixes three estimates: all words alike, the word's
share of the corpus, and its share among the words that followed the one before
it. How they are mixed depends on how often that context was seen; the weights
are learned by expectation-maximisation on texts whose counts are held out.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopush.llm.blocks import REPLY, REQUEST, KeyRanges, in_blocks, pack, packets, unpack, with_replies
from geopush.llm.words import WHITE_SPACE, chunks, pair, run_sums, split_words
from geopush.plans.workspace import scratch_dir

WORD, PAIR, TOTALS = 1, 2, 3
#: Ends every text; as a context it stands for the start of one.
END = np.uint64(0x5A0D1F3C7B9E2468)
COUNT_BYTES = 6
#: Contexts are grouped by the power of two of their count.
BUCKETS = 48
#: Held-out words are gathered by their estimates' ratios, this many steps to a factor of two.
STEPS = 4


#: Text in a block. A worker holds a few arrays with 8 bytes for each of its words and word pairs.
BLOCK_BYTES = 4 << 20


class Block(NamedTuple):
    """Tokens of a block's texts: distinct keys of words and pairs, and for each token where they are."""

    bounds: np.ndarray
    words: np.ndarray
    word: np.ndarray
    context: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray


def read_block(table: pa.Table, ranges: KeyRanges) -> Block:
    tokens, bounds = [], [np.zeros(1, np.int64)]
    for _, texts in chunks(table["text"]):
        split = split_words(texts, WHITE_SPACE, fold_case=True)
        tokens.append(np.insert(split.hashes, split.bounds[1:], END))
        bounds.append(bounds[-1][-1] + split.bounds[1:] + np.arange(1, len(split.bounds)))
    tokens, bounds = np.concatenate(tokens), np.concatenate(bounds)
    before = np.concatenate([[END], tokens[:-1]])  # every text ends with END, so the next one starts after it
    words, word = np.unique(ranges.shorten(tokens), return_inverse=True)
    pairs, which = np.unique(ranges.shorten(pair(before, tokens)), return_inverse=True)
    end = np.searchsorted(words, ranges.shorten(np.array([END])))
    word, which = word.astype(np.int32), which.astype(np.int32)
    return Block(bounds, words, word, np.concatenate([end.astype(np.int32), word[:-1]]), pairs, which)


def _pack_counts(*counts: np.ndarray) -> bytes:
    return b"".join(pack(c.astype(np.uint64), COUNT_BYTES) for c in counts)


def _unpack_counts(packed: bytes, parts: int) -> np.ndarray:
    size = len(packed) // parts
    return np.stack([unpack(packed[i * size : (i + 1) * size], COUNT_BYTES).astype(np.int64) for i in range(parts)])


def _count(table: pa.Table, ranges: KeyRanges) -> pa.Table:
    """A block's word and pair counts in its training texts."""
    block = read_block(table, ranges)
    train, rows = np.repeat(table["train"].to_numpy().astype(float), np.diff(block.bounds)), []
    for kind, keys, which in ((WORD, block.words, block.word), (PAIR, block.pairs, block.pair)):
        counts = np.bincount(which, train, minlength=len(keys))
        rows += [(bucket, table["block"][0].as_py(), kind, packed, _pack_counts(counts[part])) for bucket, part, packed in ranges.deal(keys)]
    return packets(rows)


def held_out(block: int) -> bool:
    """Whether a block is one of those that hold all texts set aside for tuning."""
    return block % 2 == 1


def _add(table: pa.Table, ranges: KeyRanges) -> pa.Table:
    """Corpus counts for each block's keys of one range, and the range's totals for block -1.

    Blocks set aside also get the counts without themselves and their like.
    """
    bucket, rows = table["bucket"][0].as_py(), []
    kinds = table["kind"].to_numpy()
    for kind in (WORD, PAIR):
        own = table.filter(pa.array(kinds == kind))
        if not own.num_rows:
            continue
        blocks, keys = own["block"].to_pylist(), [unpack(k, ranges.width) for k in own["keys"].to_pylist()]
        counts = np.concatenate([_unpack_counts(t, 1)[0] for t in own["tally"].to_pylist()])
        kept = counts * np.repeat([not held_out(b) for b in blocks], [len(k) for k in keys])
        found, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = [np.bincount(which, c, minlength=len(found)) for c in (counts, kept)]
        at = 0
        for block, k in zip(blocks, keys, strict=True):
            rows.append((bucket, block, kind, None, _pack_counts(*(t[which[at : at + len(k)]] for t in total[: 1 + held_out(block)]))))
            at += len(k)
        if kind == WORD:
            rows.append((bucket, -1, TOTALS, None, _pack_counts(*(np.array([t.sum(), (t > 0).sum()]) for t in total))))
    return packets(rows, reply=True)


def _corpus_counts(replies: pa.Table, kind: int) -> np.ndarray:
    own = replies.filter(pa.array(replies["kind"].to_numpy() == kind)).sort_by("bucket")
    return np.concatenate([_unpack_counts(t, 1 + held_out(own["block"][0].as_py())) for t in own["tally"].to_pylist()], axis=1)


def _estimates(block: Block, replies: pa.Table, part: int, tokens: int, types: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token: its count, its context's bucket, and its shares of the corpus and among the context's followers."""
    words, pairs = _corpus_counts(replies, WORD)[part], _corpus_counts(replies, PAIR)[part]
    count, context = words[block.word], words[block.context]
    bucket = np.where(context > 0, np.minimum(np.log2(np.maximum(context, 1)).astype(np.int64) + 1, BUCKETS - 1), 0)
    return count, bucket, count / max(tokens, 1), pairs[block.pair] / np.maximum(context, 1)


def _gather(table: pa.Table, replies: pa.Table, ranges: KeyRanges, tokens: int, types: int) -> pa.Table:
    """Numbers of held-out tokens by context bucket and rounded ratios of the estimates."""
    _, bucket, single, double = _estimates(read_block(table, ranges), replies, 1, tokens, types)
    ratio = lambda p: np.where(p > 0, np.round(STEPS * np.log2(np.maximum(p, 1e-300) * (types + 1))) + 500, 0).astype(np.int64)
    cells, count = np.unique((bucket * 1000 + ratio(single)) * 1000 + ratio(double), return_counts=True)
    return pa.table({"cell": cells, "count": count})


def mixture_weights(cells: np.ndarray, counts: np.ndarray, turns: int = 60) -> np.ndarray:
    """Weights of the three estimates for each context bucket, by expectation-maximisation."""
    bucket = cells // 1_000_000
    ratio = lambda code: np.where(code > 0, 2.0 ** ((code - 500) / STEPS), 0.0)
    estimates = np.stack([np.ones(len(cells)), ratio(cells // 1000 % 1000), ratio(cells % 1000)])
    weights = np.full((3, BUCKETS), 1 / 3)
    for _ in range(turns):
        share = weights[:, bucket] * estimates
        share *= counts / share.sum(axis=0)
        gained = np.stack([np.bincount(bucket, s, minlength=BUCKETS) for s in share])
        total = gained.sum(axis=0)
        weights = np.where(total > 0, gained / np.maximum(total, 1e-300), weights)
    seen = np.bincount(bucket, counts, minlength=BUCKETS) > 0
    for b in range(2, BUCKETS):  # contexts more frequent than any held out are mixed like the most frequent of those
        if not seen[b]:
            weights[:, b] = weights[:, b - 1]
    weights[2, 0] = 0.0  # an unseen context has no followers
    weights = np.maximum(weights, np.array([[1e-5], [1e-5], [0.0]]))
    return weights / weights.sum(axis=0)


def _score(table: pa.Table, replies: pa.Table, ranges: KeyRanges, tokens: int, types: int, weights: np.ndarray) -> pa.Table:
    block = read_block(table, ranges)
    count, bucket, single, double = _estimates(block, replies, 0, tokens, types)
    mixed = weights[0, bucket] / (types + 1) + weights[1, bucket] * single + weights[2, bucket] * double
    base = np.log10((count + 0.5) / (tokens + 0.5 * (types + 1)))
    add = lambda values: np.add.reduceat(values, block.bounds[:-1])
    return pa.table([table["id"], pa.array(np.diff(block.bounds)), pa.array(add((count > 0).astype(np.int64))), pa.array(add(base)), pa.array(add(np.log10(mixed)))], names=["id", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, train: Column, tune: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every text.

    Counts come from the rows where ``train`` holds; of those, rows where
    ``tune`` holds are set aside while the mixture weights are learned. Words
    are split at ASCII white space with A-Z lower-cased, and one end token
    follows each text, so a null or empty text has one token. ``score`` is the
    model's log10 probability of the whole text, ``base_score`` that of single
    words with half a count added. Null conditions count as false; repeated
    rows count as often as they occur.
    """
    spark = docs.sparkSession
    truth = lambda c: F.coalesce(c, F.lit(False))
    blocks, bits = in_blocks(docs, F.col(f"`{text}`"), F.col(f"`{doc_id}`").alias("id"), truth(train).alias("train"), (truth(train) & truth(tune)).alias("tune"), block_bytes=BLOCK_BYTES)
    # held-out texts fill blocks of their own
    blocks = blocks.withColumn("block", F.col("block") * 2 + F.col("tune").cast("int"))
    ranges = KeyRanges(bits, 6)
    folder = scratch_dir(spark, "counts")
    blocks.groupBy("block").applyInArrow(lambda t: _count(t, ranges), REQUEST).groupBy("bucket").applyInArrow(lambda t: _add(t, ranges), REPLY).write.parquet(folder)
    replies = spark.read.parquet(folder)
    totals = [_unpack_counts(r["tally"], 2) for r in replies.where("block = -1").select("tally").collect()]  # a row for each key range
    (tokens, types), (kept_tokens, kept_types) = np.sum(totals, axis=0).tolist() if totals else ((0, 0), (0, 0))
    replies = replies.where("block >= 0")
    cells = with_replies(blocks.where("tune"), replies.where("block % 2 = 1"), lambda t, got: _gather(t, got, ranges, kept_tokens, kept_types), "cell bigint, count bigint")
    gathered = cells.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()  # bounded by the grid of cells
    weights = mixture_weights(gathered["cell"].to_numpy(), gathered["count"].to_numpy())
    kind = blocks.schema["id"].dataType.simpleString()
    scored = with_replies(blocks, replies, lambda t, got: _score(t, got, ranges, tokens, types, weights), f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(doc_id), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")

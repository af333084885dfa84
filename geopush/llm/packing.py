"""Pack tokenised texts into as few fixed-size training sequences as possible.

Piece lengths form a histogram with one bin per token count. Patterns of two
or three pieces that fill a sequence exactly are enumerated, non-negative
least squares fits how often to use each, and what rounding leaves over is
packed by best fit. Only the histogram reaches the driver; the pieces find
their places by joining the plan on their rank within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopush.llm.byte_bpe import Vocabulary
from geopush.llm.words import chunks
from geopush.plans.workspace import scratch_dir

#: Rows that one task ranks at most, on average.
RANKED_ROWS = 100_000


def cut_into_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``) for each piece of each text.

    A text is its ids and ``end_id``. Up to ``capacity`` ids make one piece;
    longer texts are cut from the end, so that only the first piece is short.
    Null and empty texts hold ``end_id`` alone. Repeated rows give repeated pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                ids, bounds = shared.value.encode(texts)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                total = np.diff(bounds)
                count = -(-total // capacity)
                owner = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                first = total - (count - 1) * capacity
                start = np.where(piece > 0, first[owner] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, first[owner])
                at = bounds[owner] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                columns = [batch.column("doc_id").slice(row, len(texts)).take(pa.array(owner)), *(pa.array(x, pa.int64()) for x in (piece, start, length, crc))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.append(at, len(ids)).astype(np.int32), ids.astype(np.int32)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece bigint, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids)


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of three lengths (0 for none) in ascending order that add up to ``capacity``."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    present[0] = True
    small, middle = np.meshgrid(np.arange(capacity + 1), np.arange(capacity + 1), indexing="ij")
    small, middle = small.ravel(), middle.ravel()
    large = capacity - small - middle
    fit = (small <= middle) & (middle <= large) & (middle > 0)
    small, middle, large = small[fit], middle[fit], large[fit]
    fit = present[small] & present[middle] & present[large]
    return np.stack([small[fit], middle[fit], large[fit]], axis=1)


def non_negative_fit(patterns: np.ndarray, histogram: np.ndarray, turns: int = 400) -> np.ndarray:
    """How often to use each pattern so that the lengths used come closest to the histogram, in least squares.

    Accelerated projected gradient steps; a pattern touches three bins, so products with the pattern matrix are look-ups and sums.
    """
    def used(times: np.ndarray) -> np.ndarray:
        total = np.bincount(patterns.ravel(), np.repeat(times, 3), minlength=len(histogram))
        total[0] = 0
        return total

    share = used(np.ones(len(patterns)))
    step = 1 / max(1.0, 3 * share.max())
    times = ahead = np.zeros(len(patterns))
    momentum = 1.0
    target = histogram.astype(float).copy()
    target[0] = 0
    for _ in range(turns):
        miss = used(ahead) - target
        moved = np.maximum(0, ahead - step * miss[patterns].sum(axis=1))
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = moved + (momentum - 1) / following * (moved - times)
        times, momentum = moved, following
    return times


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(Lengths in one sequence, number of such sequences) that together use up the histogram.

    ``histogram[n]`` counts the pieces of ``n`` tokens.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    plan = []
    if left[capacity]:
        plan.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    patterns = exact_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        times = non_negative_fit(patterns, left)
        for i in np.argsort(-times, kind="stable"):
            wanted = int(round(times[i]))
            if not wanted:
                break
            lengths, need = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            wanted = min(wanted, int((left[lengths] // need).min()))
            if wanted:
                left[lengths] -= wanted * need
                plan.append((tuple(int(x) for x in patterns[i][::-1] if x), wanted))
    while left.any():  # best fit: the longest piece, then whatever fills the rest best
        room, taken = capacity, []
        rest = left.copy()
        while room and rest[: room + 1].any():
            length = int(np.flatnonzero(rest[: room + 1])[-1])
            taken.append(length)
            rest[length] -= 1
            room -= length
        lengths, need = np.unique(taken, return_counts=True)
        times = int((left[lengths] // need).min())
        left[lengths] -= times * need
        plan.append((tuple(taken), times))
    return plan


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with ``doc_id, piece, length``) plus ``sequence_id`` and ``offset``.

    ``pieces`` is read several times and should be a stored table.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    places, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for lengths, times in plan_sequences(histogram, capacity):
        offset = 0
        for length in lengths:
            places.append((length, int(used[length]), int(used[length]) + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    plan = spark.createDataFrame(places, "length bigint, rank_from bigint, rank_to bigint, first_sequence bigint, offset bigint")
    # rank within the length: by share first, so that a frequent length spreads over tasks
    shares = max(1, int(histogram.sum()) // RANKED_ROWS + 1) * 8
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = (
        shared.groupBy("length", "share").count()
        .select("length", "share", (F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")).alias("before"))
    )
    in_share = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    ranked = shared.withColumn("nth", F.row_number().over(in_share)).join(before, ["length", "share"]).withColumn("rank", F.col("before") + F.col("nth") - 1)
    # the plan has at most a few places for each length, whatever the number of pieces
    return (
        ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & (F.col("rank") >= F.col("rank_from")) & (F.col("rank") < F.col("rank_to")))
        .select(*[ranked[c] for c in pieces.columns], (F.col("first_sequence") + F.col("rank") - F.col("rank_from")).alias("sequence_id"), "offset")
    )


def pack_texts(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024, end_id: int = 2, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Each piece of each text with its place in a training sequence.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``
    (and ``ids``); see ``cut_into_pieces``. Offsets within a sequence leave no
    gaps. An empty table gives an empty result.
    """
    folder = scratch_dir(docs.sparkSession, "pieces")
    cut_into_pieces(docs, vocabulary, capacity, end_id, doc_id, text, with_ids).write.parquet(folder)
    return place_pieces(docs.sparkSession.read.parquet(folder), capacity)

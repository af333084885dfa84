"""Remove word sequences that occur more than once in a corpus.

Level-wise doubling: windows of half the wanted length are looked up first;
only windows both of whose halves repeat are looked up at twice that length,
and so on up to the wanted length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from geopush.llm.blocks import REPLY, REQUEST, KeyRanges, in_blocks, packets, with_replies
from geopush.llm.words import chunks, fits, raw_bytes, run_sums, split_words, windows

#: Windows are not halved below this many words: shorter ones repeat by chance.
SHORTEST_WINDOW = 16


def window_lengths(window: int) -> list[int]:
    """Window lengths to look up, each at most twice the one before."""
    lengths = [window]
    while (lengths[0] + 1) // 2 >= SHORTEST_WINDOW:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def known(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which keys occur in a sorted table."""
    if not len(table):
        return np.zeros(keys.shape, bool)
    return table[np.minimum(np.searchsorted(table, keys), len(table) - 1)] == keys


def replied_keys(replies: pa.Table, ranges: KeyRanges) -> np.ndarray:
    found = [ranges.restore(b, k) for b, k in zip(replies["bucket"].to_pylist(), replies["keys"].to_pylist(), strict=True)]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _request(table: pa.Table, length: int, ranges: KeyRanges, shorter: int, repeated: np.ndarray | None, before: KeyRanges) -> pa.Table:
    """Ask for the windows of ``length`` words whose halves of ``shorter`` words repeat (all, at first)."""
    keys = []
    for _, texts in chunks(table["text"]):
        words = split_words(texts)
        ask_for = fits(words.bounds, length)
        if repeated is not None and len(ask_for):
            halves = known(before.shorten(windows(words.hashes, shorter)), repeated)
            ask_for &= halves[: len(ask_for)] & halves[length - shorter :]
        keys.append(ranges.shorten(windows(words.hashes, length)[ask_for]))
    keys = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)
    if len(keys) > 2:  # twice is enough to show that a window repeats
        keys = keys[np.concatenate([[True, True], keys[2:] != keys[:-2]])]
    block = table["block"][0].as_py()
    return packets([(bucket, block, length, packed, None) for bucket, _, packed in ranges.deal(keys)])


def _asker(length: int, ranges: KeyRanges, shorter: int = 0, before: KeyRanges | None = None) -> Callable[..., pa.Table]:
    if before is None:
        return lambda table: _request(table, length, ranges, 0, None, ranges)
    return lambda table, replies: _request(table, length, ranges, shorter, replied_keys(replies, before), before)


def _answerer(ranges: KeyRanges) -> Callable[[pa.Table], pa.Table]:
    return lambda table: _repeated(table, ranges)


def _repeated(table: pa.Table, ranges: KeyRanges) -> pa.Table:
    """Tell each block which of its keys of this range were sent at least twice."""
    bucket = table["bucket"][0].as_py()
    sent = [ranges.restore(bucket, k) for k in table["keys"].to_pylist()]
    keys = np.sort(np.concatenate(sent))
    again = np.unique(keys[1:][keys[1:] == keys[:-1]])
    rows = []
    for block, kind, own in zip(table["block"].to_pylist(), table["kind"].to_pylist(), sent, strict=True):
        own = np.unique(own[known(own, again)])
        rows += [(b, block, kind, packed, None) for b, _, packed in ranges.deal(own)]
    return packets(rows, reply=True)


def _cut(table: pa.Table, replies: pa.Table, window: int, ranges: KeyRanges) -> pa.Table:
    """Texts without the words that a repeated window covers."""
    repeated = replied_keys(replies, ranges)
    made = {name: [] for name in ("n_words", "n_removed", "text")}
    for _, texts in chunks(table["text"]):
        words = split_words(texts)
        n = len(words.hashes)
        start = fits(words.bounds, window)
        start &= known(ranges.shorten(windows(words.hashes, window)), repeated)
        at = np.flatnonzero(start)
        cover = np.zeros(n + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + window, -1)
        gone = np.cumsum(cover)[:n] > 0
        removed = run_sums(gone.astype(np.int64), words.bounds)
        data, bounds = raw_bytes(texts)
        # a removed word goes with the white space up to the next word of its text
        ends = np.repeat(bounds[1:], np.diff(words.bounds))
        after = np.minimum(np.append(words.starts[1:], len(data)), ends) if n else ends
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, words.starts[gone], 1)
        np.add.at(edge, after[gone], -1)
        keep = np.cumsum(edge)[:-1] == 0
        offsets = np.concatenate([[0], np.cumsum(keep)])[bounds]
        made["text"].append(pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])]).cast(pa.string()))
        made["n_words"].append(pa.array(np.diff(words.bounds), pa.int64()))
        made["n_removed"].append(pa.array(removed, pa.int64()))
    columns = [pa.chunked_array(made[name], kind) for name, kind in (("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string()))]
    return pa.table([table["row"], *columns], names=["row", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` cut, plus ``n_words`` and ``n_removed`` (words before, words removed).

    A word goes when some ``window`` consecutive words of its text that include
    it also start anywhere else in the table, the same text included; every
    copy goes. All windows are judged on the texts as given. Words are split
    at ASCII white space and compared exactly. Null texts count as empty and
    come back empty; repeated rows are copies of one another. Columns of
    ``docs`` named like the two new ones are replaced.

    Windows are compared by hashes: 48 bits and more at the first length,
    where a chance match only costs another lookup, and 64 bits at the last.
    """
    others = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    row = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(0).alias("_"))
    blocks, bits = in_blocks(docs, F.col(f"`{text}`"), row.alias("row"))
    replies, before, shorter = None, None, 0
    for length in window_lengths(window):
        ranges = KeyRanges(bits, 8 if length == window else 5)
        if replies is None:
            asked = blocks.groupBy("block").applyInArrow(_asker(length, ranges), REQUEST)
        else:
            asked = with_replies(blocks, replies, _asker(length, ranges, shorter, before), REQUEST)
        replies = asked.groupBy("bucket").applyInArrow(_answerer(ranges), REPLY)
        before, shorter = ranges, length
    schema = StructType([blocks.schema["row"]]).add("n_words", LongType()).add("n_removed", LongType()).add("text", StringType())
    cut = with_replies(blocks, replies, lambda t, got: _cut(t, got, window, before), schema)
    return cut.select(*[F.col("text").alias(text) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")


def word_digest(text: Column) -> Column:
    """SHA-256 of the words of a text joined by one space."""
    return F.sha2(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")), 256)

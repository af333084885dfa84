"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split by the usual pattern for byte-level vocabularies
(contractions, words, numbers, other characters, white space), the distinct
words of a batch are folded together by ranked merges, all words at once, and
the ids are dealt back to the texts. Decoding joins the binary pieces of the ids.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from geopush.llm.words import chunks, hash_spans, raw_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)
_NONE = np.int64(1) << 40


@cache
def character_classes() -> np.ndarray:
    """Class of each code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of the character that each byte of UTF-8 text belongs to."""
    table = character_classes()
    classes = table[:128][data & 0x7F]
    for lead, top, length in ((0xC0, 0xE0, 2), (0xE0, 0xF0, 3), (0xF0, 0xF8, 4)):
        at = np.flatnonzero((data >= lead) & (data < top))
        if len(at):
            point = (data[at] & (0x7F >> length)).astype(np.int64)
            for k in range(1, length):
                point = (point << 6) | (data[at + k] & 0x3F)
            for k in range(length):
                classes[at + k] = table[point]
    return classes


def split_pieces(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the matches of the split pattern start; they cover every byte.

    The pattern: 's 't 're 've 'm 'll 'd, or letters, numbers or other
    characters with at most one blank before them, or white space, whose last
    character stands apart when something follows.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    classes = byte_classes(data)
    start = np.ones(len(data), bool)
    start[1:] = classes[1:] != classes[:-1]
    fresh = np.zeros(len(data) + 3, bool)  # the first byte of each text, and past the end
    fresh[bounds] = True
    fresh[len(data):] = True
    start |= fresh[: len(data)]
    # white space before something else in the same text
    heads = np.flatnonzero(start[1:] & (classes[1:] != SPACE) & (classes[:-1] == SPACE) & ~fresh[1 : len(data)]) + 1
    last = heads - 1
    for _ in range(3):  # back to the first byte of the last white-space character
        last -= (data[last] & 0xC0) == 0x80
    start[last] = True
    start[heads[data[last] == 0x20]] = False
    # contractions: an apostrophe that starts a match, and the letters after it
    at = np.flatnonzero((data == 0x27) & start)
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    one, two = padded[at + 1], padded[at + 2]
    short = np.isin(one, list(b"stmd")) & ~fresh[at + 1]
    long = np.isin(one.astype(np.int64) << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & ~fresh[at + 1] & ~fresh[at + 2]
    for found, length in ((at[short], 1), (at[long], 2)):
        start[found + 1] = False
        rest = found + 1 + length
        start[rest[rest < len(data)]] = True
    return np.flatnonzero(start)


class WordMemory:
    """Ids of words met before, by hash; forgotten as a whole when they are too many."""

    LIMIT = 1 << 19

    def __init__(self):
        self.words, self.at, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(0, np.int32), 0

    def look_up(self, words: np.ndarray, merge: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where in it each word's ids start and how many they are.

        ``words`` are sorted and distinct; ``merge`` gives the ids of those at the positions it gets.
        """
        if len(self.words) > self.LIMIT:
            self.__init__()
        slot = np.searchsorted(self.words, words)
        known = self.words[np.minimum(slot, len(self.words) - 1)] == words if len(self.words) else np.zeros(len(words), bool)
        new = np.flatnonzero(~known)
        if len(new):
            ids, counts = merge(new)
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * len(ids), np.int32)])
            self.ids[self.used : self.used + len(ids)] = ids
            at = self.used + np.cumsum(counts) - counts
            self.used += len(ids)
            self.words, self.at, self.counts = (np.insert(old, slot[new], more) for old, more in ((self.words, words[new]), (self.at, at), (self.counts, counts)))
            slot = np.searchsorted(self.words, words)
        return self.ids, self.at[slot], self.counts[slot]


class Vocabulary:
    """Byte strings by id (their rank), and the rank that each pair of ids merges into."""

    def __init__(self, pieces: list[bytes]):
        ids = {piece: i for i, piece in enumerate(pieces)}
        self.of_byte = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
        pairs = {(ids[p[:k]] << 20 | ids[p[k:]]): i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        self.memory = WordMemory()
        self._fill(np.fromiter(pairs, np.int64), np.fromiter(pairs.values(), np.int64))

    @classmethod
    def read(cls, path: str, more: Sequence[bytes] = ()) -> Vocabulary:
        """From a rank file: a line for each token, base64 text and rank. Pieces in ``more`` get the next ids."""
        with open(path, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        return cls([*(ranks[i] for i in range(len(ranks))), *more])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def _fill(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Lay the pairs out in a table of 2**20 slots, each in the first free slot from its own on."""
        self.keys, self.ranks = np.full((1 << 20) + 64, -1, np.int64), np.zeros((1 << 20) + 64, np.int32)
        slots, self.reach = self._slot(keys), 0
        while len(keys):
            free = self.keys[slots] == -1
            _, first = np.unique(slots, return_index=True)
            lands = np.zeros(len(keys), bool)
            lands[first] = True
            lands &= free
            self.keys[slots[lands]], self.ranks[slots[lands]] = keys[lands], ranks[lands]
            keys, ranks, slots = keys[~lands], ranks[~lands], slots[~lands] + 1
            self.reach += 1

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge; a large number where the pair does not merge."""
        keys = left << 20 | right
        slots, ranks = self._slot(keys), np.full(len(keys), _NONE, np.int64)
        todo = np.arange(len(keys))
        for _ in range(self.reach):
            found = self.keys[slots]
            hit = found == keys[todo]
            ranks[todo[hit]] = self.ranks[slots[hit]]
            more = ~hit & (found != -1)
            if not more.any():
                break
            todo, slots = todo[more], slots[more] + 1
        return ranks

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words lying end to end, in order, and the number of ids of each word.

        In each turn every word merges all occurrences of its lowest-ranked
        pair, from the left; words without a mergeable pair are done.
        """
        ids, word = self.of_byte[data], np.repeat(np.arange(len(lengths)), lengths)
        rank, stale = np.full(len(ids), _NONE, np.int64), np.ones(len(ids), bool)
        done_ids, done_word = [], []
        while len(ids):
            last = np.append(word[1:] != word[:-1], True)
            at = np.flatnonzero(stale & ~last)
            rank[stale] = _NONE
            rank[at] = self.rank(ids[at], ids[at + 1])
            first = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
            over = best == _NONE
            done_ids.append(ids[over])
            done_word.append(word[over])
            # in a row of overlapping pairs, as in "aaaa", every second one merges
            at = np.flatnonzero((rank == best) & ~over)
            new = np.append(True, np.diff(at) != 1)[: len(at)]
            nth = np.arange(len(at))
            at = at[(nth - np.maximum.accumulate(np.where(new, nth, 0))) % 2 == 0]
            ids[at] = best[at]
            stale[:] = False
            stale[at] = stale[np.maximum(at - 1, 0)] = True
            over[at + 1] = True
            keep = np.flatnonzero(~over)
            ids, word, rank, stale = ids[keep], word[keep], rank[keep], stale[keep]
        if not done_ids:
            return np.zeros(0, np.int64), np.zeros(len(lengths), np.int64)
        ids, word = np.concatenate(done_ids), np.concatenate(done_word)
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def _merge_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.merge(data[gather(starts, ends - starts)], ends - starts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start, plus the end."""
        data, bounds = raw_bytes(texts)
        starts = split_pieces(data, bounds)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        words, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        ids, at, counts = self.memory.look_up(words, lambda new: self._merge_spans(data, starts[first[new]], ends[first[new]]))
        n = counts[which]
        in_text = np.concatenate([[0], np.cumsum(n)])[np.searchsorted(starts, bounds)]
        return ids[gather(at[which], n)], in_text

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of rows of ids lying end to end, and where each row's bytes start, plus the end."""
        lengths = self.bounds[ids + 1] - self.bounds[ids]
        return self.data[gather(self.bounds[ids], lengths)], np.concatenate([[0], np.cumsum(lengths)])[bounds]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the ranges that begin at ``starts``, end to end."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with a column ``ids`` (array of int): the ids of each whole text, without special tokens.

    A null or empty text has no ids. A column already named ``ids`` is replaced;
    every row, repeated or not, is encoded for itself.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != ids])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch.column(text)):
                found, bounds = shared.value.encode(texts)
                made = pa.ListArray.from_arrays(bounds.astype(np.int32), found.astype(np.int32))
                columns = batch.slice(row, len(texts)).columns
                yield pa.RecordBatch.from_arrays([*columns, made], names=[*batch.schema.names, ids])

    return docs.mapInArrow(encode, StructType([*docs.schema]).add(ids, ArrayType(IntegerType())))


def decode_ids(rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``rows`` with the column ``ids`` turned into ``decoded`` (binary); null ids count as none."""
    rows = rows.select(*[F.col(f"`{c}`") for c in rows.columns if c != decoded])
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    others = [c for c in rows.columns if c != ids]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                column = part.column(ids)
                bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))])
                data, ends = shared.value.decode(column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), bounds.astype(np.int64))
                made = pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in others], made], names=[*others, decoded])

    return rows.mapInArrow(decode, StructType([f for f in rows.schema if f.name != ids]).add(decoded, BinaryType()))


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)

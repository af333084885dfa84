"""Align the tokens that two tokenizers cut the same text into.

Tokenizer A is a byte-level BPE of the ``tokenizers`` library, B a BPE of the
``sentencepiece`` library with byte fallback. Both name the characters that a
token covers; where several tokens share a character, or stand for single
bytes of one, the bytes that they decode to give the exact place. Places where
tokens of both end cut a text into groups, and two tokens whose bytes overlap
are linked.

Neither tokenizer has tokens that reach from a word into the space after it.
So texts are cut there, and each distinct piece of a block of texts is encoded
and aligned once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, count
from math import ceil, log2
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from geopush.llm.blocks import KeyRanges, pack, unpack, with_replies
from geopush.plans.workspace import scratch_dir

#: A space within a text that follows anything but white space.
WORD_GAP = re.compile(r" (?<=\S )(?!\Z)")
#: Stands for a space in B's tokens; a text that holds it can't be read back from them.
SPACE_MARK = "▁"
#: Pieces encoded in one call, and pieces aligned at a time.
CALL_PIECES, BATCH_PIECES = 200, 20_000
BLOCK_CHARS = 8 << 20
TEXTS, PIECES, PAIRS, BEST = 1, 2, 3, 4
CODE_BYTES, COUNT_BYTES = 4, 6
#: Spreads pairs of ids evenly over the 64-bit keys, and can be undone.
_SPREAD = 0x9E3779B97F4A7C15
_U64 = np.uint64


def byte_letters() -> dict[str, int]:
    """The character that byte-level BPE files write for each byte: itself where printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers(NamedTuple):
    """The contents of both tokenizers' files, so that tasks need no access to them."""

    byte_bpe: str
    piece_bpe: bytes

    @classmethod
    def read(cls, byte_bpe_file: str, piece_bpe_file: str) -> Tokenizers:
        return cls(Path(byte_bpe_file).read_text("utf-8"), Path(piece_bpe_file).read_bytes())


class Pieces(NamedTuple):
    """Aligned pieces of text: per piece its tokens of A and B, groups and links (none where it can't be read back), and per link both ids."""

    sizes: np.ndarray
    groups: list[bytes]
    links: np.ndarray


def cut_places(ends: np.ndarray, exact: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte ends of tokens: ``ends`` where ``exact``, elsewhere the last exact one plus the decoded bytes since."""
    decoded = np.cumsum(lengths)
    drift = np.append(ends - decoded, 0)  # the last entry serves tokens before the first exact end
    return decoded + drift[np.maximum.accumulate(np.where(exact, np.arange(len(ends)), -1))]


def char_places(text: str) -> np.ndarray:
    """The UTF-8 byte at which each character starts, and the end."""
    if text.isascii():
        return np.arange(len(text) + 1)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])


class Aligner:
    """Both tokenizers, ready to align pieces of text."""

    def __init__(self, files: Tokenizers):
        self.a, self.b = Tokenizer.from_str(files.byte_bpe), SentencePieceProcessor(model_proto=files.piece_bpe)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            bytes_a[i] = bytes(letters.get(c, 0) for c in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace(SPACE_MARK, " ").encode() for i, n in enumerate(names)]
        self.bytes_a, self.bytes_b = pa.array(bytes_a, pa.binary()), pa.array(bytes_b, pa.binary())
        #: Whether B's tokens keep words apart, as A's split pattern does.
        self.cuts = not any(SPACE_MARK in n.lstrip(SPACE_MARK) for n in names)

    def split(self, text: str) -> list[str]:
        """Pieces of a text, each without the space before it."""
        return WORD_GAP.split(text) if self.cuts else [text]

    def _encode_a(self, strings: list[str], whole: str) -> tuple[np.ndarray, np.ndarray, bytes]:
        found = self.a.encode_batch([" " + s for s in strings], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.int64)
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(e.offsets for e in found)), np.int64).reshape(-1, 2)
        starts = np.cumsum([0, *(len(s) + 1 for s in strings[:-1])])
        spans += np.repeat(starts, [len(e) for e in found])[:, None]
        pieces = self.bytes_a.take(pa.array(ids))
        # the end is exact unless the next token starts within the same character
        exact = np.append(spans[1:, 0] >= spans[:-1, 1], True)[: len(ids)]
        return ids, cut_places(char_places(whole)[spans[:, 1]], exact, _lengths(pieces)), _joined(pieces)

    def _encode_b(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray, bytes]:
        found = [s.pieces for s in self.b.encode(strings, return_type="proto", num_threads=1)]
        rows = np.array([(p.id, p.begin, p.end) for s in found for p in s], np.int64).reshape(-1, 3)
        starts = np.cumsum([1, *(len(s.encode()) + 1 for s in strings[:-1])])  # after the space that B adds
        pieces = self.bytes_b.take(pa.array(rows[:, 0]))
        # of the tokens for a character's bytes, only the last one covers it
        ends = rows[:, 2] + np.repeat(starts, [len(s) for s in found])
        return rows[:, 0], cut_places(ends, rows[:, 2] > rows[:, 1], _lengths(pieces)), _joined(pieces)

    def align(self, pieces: list[str]) -> Pieces:
        """Align pieces; one whose tokens decode to other bytes has none."""
        # pieces are encoded together, but nothing may follow one that ends in white space
        inner = [i for i, p in enumerate(pieces) if not p[-1].isspace()] if self.cuts else []
        last = np.setdiff1d(np.arange(len(pieces)), inner).tolist()
        calls = [inner[i : i + CALL_PIECES] for i in range(0, len(inner), CALL_PIECES)] + [[i] for i in last]
        strings = [" ".join(pieces[i] for i in call) for call in calls]
        whole = "".join(" " + s for s in strings)
        data = whole.encode()
        a, ends_a, bytes_a = self._encode_a(strings, whole)
        b, ends_b, bytes_b = self._encode_b(strings)
        if not bytes_a == bytes_b == data:
            if len(pieces) == 1:
                return Pieces(np.zeros((1, 4), np.int64), [b""], np.zeros((0, 2), np.int64))
            half = len(pieces) // 2
            one, two = self.align(pieces[:half]), self.align(pieces[half:])
            return Pieces(np.concatenate([one.sizes, two.sizes]), one.groups + two.groups, np.concatenate([one.links, two.links]))
        order = np.array([*inner, *last])
        piece_ends = np.cumsum([len(pieces[i].encode()) + 1 for i in order.tolist()])
        shared, ends = np.intersect1d(ends_a, ends_b, assume_unique=True), np.union1d(ends_a, ends_b)
        owners = [np.searchsorted(piece_ends, places) for places in (ends_a, ends_b, shared, ends)]
        sizes = np.empty((len(pieces), 4), np.int64)
        sizes[order] = np.stack([np.bincount(o, minlength=len(pieces)) for o in owners], axis=1)
        texts: list[bytes] = [b""] * len(pieces)
        for i, text in zip(order.tolist(), _group_texts(a, b, ends_a, ends_b, shared, piece_ends), strict=True):
            texts[i] = text
        # between two neighbouring ends lie bytes of one token of each
        links = np.stack([a[np.searchsorted(ends_a, ends)], b[np.searchsorted(ends_b, ends)]], axis=1)
        return Pieces(sizes, texts, links[np.argsort(order[owners[3]], kind="stable")])


def _lengths(tokens: pa.Array) -> np.ndarray:
    return np.diff(np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset : tokens.offset + len(tokens) + 1]).astype(np.int64) if len(tokens) else np.zeros(0, np.int64)


def _joined(tokens: pa.Array) -> bytes:
    return b"".join(tokens.to_pylist())


def _group_texts(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, shared: np.ndarray, piece_ends: np.ndarray) -> list[bytes]:
    """The groups of each piece as text: A's ids, a bar, B's ids and a semicolon."""
    group = np.concatenate([np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)])
    side = np.repeat([0, 1], [len(a), len(b)])
    order = np.lexsort((np.arange(len(group)), side, group))
    ids, group, side = np.concatenate([a, b])[order], group[order], side[order]
    last = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)
    marks = np.where(last, np.where(side == 0, ord("|"), ord(";")), ord(","))
    letters = np.char.add(ids.astype("S"), marks.astype(np.uint8).view("S1")).tolist()
    bounds = np.searchsorted(np.searchsorted(piece_ends, shared)[group], np.arange(len(piece_ends) + 1)).tolist()
    return [b"".join(letters[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]


@lru_cache(maxsize=1)
def aligner(files: Tokenizers) -> Aligner:
    return Aligner(files)


def _ranges(bits: int) -> KeyRanges:
    return KeyRanges(bits, 8)


class Block:
    """Texts of one task, gathered until they fill a block."""

    def __init__(self, tools: Aligner):
        self.tools, self.chars = tools, 0
        self.codes: dict[str, int] = defaultdict(count().__next__)
        self.ids: list = []
        self.texts: list[np.ndarray] = []

    def add(self, doc_id, text: str | None) -> None:
        pieces = self.tools.split(text) if text and SPACE_MARK not in text else []
        self.ids.append(doc_id)
        self.texts.append(np.fromiter(map(self.codes.__getitem__, pieces), np.int64, len(pieces)))
        self.chars += len(text or "")

    def align(self, digest: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Sizes of each distinct piece, its links as places among the distinct pairs, these pairs, and each text's groups."""
        pieces, parts = list(self.codes), []
        for i in range(0, len(pieces), BATCH_PIECES):
            parts.append(self.tools.align(pieces[i : i + BATCH_PIECES]))
        sizes = np.concatenate([np.zeros((0, 4), np.int64), *(p.sizes for p in parts)])
        links = np.concatenate([np.zeros((0, 2), np.int64), *(p.links for p in parts)])
        texts = [t for p in parts for t in p.groups]
        unreadable = sizes[:, 0] == 0
        if unreadable.any():
            self.texts = [t[:0] if unreadable[t].any() else t for t in self.texts]
        groups = []
        for codes in self.texts:
            text = b"".join(map(texts.__getitem__, codes.tolist()))[:-1]
            groups.append(sha256(text).hexdigest().encode() if digest and text else text)
        keys, places = np.unique((links[:, 1] << 32 | links[:, 0]).astype(_U64) * _U64(_SPREAD), return_inverse=True)
        return sizes, places, keys, groups


_STORED = "kind int, block bigint, bucket int, keys binary, tally binary, groups string, id "


def _stored(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.string(), kind]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["kind", "block", "bucket", "keys", "tally", "groups", "id"])


def align_texts(docs: DataFrame, files: Tokenizers, doc_id: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` for every text.

    A encodes the text with a space before it, B the text itself, to which it
    adds one; the strings of special tokens are ordinary text. ``groups`` lists
    the ids of both between common ends, as in ``a1,a2|b1;a3|b2,b3``, or with
    ``digest`` the SHA-256 of that in hexadecimal, which takes less room.

    A pair of ids counts as often as tokens with these ids are linked in all
    texts: ``count_sum`` adds this up over a text's links, and ``n_best``
    counts the links for which no other pair with the same id of B is more
    frequent. A null or empty text, or one that either tokenizer doesn't give
    back, has no tokens: zeros and an empty ``groups``. Repeated rows count as
    often as they occur, and a null id is kept.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(0, ceil(log2(max(1, total / BLOCK_CHARS))))
    id_type = rows.schema["id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, task, made = aligner(files), TaskContext.get().partitionId(), 0
        block, kind = Block(tools), None

        def stored() -> pa.RecordBatch:
            number = task << 32 | made
            sizes, places, keys, groups = block.align(digest)
            seen = np.bincount(np.concatenate([np.zeros(0, np.int64), *block.texts]), minlength=len(sizes))
            times = np.bincount(places, np.repeat(seen, sizes[:, 3]), minlength=len(keys)).astype(_U64)
            out = [(PAIRS, number, bucket, packed, pack(times[part], COUNT_BYTES), None, None) for bucket, part, packed in _ranges(bits).deal(keys)]
            out.append((PIECES, number, None, pack(places.astype(_U64), CODE_BYTES), sizes.astype("<u4").tobytes(), None, None))
            out += [(TEXTS, number, None, pack(t.astype(_U64), CODE_BYTES), None, g.decode(), i) for i, t, g in zip(block.ids, block.texts, groups, strict=True)]
            return _stored(out, kind)

        for batch in batches:
            kind = batch.schema.field("id").type
            for i, t in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                block.add(i, t.as_py())
                if block.chars >= BLOCK_CHARS:
                    yield stored()
                    block, made = Block(tools), made + 1
        if block.ids:
            yield stored()

    folder, totals = scratch_dir(spark, "aligned"), scratch_dir(spark, "pair-counts")
    # written once: later steps find the same blocks whatever tasks are repeated
    rows.mapInArrow(align, _STORED + id_type).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    aligned.where(f"kind = {PAIRS}").select("bucket", "block", "keys", "tally").groupBy("bucket").applyInArrow(lambda t: _add_counts(t, bits), "block bigint, bucket int, kind int, keys binary, tally binary").write.parquet(totals)
    replies = spark.read.parquet(totals)
    best = _best_counts(replies.where(f"kind = {BEST}"))
    result = with_replies(
        aligned.where(f"kind != {PAIRS}").select("block", "kind", "keys", "tally", "groups", "id"), replies.where(f"kind = {PAIRS}"),
        lambda t, got: _rate_links(t, got, best, bits), f"id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string")
    return result.withColumnRenamed("id", doc_id)


def _second_ids(keys: np.ndarray) -> np.ndarray:
    """B's ids of the pairs behind spread keys."""
    return (keys * _U64(pow(_SPREAD, -1, 1 << 64)) >> _U64(32)).astype(np.int64)


def _add_counts(table: pa.Table, bits: int) -> pa.Table:
    """Counts of one range's pairs over all blocks for each block, and the greatest of each id of B."""
    bucket, ranges = table["bucket"][0].as_py(), _ranges(bits)
    keys = [ranges.restore(bucket, k) for k in table["keys"].to_pylist()]
    counts = np.concatenate([unpack(t, COUNT_BYTES) for t in table["tally"].to_pylist()]).astype(np.int64)
    found, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, which, counts)
    ids, owner = np.unique(_second_ids(found), return_inverse=True)
    most = np.zeros(len(ids), np.int64)
    np.maximum.at(most, owner, total)
    rows, at = [(bucket, -1, BEST, pack(ids.astype(_U64), CODE_BYTES), pack(most.astype(_U64), COUNT_BYTES))], 0
    for block, own in zip(table["block"].to_pylist(), keys, strict=True):
        rows.append((bucket, block, PAIRS, pack(own, 8), pack(total[which[at : at + len(own)]].astype(_U64), COUNT_BYTES)))
        at += len(own)
    bucket, block, kind, packed, tally = zip(*rows, strict=True)
    return pa.table({"block": pa.array(block, pa.int64()), "bucket": pa.array(bucket, pa.int32()), "kind": pa.array(kind, pa.int32()), "keys": pa.array(packed, pa.binary()), "tally": pa.array(tally, pa.binary())})


def _best_counts(maxima: DataFrame) -> np.ndarray:
    """The greatest count of any pair with each id of B, an array as long as its vocabulary."""

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, most in zip(batch["keys"].to_pylist(), batch["tally"].to_pylist(), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(unpack(ids, CODE_BYTES).astype(np.int64)), pa.array(unpack(most, COUNT_BYTES).astype(np.int64))], names=["b", "most"])

    found = maxima.select("keys", "tally").mapInArrow(unfold, "b bigint, most bigint").groupBy("b").agg(F.max("most").alias("most")).toArrow()
    best = np.zeros(max(found["b"].to_pylist(), default=0) + 1, np.int64)
    best[found["b"].to_numpy()] = found["most"].to_numpy()
    return best


def _rate_links(table: pa.Table, replies: pa.Table, best: np.ndarray, bits: int) -> pa.Table:
    """Add up each text's pieces, with the corpus counts of their links."""
    replies = replies.sort_by("bucket")
    keys = np.concatenate([np.zeros(0, _U64), *(unpack(k, 8) for k in replies["keys"].to_pylist())])
    total = np.concatenate([np.zeros(0, _U64), *(unpack(t, COUNT_BYTES) for t in replies["tally"].to_pylist())]).astype(np.int64)
    kinds = table["kind"].to_numpy()
    pieces, texts = table.filter(pa.array(kinds == PIECES)), table.filter(pa.array(kinds == TEXTS))
    sizes = np.frombuffer(pieces["tally"][0].as_py(), "<u4").reshape(-1, 4).astype(np.int64)
    links = unpack(pieces["keys"][0].as_py(), CODE_BYTES).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes[:, 3])
    leads = total == best[_second_ids(keys)]
    sums = [np.zeros(len(sizes), np.int64) for _ in range(2)]
    np.add.at(sums[0], owner, leads[links].astype(np.int64))
    np.add.at(sums[1], owner, total[links])
    measures = np.concatenate([sizes, np.stack(sums, axis=1)], axis=1)
    rows = np.array([measures[unpack(c, CODE_BYTES).astype(np.int64)].sum(axis=0) for c in texts["keys"].to_pylist()], np.int64).reshape(-1, 6)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return pa.table([texts["id"], *(pa.array(rows[:, i]) for i in range(6)), texts["groups"]], names=["id", *names, "groups"])

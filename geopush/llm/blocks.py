"""Corpus-wide lookups of hashed keys without one row per key.

Documents are dealt into blocks of a few megabytes of text. Each block sends
its sorted keys (hashes of words, n-grams or windows), cut into ranges of the
key space, as packed binary rows; one task per range sees every block's keys
there and sends each block its answer. A frequent key appears once or twice
per block, so no key makes a range large, and the number of ranges grows with
the text. All steps are ordinary shuffles: a lost executor's part is redone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 8 << 20
REQUEST = "bucket int, block int, kind int, keys binary, tally binary"
REPLY = "block int, bucket int, kind int, keys binary, tally binary"


def in_blocks(docs: DataFrame, text: Column, *columns: Column, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``columns`` and ``text`` with a column ``block``, and the bits that number the key ranges.

    The block depends on the row's values only, so recomputed tasks agree.
    """
    rows = docs.select(*columns, text.alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, ceil(total / block_bytes))
    return rows.withColumn("block", F.pmod(F.xxhash64(*rows.columns), F.lit(count)).cast("int")), ceil(log2(count))


def pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of 64-bit values, byte plane by byte plane, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(packed: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


class KeyRanges:
    """Splits the 64-bit key space into ``2**bits`` ranges and keeps ``width`` bytes of a key within its range."""

    def __init__(self, bits: int, width: int):
        self.bits, self.width = bits, width
        self.drop = np.uint64(max(0, 64 - bits - 8 * width))

    def shorten(self, keys: np.ndarray) -> np.ndarray:
        """Keys as they look after a trip: the bits beyond range and width are zero."""
        return (keys >> self.drop) << self.drop

    def deal(self, keys: np.ndarray) -> Iterator[tuple[int, slice, bytes]]:
        """(Range, slice, packed keys) for sorted keys; ranges without keys are left out."""
        if not len(keys):
            return
        owner = (keys >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(keys), np.int64)
        found, first = np.unique(owner, return_index=True)
        for bucket, at, to in zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(keys)], strict=True):
            yield bucket, slice(at, to), pack(keys[at:to] >> self.drop, self.width)

    def restore(self, bucket: int, packed: bytes) -> np.ndarray:
        keys = unpack(packed, self.width) << self.drop
        if not self.bits:
            return keys
        room = np.uint64(64 - self.bits)
        return (keys & np.uint64((1 << int(room)) - 1)) | (np.uint64(bucket) << room)


def record(columns: dict[str, list], schema: list[tuple[str, pa.DataType]]) -> pa.Table:
    return pa.table([pa.array(columns[name], kind) for name, kind in schema], names=[name for name, _ in schema])


_PACKET = [("bucket", pa.int32()), ("block", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary()), ("tally", pa.binary())]


def packets(rows: list[tuple], reply: bool = False) -> pa.Table:
    """Rows (bucket, block, kind, keys, tally) as a table in the column order of REQUEST or REPLY."""
    names = [name for name, _ in _PACKET]
    table = record(dict(zip(names, map(list, zip(*rows, strict=True)) if rows else [[]] * 5, strict=True)), _PACKET)
    return table.select(["block", "bucket", "kind", "keys", "tally"]) if reply else table


def with_replies(blocks: DataFrame, replies: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], schema: str | StructType) -> DataFrame:
    """``use(block rows, replies to the block)`` for every block."""
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(use, schema)

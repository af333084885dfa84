"""Exact similarity join of texts on their word shingles, through a token-group matrix.

Texts are partitioned into groups of similar ones. The matrix records which
tokens occur in which group; a text can only be similar to a member of a group
if enough of its tokens occur in the group's union, so only such groups are
opened. Tokens are ordered from rare to frequent, and only the first few of
each text enter the matrix: similar texts share one of those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopush.llm.blocks import REPLY, REQUEST, KeyRanges, in_blocks, pack, packets, unpack, with_replies
from geopush.llm.words import WHITE_SPACE, chunks, mix, split_words, windows
from geopush.operators.graph import connected_components
from geopush.plans.workspace import scratch_dir

#: Texts in one group, on average, when very many are alike.
GROUP_SIZE = 256


def shingle_sets(table: pa.Table, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles; of all its words when it has fewer."""
    sets = []
    for _, texts in chunks(table["text"]):
        words = split_words(texts, WHITE_SPACE, fold_case=True)
        shingles = windows(words.hashes, width)
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
            if b - a >= width:
                sets.append(np.unique(shingles[a : b - width + 1]))
            else:
                sets.append(mix(windows(words.hashes[a:b], b - a) + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64))
    return sets


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Fewest tokens that a set of this size shares with any set similar to it."""
    return -(-size * percent // 100)


def _ask_frequency(table: pa.Table, width: int, ranges: KeyRanges) -> pa.Table:
    keys, count = np.unique(ranges.shorten(np.concatenate(shingle_sets(table, width))), return_counts=True)
    return packets([(bucket, table["block"][0].as_py(), 0, packed, pack(count[part].astype(np.uint64), 4)) for bucket, part, packed in ranges.deal(keys)])


def _frequency(table: pa.Table, ranges: KeyRanges) -> pa.Table:
    """In how many texts each key occurs, up to 255."""
    keys = [unpack(k, ranges.width) for k in table["keys"].to_pylist()]
    counts = np.concatenate([unpack(t, 4) for t in table["tally"].to_pylist()])
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.minimum(np.bincount(which, counts.astype(float)), 255).astype(np.uint8)[which]
    ends = np.cumsum([len(k) for k in keys])
    rows = [(table["bucket"][0].as_py(), block, 0, None, total[end - len(k) : end].tobytes()) for block, k, end in zip(table["block"].to_pylist(), keys, ends, strict=True)]
    return packets(rows, reply=True)


SETS = "n_shingles bigint, digest bigint, digest2 bigint, tokens binary, prefix array<bigint>, common bigint"


def _describe(table: pa.Table, replies: pa.Table, width: int, percent: int, ranges: KeyRanges) -> pa.Table:
    """Each text's set: size and digest; and, if it can have a partner, its tokens and those that enter the matrix."""
    sets = shingle_sets(table, width)
    keys, which = np.unique(ranges.shorten(np.concatenate(sets)), return_inverse=True)
    counts = np.frombuffer(b"".join(replies.sort_by("bucket")["tally"].to_pylist()), np.uint8)[which] if len(keys) else np.zeros(0, np.uint8)
    made, at = [], 0
    for own in sets:
        count, size = counts[at : at + len(own)], len(own)
        at += size
        digest = [int(mix(own + np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for salt in (1, 2)]
        prefix = size - least_overlap(size, percent) + 1
        alone = int((count == 1).sum())
        if 100 * size < percent * (size + 1) or alone >= prefix:  # a different set is too far away, or shares none of the rarest tokens
            made.append((size, *digest, None, None, None))
            continue
        order = np.lexsort((own, count))
        made.append((size, *digest, own.tobytes(), own[order[alone:prefix]].astype(np.int64), int(own[order[-1]].astype(np.int64))))
    columns = list(zip(*made, strict=True))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int64()]
    return pa.table([table["id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["id", "n_shingles", "digest", "digest2", "tokens", "prefix", "common"])


def overlaps(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Number of shared tokens for each pair of sets."""
    flat = [np.concatenate(side) for side in (left, right)]
    shared = np.intersect1d(*flat)
    owner = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right)]
    total = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(shared), columns):
        part = shared[at : at + columns]
        held = []
        for tokens, own, side in zip(flat, owner, (left, right), strict=True):
            place = np.minimum(np.searchsorted(part, tokens), len(part) - 1)
            hit = part[place] == tokens
            matrix = np.zeros((len(side), len(part)), np.float32)
            matrix[own[hit], place[hit]] = 1
            held.append(matrix)
        total += held[0] @ held[1].T
    return total


def _open(table: pa.Table, percent: int) -> pa.Table:
    """Links between two groups (or within one), as few as connect what is linked."""
    side, ids = table["side"].to_numpy(), table["id"].to_numpy()
    sets = [np.frombuffer(t, np.uint64) for t in table["tokens"].to_pylist()]
    rows = [np.flatnonzero(side == s) for s in (0, 1)]
    if not len(rows[1]):
        rows[1] = rows[0]
    for one, other in ((0, 1), (1, 0)):  # bound each text's overlap by the other group's union
        if not min(map(len, rows)):
            break
        union = np.unique(np.concatenate([sets[i] for i in rows[other]]))
        smallest = min(len(sets[i]) for i in rows[other])
        held = np.array([np.isin(sets[i], union, assume_unique=True).sum() for i in rows[one]])
        need = np.array([least_overlap(max(len(sets[i]), smallest), percent) for i in rows[one]])
        rows[one] = rows[one][held >= need]
    source, target = [], []
    if min(map(len, rows)):
        left, right = ([sets[i] for i in r] for r in rows)
        shared = overlaps(left, right).astype(np.int64)
        union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :] - shared
        linked = 100 * shared >= percent * union
        label, most = ids.copy(), np.iinfo(ids.dtype).max
        while True:  # the smallest id spreads along links
            before = label.copy()
            np.minimum.at(label, rows[0], np.where(linked, label[rows[1]][None, :], most).min(axis=1))
            np.minimum.at(label, rows[1], np.where(linked, label[rows[0]][:, None], most).min(axis=0))
            if (label == before).all():
                break
        moved = np.flatnonzero(label != ids)
        source, target = ids[moved], label[moved]
    return pa.table([pa.array(source, pa.int64()), pa.array(target, pa.int64())], names=["src", "dst"])


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that links lead to from each text.

    Two texts are linked when their sets of ``width``-word shingles share at
    least ``percent`` per cent of their union. Words are split at ASCII white
    space with A-Z lower-cased; a text with fewer words has one shingle of them
    all. Null and empty texts have none and are linked with nothing. Ids are
    integers; rows with a null id are left out, and repeated rows are returned
    as often as they occur.
    """
    spark = docs.sparkSession
    blocks, bits = in_blocks(docs.where(F.col(f"`{doc_id}`").isNotNull()), F.col(f"`{text}`"), F.col(f"`{doc_id}`").cast("long").alias("id"))
    ranges = KeyRanges(bits, 4)  # a chance match only makes a token look more frequent
    replies = blocks.groupBy("block").applyInArrow(lambda t: _ask_frequency(t, width, ranges), REQUEST).groupBy("bucket").applyInArrow(lambda t: _frequency(t, ranges), REPLY)
    folder = scratch_dir(spark, "shingles")
    with_replies(blocks, replies, lambda t, got: _describe(t, got, width, percent, ranges), "id bigint, " + SETS).write.parquet(folder)
    sets = spark.read.parquet(folder)

    same = ["digest", "digest2", "n_shingles"]
    first = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"))
    active = sets.where("tokens is not null").dropDuplicates(["id"]).join(first.select(F.col("first").alias("id")), "id", "left_semi")
    sizes = active.groupBy("common").agg(F.ceil(F.count("*") / GROUP_SIZE).alias("parts"))
    grouped = active.join(sizes, "common").select("id", "n_shingles", "tokens", "prefix", F.xxhash64("common", F.pmod(F.xxhash64("id"), F.col("parts"))).alias("group"))
    folder = scratch_dir(spark, "groups")
    grouped.write.parquet(folder)
    grouped = spark.read.parquet(folder)

    held = grouped.select("group", F.explode("prefix").alias("token"), "n_shingles").groupBy("token", "group").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    other = held.select("token", *[F.col(c).alias(f"other_{c}") for c in ("group", "least", "most")])
    near = (F.col("group") < F.col("other_group")) & (100 * F.col("most") >= percent * F.col("other_least")) & (100 * F.col("other_most") >= percent * F.col("least"))
    pairs = held.join(other, "token").where(near).select("group", "other_group").distinct()
    alone = grouped.groupBy("group").count().where("count > 1").select("group", F.col("group").alias("other_group"))
    opened = pairs.union(alone)
    members = grouped.select("group", "id", "tokens")
    sides = opened.join(members, "group").select("group", "other_group", F.lit(0).alias("side"), "id", "tokens").union(
        opened.where("group != other_group").join(members.withColumnRenamed("group", "other_group"), "other_group").select("group", "other_group", F.lit(1), "id", "tokens"))
    folder = scratch_dir(spark, "links")
    sides.groupBy("group", "other_group").applyInArrow(lambda t: _open(t, percent), "src bigint, dst bigint").write.parquet(folder)
    links = spark.read.parquet(folder)

    ends = links.select(F.col("src").alias("id")).union(links.select("dst"))
    components = connected_components(ends, links)
    labels = first.join(components, first["first"] == components["id"], "left").select(*same, F.coalesce("component", "first").alias("component"))
    return sets.join(labels, same, "left").select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component", "id").alias("component_id"))

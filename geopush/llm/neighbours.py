"""Approximate nearest neighbours with a pruned graph for each shard of the vectors.

Vectors are dealt into shards of bounded size. In each, every vector is linked
to some others so that greedy steps from any start lead towards any target: a
search on the graph so far proposes neighbours, and a relaxed distance rule
drops those that another chosen neighbour covers already, which keeps links in
different directions. A query walks each shard's graph with a beam of the best
vectors met so far.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopush.llm.words import mix
from geopush.plans.workspace import scratch_dir

SHARD_SIZE = 4096
QUERY_BLOCK = 4096
DEGREE = 32
BEAM = 64
#: A neighbour is dropped if one that was chosen is this many times closer to it than the vector itself.
RELAXED = 1.2
_FAR = np.float32(np.inf)


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The best vectors met on the way to each query, nearest first, and their distances (1 - cosine); -1 and infinity pad.

    All queries advance together; in each turn every query opens its ``width`` nearest unopened vectors.
    """
    n, count = len(vectors), len(queries)
    starts = np.unique(np.linspace(0, n - 1, min(n, beam)).astype(np.int64))
    ids = np.full((count, beam), -1, np.int64)
    far = np.full((count, beam), _FAR, np.float32)
    ids[:, : len(starts)], far[:, : len(starts)] = starts, 1 - queries @ vectors[starts].T
    opened = ids < 0
    met = np.zeros((count, n), bool)
    met[:, starts] = True
    active = np.arange(count)
    while len(active):
        waiting = np.where(opened[active], _FAR, far[active])
        best = np.argpartition(waiting, min(width, beam) - 1, axis=1)[:, :width]
        usable = np.take_along_axis(waiting, best, 1) < _FAR
        going = usable.any(axis=1)
        active, best, usable = active[going], best[going], usable[going]
        if not len(active):
            break
        opened[active[:, None], best] = True
        near = links[np.where(usable, ids[active[:, None], best], 0)]
        near = np.where(usable[:, :, None], near, -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        fresh = (near >= 0) & ~met[active[:, None], near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        rows, columns = np.nonzero(fresh)
        met[active[rows], near[rows, columns]] = True
        found = np.full(near.shape, _FAR, np.float32)
        found[rows, columns] = 1 - np.einsum("ij,ij->i", queries[active[rows]], vectors[near[rows, columns]])
        all_ids = np.concatenate([ids[active], near], axis=1)
        all_far = np.concatenate([far[active], found], axis=1)
        all_opened = np.concatenate([opened[active], ~fresh], axis=1)
        keep = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        ids[active], far[active], opened[active] = (np.take_along_axis(x, keep, 1) for x in (all_ids, all_far, all_opened))
    order = np.argsort(far, axis=1, kind="stable")
    ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
    return np.where(far < _FAR, ids, -1), far


def prune(vectors: np.ndarray, own: np.ndarray, proposed: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """At most ``degree`` of the proposed neighbours (-1 for none) of each vector in ``own``."""
    proposed = np.sort(np.where(proposed == own[:, None], -1, proposed), axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    points = vectors[proposed]
    far = np.where(proposed >= 0, 1 - np.einsum("ijk,ik->ij", points, vectors[own]), _FAR)
    between = 1 - points @ points.transpose(0, 2, 1)
    chosen, rows = np.full((len(own), degree), -1, np.int64), np.arange(len(own))
    for k in range(degree):
        best = far.argmin(axis=1)
        some = far[rows, best] < _FAR
        if not some.any():
            break
        chosen[some, k] = proposed[rows, best][some]
        # distances here are half the squared ones, so the factor is squared too
        covered = relaxed**2 * between[rows, best] <= far
        far[covered] = _FAR
        far[rows, best] = _FAR
    return chosen


def build_links(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, batch: int = 512) -> np.ndarray:
    """Neighbours of each unit vector (-1 pads), from two passes over all of them in batches."""
    n = len(vectors)
    near = (mix(np.arange(n * degree, dtype=np.uint64)) % np.uint64(n)).astype(np.int64).reshape(n, degree)
    links = np.where(near == np.arange(n)[:, None], -1, near)
    for relaxed in (1.0, RELAXED):
        order = np.argsort(mix(np.arange(n, dtype=np.uint64)))
        for at in range(0, n, batch):
            own = order[at : at + batch]
            proposed, _ = beam_search(vectors, links, vectors[own], beam)
            links[own] = prune(vectors, own, np.concatenate([proposed, links[own]], axis=1), degree, relaxed)
            # link back, and prune those that then have too many
            source, target = np.repeat(own, degree), links[own].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by_target = np.argsort(target, kind="stable")
            source, target = source[by_target], target[by_target]
            changed, first, count = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(changed), min(int(count.max(initial=0)), 2 * degree)), -1, np.int64)
            place = np.arange(len(target)) - np.repeat(first, count)
            fit = place < back.shape[1]
            back[np.repeat(np.arange(len(changed)), count)[fit], place[fit]] = source[fit]
            for part in range(0, len(changed), batch):
                some = changed[part : part + batch]
                links[some] = prune(vectors, some, np.concatenate([links[some], back[part : part + batch]], axis=1), degree, relaxed)
    return links


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, each divided by the power of two that brings its largest component near one.

    That changes no cosine, and squares of very large or small components stay within range.
    """
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    _, exponents = np.frexp(np.abs(rows).max(axis=1, initial=0, keepdims=True))
    return np.ldexp(rows, -exponents)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def usable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, embedding`` (doubles) of rows whose vector is not null or zero and has finite components only."""
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{embedding}`").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame, copies: int, shard_size: int = SHARD_SIZE) -> DataFrame:
    """``shard, node, embedding, vec_ids, links`` for each distinct vector of ``usable`` rows, as a stored table.

    Equal vectors share a node with the ``copies`` smallest of their ids, since no search returns more.
    """
    spark = vectors.sparkSession
    by_id = Window.partitionBy("embedding").orderBy("vec_id")  # Spark keeps only the first few of each key before the shuffle
    nodes = vectors.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= copies).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids"))
    folder = scratch_dir(spark, "vectors")
    nodes.write.parquet(folder)
    nodes = spark.read.parquet(folder)
    shards = max(1, ceil(nodes.count() / shard_size))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("first_id")
        links = build_links(_unit(_matrix(table["embedding"])))
        edges = pa.array([[int(x) for x in row if x >= 0] for row in links], pa.list_(pa.int32()))
        return pa.table([table["shard"], table["size"], pa.array(np.arange(len(links)), pa.int32()), table["embedding"], table["vec_ids"], edges], names=["shard", "size", "node", "embedding", "vec_ids", "links"])

    dealt = nodes.select(F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"), F.size("embedding").alias("size"), F.col("vec_ids")[0].alias("first_id"), "embedding", "vec_ids")
    folder = scratch_dir(spark, "graph")
    dealt.groupBy("shard", "size").applyInArrow(link, "shard int, size int, node int, embedding array<double>, vec_ids array<bigint>, links array<int>").write.parquet(folder)
    return spark.read.parquet(folder)


def search(index: DataFrame, queries: DataFrame, k: int, beam: int = BEAM) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, other than itself.

    ``queries`` are ``usable`` rows. Every query visits every shard of vectors
    of its length, in blocks of ``QUERY_BLOCK``. Scores are cosines of the
    vectors as given, in double precision; ties go to smaller ids.
    """
    blocks = max(1, ceil(queries.count() / QUERY_BLOCK))
    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding", F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    shards = index.select(F.col("shard").alias("visited"), F.col("size").alias("length")).distinct()
    asked = asked.join(F.broadcast(shards), F.col("size") == F.col("length"))  # a row for each few thousand vectors
    graphs = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def look_up(graph: pa.Table, wanted: pa.Table) -> pa.Table:
        rows = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if graph.num_rows and wanted.num_rows:
            graph = graph.sort_by("node")
            exact, questions = _matrix(graph["embedding"]), _matrix(wanted["embedding"])
            links = np.full((len(exact), DEGREE), -1, np.int64)
            for i, row in enumerate(graph["links"].to_pylist()):
                links[i, : len(row)] = row
            norms, ids = np.linalg.norm(exact, axis=1), graph["vec_ids"].to_pylist()
            made = []
            for at in range(0, len(questions), 512):
                part = questions[at : at + 512]
                found, _ = beam_search(_unit(exact), links, _unit(part), beam)
                for query_id, query, near in zip(wanted["query_id"][at : at + 512].to_pylist(), part, found, strict=True):
                    near = near[near >= 0]
                    scores = (exact[near] * query).sum(axis=1) / (norms[near] * np.linalg.norm(query))
                    best = sorted((-s, i) for s, node in zip(scores.tolist(), near.tolist(), strict=True) for i in ids[node] if i != query_id)
                    made += [(query_id, i, -s) for s, i in best[:k]]
            rows = list(zip(*made, strict=True)) or rows
        return pa.table([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int64()), pa.array(rows[2], pa.float64())], names=["query_id", "vec_id", "score"])

    found = graphs.groupBy("shard", "size", "part").cogroup(asked.groupBy("visited", "length", "block")).applyInArrow(look_up, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

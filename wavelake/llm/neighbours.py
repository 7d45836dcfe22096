"""Approximate nearest neighbours by largest inner product.

Distinct vectors are dealt into SHARDS shards, and into more only where
these would hold over SHARD vectors each. A search costs about the same in a
small shard as in a large one, so work follows the number of queries while
the number of shards stays. Each shard is indexed by a hierarchical navigable small-world graph, stored as flat
neighbour arrays: level 0 links all vectors, each higher level a
sixteenth of the one below. A search walks down the levels and keeps a
beam of the best vectors at level 0. Every query meets every shard, and the
shards' results are merged.

For the graph, vectors get one more component that makes all norms of a
shard equal, so the largest inner product is also the closest vector.
Scores returned are inner products of the original vectors in double
precision.

Copies of a vector are one entry of the graph. Vectors that are null, zero,
or hold a null or non-finite component take no part. Vectors of different
lengths are not compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelake.plans.workspace import fresh_folder

SHARDS = 8
SHARD = 16384
# Queries that meet a shard in one task, and those that walk its graph together.
ASKED = 32768
BLOCK = 512
LINKS = 16
BUILD_BEAM = 64
SEARCH_BEAM = 128


def spread(vectors: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours for each row of candidates, best first, -1 where there are fewer.

    A candidate counts only if it is nearer to the row's vector than to
    every neighbour already chosen, so links lead in different directions.
    """
    order = np.argsort(-scores, axis=1, kind="stable")
    ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
    found = vectors[ids]
    between = found @ found.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        near = np.where(chosen[:, :i], between[:, i, :i], -np.inf).max(1, initial=-np.inf) if i else -np.inf
        chosen[:, i] = (scores[:, i] > near) & (scores[:, i] > -np.inf) & (chosen.sum(1) < most)
    # Places that are left go to the nearest of the others.
    rank = np.argsort(~chosen * 2 + (scores == -np.inf), axis=1, kind="stable")[:, :most]
    out = np.take_along_axis(ids, rank, 1)
    return np.where(np.take_along_axis(scores, rank, 1) == -np.inf, -1, out)


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int):
    """The ``beam`` best vectors found from each query's entry, and their scores, over one level."""
    n = len(queries)
    ids = np.full((n, beam), -1)
    scores = np.full((n, beam), -np.inf, np.float32)
    ids[:, 0] = entry
    scores[:, 0] = np.einsum("qd,qd->q", queries, vectors[entry])
    fresh = np.zeros((n, beam), bool)
    fresh[:, 0] = True
    seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for no link
    seen[np.arange(n), entry] = seen[:, -1] = True
    active = np.arange(n)
    while len(active):
        best = np.where(fresh[active], scores[active], -np.inf).argmax(1)
        fresh[active, best] = False
        near = links[ids[active, best]]
        new = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        reached = np.einsum("qd,qld->ql", queries[active], vectors[near])
        every = np.hstack([scores[active], np.where(new, reached, -np.inf)])
        top = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        scores[active] = np.take_along_axis(every, top, 1)
        ids[active] = np.take_along_axis(np.hstack([ids[active], near]), top, 1)
        fresh[active] = np.take_along_axis(np.hstack([fresh[active], new]), top, 1) & (scores[active] > -np.inf)
        active = active[fresh[active].any(1)]
    return np.where(scores == -np.inf, -1, ids), scores


def descend(vectors: np.ndarray, upper: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Entry into the level below ``upper``, whose levels are given from the top."""
    entry = np.zeros(len(queries), np.int64)
    for links in upper:
        ids, scores = walk(vectors, links, queries, entry, 4)
        entry = ids[np.arange(len(ids)), scores.argmax(1)]
    return entry


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of every level, the top first; a level holds the first rows of ``vectors``."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        width = 2 * LINKS
        links = np.full((size, width), -1)
        known = min(size, width + 1)
        first = np.tile(np.arange(known), (known, 1))
        links[:known, : known - 1] = first[~np.eye(known, dtype=bool)].reshape(known, known - 1)
        while known < size:
            stop = min(size, known * 2, known + BLOCK)
            added = np.arange(known, stop)
            entry = descend(vectors, levels, vectors[added])
            entry = np.where(entry < known, entry, 0)
            ids, scores = walk(vectors, links[:known], vectors[added], entry, BUILD_BEAM)
            links[added, :LINKS] = spread(vectors, ids, scores, LINKS)
            # Links go both ways; a full list is chosen anew.
            target, source = links[added, :LINKS].ravel(), np.repeat(added, LINKS)
            order = np.argsort(target[target >= 0], kind="stable")
            target, source = target[target >= 0][order], source[target >= 0][order]
            nodes, starts, counts = np.unique(target, return_index=True, return_counts=True)
            for part in np.array_split(np.argsort(counts, kind="stable"), -(-len(nodes) // BLOCK)):
                offered = np.full((len(part), counts[part].max()), -1)
                within = np.arange(offered.shape[1])
                has = within < counts[part][:, None]
                offered[has] = source[(starts[part][:, None] + within)[has]]
                both = np.hstack([links[nodes[part]], offered])
                score = np.einsum("qd,qld->ql", vectors[nodes[part]], vectors[both])
                links[nodes[part]] = spread(vectors, both, np.where(both < 0, -np.inf, score), width)
            known = stop
        levels.append(links)
    return levels


def level_vectors(vectors: np.ndarray) -> np.ndarray:
    """Single-precision vectors with one more component, which makes their norms equal."""
    squares = np.einsum("nd,nd->n", vectors, vectors)
    scale = np.sqrt(squares.max())
    rest = np.sqrt(np.maximum(squares.max() - squares, 0))
    return (np.hstack([vectors, rest[:, None]]) / scale).astype(np.float32)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def index_vectors(distinct: DataFrame, folder: str) -> int:
    """Writes the graphs of ``distinct`` (id, vector) to ``folder``; returns the number of shards."""
    shards = max(SHARDS, -(-distinct.count() // SHARD))

    def graph(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.take(np.argsort(rows["order"].to_numpy(), kind="stable"))
        ids = rows["id"].to_numpy()
        vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        levels = build_graph(level_vectors(vectors))
        return pa.table({
            "size": [key[0].as_py()], "shard": [key[1].as_py()], "ids": [ids.astype("<i8").tobytes()],
            "vectors": [vectors.astype("<f8").tobytes()], "links": [[x.astype("<i4").tobytes() for x in levels]],
        })

    keyed = distinct.select(
        F.size("vector").cast("long").alias("size"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"),
        F.xxhash64(F.lit("order"), "id").alias("order"), "id", F.col("vector").cast("array<double>").alias("vector"),
    )
    schema = "size long, shard long, ids binary, vectors binary, links array<binary>"
    keyed.groupBy("size", "shard").applyInArrow(graph, schema).write.parquet(folder)
    return shards


def search_shards(queries: DataFrame, index: DataFrame, shards: int, k: int) -> DataFrame:
    """(query, id, score): the ``k`` best vectors of every shard for each of ``queries`` (query, vector)."""
    blocks = max(1, -(-queries.count() // ASKED))
    each_shard, each_block = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (shards, blocks))
    asked = queries.select(
        F.size("vector").cast("long").alias("size"), each_shard.alias("shard"),
        F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"), "query",
        F.col("vector").cast("array<double>").alias("vector"),
    )
    met = index.withColumn("block", each_block)

    def search(graph: pa.Table, block: pa.Table) -> pa.Table:
        found = {"query": [np.empty(0, np.int64)], "id": [np.empty(0, np.int64)], "score": [np.empty(0)]}
        if graph.num_rows and block.num_rows:
            ids = np.frombuffer(graph["ids"][0].as_py(), "<i8")
            vectors = np.frombuffer(graph["vectors"][0].as_py(), "<f8").reshape(len(ids), -1)
            levels = [np.frombuffer(x, "<i4").reshape(-1, 2 * LINKS) for x in graph["links"][0].as_py()]
            flat = level_vectors(vectors)
            for start in range(0, block.num_rows, BLOCK):
                part = block.slice(start, BLOCK).combine_chunks()
                asked = part["query"].to_numpy()
                wanted = part["vector"].combine_chunks().flatten().to_numpy().reshape(len(asked), -1)
                sought = np.hstack([wanted, np.zeros((len(asked), 1))])
                sought = (sought / np.linalg.norm(sought, axis=1, keepdims=True)).astype(np.float32)
                entry = descend(flat, levels[:-1], sought)
                near, scores = walk(flat, levels[-1], sought, entry, max(SEARCH_BEAM, 2 * k))
                best = np.take_along_axis(near, np.argsort(-scores, axis=1, kind="stable")[:, : k + 4], 1)
                has = best >= 0
                found["query"].append(np.repeat(asked, has.sum(1)))
                found["id"].append(ids[best[has]])
                found["score"].append(np.einsum("qd,qkd->qk", wanted, vectors[best])[has])
        return pa.table({name: np.concatenate(parts) for name, parts in found.items()})

    keys = ["size", "shard", "block"]
    return met.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query long, id long, score double")


def nearest(rows: DataFrame, queries: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``queries`` holds.

    Returns query_id, rank from 1, ``vec_id`` and score; equal scores are
    ranked by the smaller id. Fewer than ``k`` rows come back only where
    there are fewer candidates.
    """
    spark = rows.sparkSession
    vectors = rows.filter(usable(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), queries.alias("asked")
    )
    # Of a vector's copies, a query can need the k + 1 smallest ids at most.
    copies = vectors.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    kept = copies.filter(F.col("copy") <= k + 1).withColumn(
        "first", F.min("id").over(Window.partitionBy("vector"))
    ).select("id", "first", "copy", "vector")
    folder = fresh_folder(spark, "neighbours")
    kept.write.parquet(f"{folder}/vectors")
    members = spark.read.parquet(f"{folder}/vectors")
    shards = index_vectors(members.filter("copy = 1").select("id", "vector"), f"{folder}/graphs")
    asked = vectors.filter("asked").select(F.col("id").alias("query"), "vector")
    found = search_shards(asked, spark.read.parquet(f"{folder}/graphs"), shards, k + 1)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    merged = found.withColumn("_n", F.row_number().over(by_score)).filter(F.col("_n") <= k + 1).drop("_n")
    each = merged.withColumnRenamed("id", "first").join(members.select("id", "first"), "first").filter("id <> query")
    ranked = each.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")

"""Exact top-k search by inner product with block-at-a-time pruning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshkpi.llm.work import stored

#: Vectors scored together, vectors in one shard of the index, queries in one batch.
BLOCK, SHARD, QUERIES = 256, 32_768, 2_048


def search_blocks(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best k vectors of one shard for every query, as (query row, vector id, score).

    vectors are in id order and cut into blocks.  A block's bound for a query sums,
    over the terms, the query's weight times the block's largest (or, for a negative
    weight, smallest) value.  Blocks are visited by falling bound and scored whole;
    a query stops once the bound is below its k-th score.  own holds the id that a
    query must not find.  Whole numbers up to 2**53 keep every score exact.
    """
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        block = order[active, turn]
        going = bounds[active, block] >= best[active, -1]
        active, block = active[going], block[going]
        if not len(active):
            break
        for b in np.unique(block):
            rows = active[block == b]
            part = slice(starts[b], starts[b] + BLOCK)
            scores = queries[rows] @ vectors[part].T
            scores[own[rows][:, None] == ids[part][None, :]] = -np.inf
            scores = np.concatenate([best[rows], scores], axis=1)
            names = np.concatenate([best_id[rows], np.broadcast_to(ids[part], (len(rows), len(ids[part])))], axis=1)
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best[rows], best_id[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    row, place = np.nonzero(np.isfinite(best))
    return row, best_id[row, place], best[row, place]


def _search(k: int):
    def run(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        shard = shard.sort_values("vec_id")
        own = queries["query_id"].to_numpy()
        row, ids, scores = search_blocks(
            np.stack(queries["terms"].to_numpy()).astype(float), own, shard["vec_id"].to_numpy(), np.stack(shard["terms"].to_numpy()).astype(float), k
        )
        return pd.DataFrame({"query_id": own[row], "vec_id": ids, "score": scores.astype(np.int64)})

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the largest inner product for every query, exactly.

    Both tables need vec_id (long) and terms (whole numbers, none null; products
    must sum to less than 2**53).  A query does not find its own vec_id.  Ties go
    to the smaller vec_id.  Returns query_id, rank (from 1), vec_id and score; a
    query with fewer than k candidates gets them all.

    Vectors are cut into id ranges (shards) and queries into batches; each batch
    visits each shard in a task of its own, where blocks are pruned.  Only k rows of
    each visit are shuffled.  Vectors of another length than the query are no
    candidates.  Rows that share a vec_id are candidates of their own, and a repeated
    query is answered once.
    """
    width = F.size("terms").alias("width")
    vectors = stored(vectors.where("vec_id IS NOT NULL AND terms IS NOT NULL").select("vec_id", "terms", width), "search-vectors")
    queries = stored(queries.where("vec_id IS NOT NULL AND terms IS NOT NULL").select(F.col("vec_id").alias("query_id"), "terms", width).dropDuplicates(["query_id"]), "search-queries")
    shards, batches = max(1, -(-vectors.count() // SHARD)), max(1, -(-queries.count() // QUERIES))
    place = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")
    held = vectors.select("vec_id", "terms", "width", place, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(batches - 1).cast("long"))).alias("batch"))
    asked = queries.select("query_id", "terms", "width", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.pmod(F.xxhash64("query_id"), F.lit(batches)).alias("batch"))
    keys = ["width", "shard", "batch"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

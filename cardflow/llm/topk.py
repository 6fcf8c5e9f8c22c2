"""Exact top-k search by inner product with the threshold algorithm.

Candidates are cut into blocks, and each block has one list per dimension,
sorted by that component.  For a query, all lists are read from the end that
scores highest, a step further each round.  Whatever appears is scored in
full.  What has not appeared cannot score more than the query's product with
the components where the lists stand now, so once that bound is below the
k-th best result, the search of the block ends.

Components become whole numbers first, so results are exact and ties are
real; they go to the smaller id.

Every pair of a block of candidates and a block of queries is a task of
bounded size, and it returns k rows per query at most.

Results for unusual input: vectors that are null, or hold a null or a
non-finite component, take no part; vectors are only compared with those of
the same length; a query has fewer than k results only if there are fewer
candidates; repeated ids are separate candidates, and a query's own id is none.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 65_536


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_vectors: int = BLOCK_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """For each query the ``k`` rows with the highest scores: query_id, rank (from 1), vec_id, score.

    The score is the inner product of floor(``scale`` * component).
    """
    component = lambda x: F.floor(F.lit(scale) * x.cast("double"))
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(usable & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.transform(vector_column, component).alias("vector"), is_query.alias("asks")
    )
    n, queries = whole.agg(F.count("*"), F.count_if("asks")).first()
    vector_blocks, query_blocks = -(-n // block_vectors) or 1, -(-queries // block_queries) or 1
    block = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
    size = F.size("vector").alias("size")
    candidates = whole.select("id", "vector", size, block(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    asked = whole.where("asks").select("id", "vector", size, every(vector_blocks).alias("v"), block(query_blocks).alias("q"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        results = []
        if len(asked) and len(held):
            ids = held["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            results = block_top_k(ids[order], _matrix(held["vector"])[order], asked["id"], _matrix(asked["vector"]), k)
        return pd.DataFrame(results, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = (
        asked.groupBy("size", "v", "q").cogroup(candidates.groupBy("size", "v", "q"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def block_top_k(ids: np.ndarray, vectors: np.ndarray, query_ids, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, id, score) of each query's ``k`` best among ``vectors``, whose ``ids`` ascend."""
    rows, dimensions = vectors.shape
    lists = np.argsort(vectors, axis=0, kind="stable").T  # per dimension, rows by ascending component
    exact = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * dimensions < 1 << 53
    numbers = vectors.astype(np.float64) if exact else vectors
    results = []
    for query_id, query in zip(query_ids, queries):
        used = np.flatnonzero(query)
        from_top = query[used] > 0
        weights = query[used]
        seen = np.zeros(rows, bool)
        best_ids, best_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, max(k + 1, rows // 64)
        while depth < rows:
            upto = min(rows, depth + step)
            if len(used):
                read = np.concatenate([
                    lists[used[from_top], rows - upto : rows - depth].ravel(), lists[used[~from_top], depth:upto].ravel()
                ])
                fresh = np.zeros(rows, bool)
                fresh[read] = True
                fresh &= ~seen
            else:
                fresh, upto = ~seen, rows
            # With most rows already seen, the others cost less to score than to look for.
            if 2 * np.count_nonzero(seen | fresh) > rows:
                fresh, upto = ~seen, rows
            seen |= fresh
            at = np.flatnonzero(fresh)
            scores = (numbers[at] @ query.astype(numbers.dtype)).astype(np.int64)
            own = ids[at] != query_id
            best_ids, best_scores = np.concatenate([best_ids, ids[at][own]]), np.concatenate([best_scores, scores[own]])
            first = _first(best_ids, best_scores, k)
            best_ids, best_scores = best_ids[first], best_scores[first]
            depth, step = upto, 2 * step
            if depth < rows and len(best_ids) == k:
                stand = np.where(from_top, lists[used, rows - depth], lists[used, depth - 1])
                if (weights * vectors[stand, used]).sum() < best_scores[-1]:
                    break
        results += zip([query_id] * len(best_ids), best_ids, best_scores)
    return results


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by ascending id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]

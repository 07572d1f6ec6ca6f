"""Exact top-k search by inner product with a vector-approximation file.

Every vector is also kept as coarse cells.  The cells alone bound each score from both sides; exact
vectors are read in the order of their bounds until the k-th best score found beats every bound that
is left.  Queries and candidates are dealt into blocks of bounded size, and each pair of blocks is
searched by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import shared_dir

CELL = 16  # width of a cell in units of the integer components
RESULT = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``, each component floor(scale * x).

    Vectors that are NULL or empty, or hold a NULL or a number that is not finite, are left out.
    Components should stay below 2**28, or scores no longer fit a long.
    """
    broken = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & ~broken).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best (query id, vector id, score) of every query among ``vectors``."""
    centres = (vectors >> 4) * float(CELL) + (CELL - 1) / 2
    away = np.sqrt(((vectors - centres) ** 2).sum(axis=1))
    estimates = queries.astype(float) @ centres.T
    slack = np.sqrt((queries.astype(float) ** 2).sum(axis=1))[:, None] * away[None, :] + 1e-3
    found = []
    for q, (query, own) in enumerate(zip(queries, query_ids, strict=True)):
        upper = estimates[q] + slack[q]
        upper[ids == own] = -np.inf
        order = np.argsort(-upper, kind="stable")
        order = order[np.isfinite(upper[order])]
        best = np.empty(0, dtype=np.int64)
        kept = np.empty(0, dtype=np.int64)
        for start in range(0, len(order), 4 * k):
            if len(best) >= k and upper[order[start]] < best[k - 1]:
                break
            part = order[start:start + 4 * k]
            scores = np.concatenate([best, vectors[part] @ query])
            kept = np.concatenate([kept, part])
            first = np.lexsort((ids[kept], -scores))[:k]
            best, kept = scores[first], kept[first]
        found += [(int(own), int(ids[i]), int(s)) for i, s in zip(kept, best, strict=True)]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
          vector_col: str = "embedding", query_rows: int = 2048, vector_rows: int = 16384) -> DataFrame:
    """For each vector that ``is_query`` picks, the ``k`` others with the highest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores are ranked by
    ``vec_id``, and a query gets fewer rows if there are fewer vectors.  Only vectors of the same
    length are compared.  A row that repeats an id is the same vector; one of them is used.
    """
    shared_dir(vectors.sparkSession)
    rows = integer_vectors(vectors, id_col, vector_col).groupBy("vec_id").agg(
        F.min("vector").alias("vector")).checkpoint()
    asked = rows.where(is_query)
    query_blocks = -(-asked.count() // query_rows) or 1
    vector_blocks = -(-rows.count() // vector_rows) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = asked.withColumn("q", block(query_blocks)).withColumn("v", every(vector_blocks))
    others = rows.withColumn("v", block(vector_blocks)).withColumn("q", every(query_blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        sides = [(t["vec_id"].to_numpy(), t["vector"].combine_chunks()) for t in (left, right)]
        lengths = [np.asarray(v.value_lengths()) for _, v in sides]
        for size in np.unique(lengths[0]):
            part = []
            for (ids, lists), length in zip(sides, lengths, strict=True):
                same = np.flatnonzero(length == size)
                flat = lists.take(pa.array(same)).flatten().to_numpy()
                part += [flat.reshape(len(same), size), ids[same]]
            if len(part[3]):
                found += search_block(*part, k)
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in columns), strict=True)))

    found = queries.groupBy("q", "v").cogroup(others.groupBy("q", "v")).applyInArrow(search, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)

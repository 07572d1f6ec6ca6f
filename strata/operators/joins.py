"""Joins of a large fact table to a keyed table when a few keys are very hot.

The sales feed has keys that carry a large share of all rows (the walk-in
counter account holds about a tenth of the sales, and any one key may hold
far more).  A plain shuffle join sends every row of such a key to one task.
Here a key is hot when a sample gives it more rows than half an average
shuffle partition, so there are at most twice as many hot keys as partitions.
The fact rows of a hot key are spread over a number of buckets that grows with
its share, by a hash of the row's own key; its rows of the keyed table, which
has a bounded number of rows per key, are copied once per bucket.  Rows without
a key, which match nothing, are spread over all partitions.  The join then runs
on (key, bucket) in one pass over the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.02


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(facts: DataFrame, key: str, fraction: float = SAMPLE_FRACTION,
             seed: int = 17) -> dict:
    """Keys too frequent for one task, with the number of buckets each needs.

    Only the key column is read, so ``facts`` should be a stored table rather
    than the result of another join.
    """
    counts = (facts.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
              .groupBy(key).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    buckets = F.ceil(F.col("n") * F.lit(2 * _partitions(facts)) / F.lit(max(total, 1)))
    heavy = counts.select(key, buckets.cast("int").alias("buckets")).where("buckets > 1")
    return {r[key]: r["buckets"] for r in heavy.collect()}


def join_splitting_hot_keys(facts: DataFrame, keyed: DataFrame, key: str, row_key: str,
                            how: str = "left", condition: Column | None = None,
                            hot: dict | None = None) -> DataFrame:
    """``facts`` joined to ``keyed`` on ``key`` (plus an optional ``condition``).

    ``keyed`` must hold a bounded number of rows per key (one per key, or one
    per version of a key), which are copied for hot keys.  ``row_key`` is a
    column of ``facts`` that tells its rows apart.  ``hot`` takes the result of
    :func:`hot_keys`, found on ``facts`` when not given.  ``how`` is ``inner``
    or ``left``; the result has the columns of both sides, ``key`` once.
    ``condition`` may refer to columns of both sides by name, which must then
    be distinct apart from ``key``.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins are salted")
    if hot is None:
        hot = hot_keys(facts, key)
    # The bucket is a hash of the row's key: a retried task gives it again.
    spread = F.xxhash64(row_key)
    salt = F.when(F.col(key).isNull(), F.pmod(spread, F.lit(_partitions(facts))))
    right = keyed.withColumnRenamed(key, "__rkey")
    if hot:
        listed = facts.sparkSession.createDataFrame(
            list(hot.items()), f"__hot {dict(facts.dtypes)[key]}, __buckets int")
        facts = facts.join(F.broadcast(listed), F.col(key) == F.col("__hot"), "left")
        salt = salt.when(F.col("__buckets").isNotNull(), F.pmod(spread, F.col("__buckets")))
        right = (right.join(F.broadcast(listed), F.col("__rkey") == F.col("__hot"), "left")
                 .withColumn("__rsalt", F.explode(F.sequence(
                     F.lit(0), F.coalesce(F.col("__buckets"), F.lit(1)) - 1)))
                 .drop("__hot", "__buckets"))
    else:
        right = right.withColumn("__rsalt", F.lit(0))
    salted = facts.withColumn("__salt", salt.otherwise(0).cast("int")).drop("__hot", "__buckets")
    matches = (F.col(key) == F.col("__rkey")) & (F.col("__salt") == F.col("__rsalt"))
    if condition is not None:
        matches = matches & condition
    return salted.join(right, matches, how).drop("__rkey", "__salt", "__rsalt")

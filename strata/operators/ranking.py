"""Exact global positions without pulling the data into one task.

A window with ``orderBy`` and no ``partitionBy`` numbers rows in a single
task.  Here the rows are range-partitioned and sorted by the cluster, each
partition numbers its own rows, and the offsets of the partitions (one small
row per partition) are added.  The sorted rows are checkpointed to the shared
checkpoint folder first, so the partition ids and in-partition order used for
the offsets are the ones the numbers are attached to, even if a task reruns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir


def with_global_position(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """``df`` plus ``name``: the row's position from 1 in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique key), otherwise
    tied rows are numbered in an arbitrary order.
    """
    shared_dir(df.sparkSession)
    local = (df.orderBy(*order_by)
             .withColumn("__part", F.spark_partition_id())
             .withColumn("__id", F.monotonically_increasing_id())
             .checkpoint(eager=True))
    # One row per partition: a bounded table, numbered by a small window.
    sizes = local.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"),
                                        F.min("__id").alias("__first"))
    offsets = sizes.select(
        "__part", "__first",
        F.coalesce(F.sum("__size").over(Window.orderBy("__part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    numbered = local.join(F.broadcast(offsets), "__part")
    position = F.col("__before") + (F.col("__id") - F.col("__first")) + F.lit(1)
    return numbered.withColumn(name, position).drop("__part", "__id", "__first", "__before")


def quantile_score(position: Column, total: Column, buckets: int = 5) -> Column:
    """Score from 1 to ``buckets`` of a position from 1 among ``total`` rows:
    ``1 + floor(buckets * (position - 1) / total)``."""
    return (F.lit(1) + F.floor(F.lit(buckets) * (position - F.lit(1)) / total)).cast("int")

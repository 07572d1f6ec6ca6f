"""Running totals over a whole table in sort order, without one task seeing all rows.

The rows are range-partitioned and sorted, each partition adds up its own rows, and the totals of
the partitions before it (one small row each) are added.  The sorted rows are checkpointed first, so
that a lost executor cannot change which rows a partition holds between the two steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import shared_dir


def with_running_total(rows: DataFrame, order_by: Sequence[str], amount: str) -> DataFrame:
    """``rows`` plus ``before`` (sum of ``amount`` over earlier rows) and ``position`` (their number).

    ``amount`` is a long without NULLs.  Rows that tie in ``order_by`` come in any order, but each
    has a place of its own.
    """
    shared_dir(rows.sparkSession)
    placed = rows.orderBy(*order_by).withColumn("__part", F.spark_partition_id()).checkpoint()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = count = 0
        for batch in batches:
            sizes = batch.column(amount).to_numpy()
            ends = total + np.cumsum(sizes)
            places = count + np.arange(len(sizes), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ends - sizes), pa.array(places)],
                names=[*batch.schema.names, "__before", "__position"])
            if len(sizes):
                total, count = int(ends[-1]), count + len(sizes)

    summed = placed.mapInArrow(add_up, T.StructType([
        *placed.schema.fields, T.StructField("__before", T.LongType()),
        T.StructField("__position", T.LongType())]))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("__part").agg(F.sum(amount).alias("size"), F.count(F.lit(1)).alias("n"))
               .select("__part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("__size"),
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__n")))
    return (summed.join(F.broadcast(offsets), "__part")
            .withColumns({"before": F.col("__before") + F.col("__size"),
                          "position": F.col("__position") + F.col("__n")})
            .drop("__part", "__before", "__position", "__size", "__n"))

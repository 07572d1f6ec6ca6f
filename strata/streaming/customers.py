"""Streaming upkeep of the type 2 customer dimension from arriving extracts.

Customer extracts arrive as a stream of files, one or more for each load.
Every micro-batch stores the rows it brings and merges the loads they belong
to, in load order, as ordinary merges (:func:`strata.operators.scd2.merge`)
of all that has arrived of each load.  Rows that come after their load, or a
later one, was merged make that load and those after it merge again.  Rows
delivered twice change nothing.

Each merge writes a new state of the dimension beside the earlier ones, so a
reader never meets a half-written one, and a batch replayed after a restart
writes the same states again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cleaning, scd2
from strata.sources import calendar, layers, tables
from strata.streaming.sales import run_available

EXTRACT_SCHEMA = ", ".join(f"{c} {t}" for c, t in
                           tables.EXPECTED_SCHEMAS[tables.CUSTOMER_EXTRACTS])


def read_extracts(spark: SparkSession, landing: str) -> DataFrame:
    """Customer extracts arriving as Parquet files in ``landing``."""
    return spark.readStream.schema(EXTRACT_SCHEMA).parquet(landing)


def _numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    names = layers.child_folders(spark, folder, prefix)
    return sorted(int(n.split("=", 1)[1]) for n in names)


def applied_loads(spark: SparkSession, base: str) -> list[int]:
    """Loads that the dimension stored under ``base`` holds, ascending."""
    return [load_id for load_id in _numbers(spark, f"{base}/etats", "load_id=")
            if layers.committed_children(spark, f"{base}/etats/load_id={load_id}", "lot=")]


def _state(spark: SparkSession, base: str, load_id: int | None) -> DataFrame:
    """The newest state written for ``load_id`` (none: an empty dimension)."""
    if load_id is None:
        return scd2.empty_dimension(spark)
    folder = f"{base}/etats/load_id={load_id}"
    lots = layers.committed_children(spark, folder, "lot=")
    newest = max(lots, key=lambda name: int(name.split("=", 1)[1]))
    return layers.read_table(spark, f"{folder}/{newest}").select(*scd2.CUSTOMERS.columns)


def dimension(spark: SparkSession, base: str) -> DataFrame:
    """The dimension after the last applied load (empty before any)."""
    return _state(spark, base, max(applied_loads(spark, base), default=None))


def _store_new_rows(spark: SparkSession, batch: DataFrame, arrived: str, lot: int) -> list[int]:
    """Store the rows of ``batch`` that no earlier batch brought; return their loads."""
    loads = [r["load_id"] for r in batch.select("load_id").distinct().collect()]
    if not loads:
        return []
    if layers.path_exists(spark, arrived):
        earlier = (spark.read.schema(EXTRACT_SCHEMA + ", lot int").parquet(arrived)
                   .where(F.col("load_id").isin(loads) & (F.col("lot") < F.lit(lot))))
        batch = batch.subtract(earlier.select(*batch.columns))
    (batch.withColumn("lot", F.lit(lot)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_id", "lot").parquet(arrived))
    return [load_id for load_id in loads
            if layers.path_exists(spark, f"{arrived}/load_id={load_id}/lot={lot}")]


def maintain_dimension(extracts: DataFrame, loads: list[calendar.Load], base: str,
                       checkpoint: str) -> None:
    """Merge the arriving extracts into the dimension stored under ``base``.

    ``loads`` is the load calendar (effective date of each load).
    """
    spark = extracts.sparkSession
    dates = {ld.load_id: ld.effective_date for ld in loads}
    arrived = f"{base}/arrivees"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _store_new_rows(spark, batch, arrived, batch_id)
        if not new:
            return
        applied = set(applied_loads(spark, base)) | set(new)
        for load_id in sorted(ld for ld in applied if ld >= min(new)):
            rows = (spark.read.schema(EXTRACT_SCHEMA + ", lot int").parquet(arrived)
                    .where((F.col("load_id") == F.lit(load_id)) & (F.col("lot") <= F.lit(batch_id))))
            before = max((ld for ld in applied if ld < load_id), default=None)
            state = scd2.merge(_state(spark, base, before), cleaning.dedup_customers(rows),
                               dates[load_id])
            layers.write_table(state, f"{base}/etats/load_id={load_id}/lot={batch_id}")

    run_available(extracts.writeStream.foreachBatch(handle), checkpoint)

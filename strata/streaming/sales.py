"""Streaming jobs over the sales feed.

Each job takes a streaming DataFrame of feed rows (the columns of the sales
feed) and the folders it owns: its output and its checkpoint.  Progress is
recorded in the checkpoint, so a restarted job resumes after the last
committed micro-batch; outputs are written so that a replayed micro-batch
rewrites exactly what it wrote before:

* the Bronze copy uses the file sink, whose log commits each batch once;
* every other job stores what a micro-batch adds as a partition of its own
  (``lot=<n>``), which a replayed batch writes again with the same rows:
  sales passed on for the first time, corrected sales and the days they
  touch (:mod:`strata.plans.lots`), and what a batch adds to each window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import clock
from strata.operators.dedup import first_per_key
from strata.operators.lineage import DEFAULT_SOURCE_SYSTEM, SOURCE_SYSTEM, SOURCE_TABLE
from strata.plans import lots
from strata.plans.lots import LOT
from strata.sources import layers, tables

SALES_SCHEMA = ", ".join(f"{c} {t}" for c, t in tables.EXPECTED_SCHEMAS[tables.SALES])


def read_feed(spark: SparkSession, landing: str) -> DataFrame:
    """The sales feed arriving as Parquet files in ``landing``.

    A micro-batch takes every file that has arrived since the one before, so a
    delivery landed as many files is never split and batches follow arrival time.
    """
    return spark.readStream.schema(SALES_SCHEMA).parquet(landing)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; fail if the query failed."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job failed: {query.exception()}")


def ingest_bronze(feed: DataFrame, target: str, checkpoint: str,
                  source_table: str = "ventes_source") -> None:
    """Append every feed row unchanged, with its source system and table."""
    rows = feed.withColumns({SOURCE_SYSTEM: F.lit(DEFAULT_SOURCE_SYSTEM),
                             SOURCE_TABLE: F.lit(source_table)})
    run_available(rows.writeStream.format("parquet").option("path", target)
                  .outputMode("append"), checkpoint)


SEEN_SCHEMA = f"{SALES_SCHEMA}, {LOT} bigint"


def first_arrivals_of_batch(spark: SparkSession, batch: DataFrame, seen_table: str, lot: int) -> DataFrame:
    """Store and return the sales of ``batch`` arriving for the first time.

    Within the batch each sale's earliest arrival (then earliest creation)
    is kept; sales passed on by an earlier batch are dropped by an anti join
    on their keys, which are kept for the whole stream and across restarts.
    """
    first = first_per_key(batch.select(*tables.SALE_COLUMNS), ["vente_id"],
                          [F.col("recu_le").asc_nulls_last(), F.col("created_at").asc_nulls_last()])
    seen = lots.read_lots(spark, seen_table, SEEN_SCHEMA, lot - 1).select("vente_id")
    target = f"{seen_table}/{LOT}={lot}"
    layers.write_table(first.join(seen, "vente_id", "left_anti").select(*tables.SALE_COLUMNS), target)
    return spark.read.schema(SALES_SCHEMA).parquet(target)


def deduplicate(feed: DataFrame, target: str, checkpoint: str) -> None:
    """Pass on each sale's first arrival once, into ``target``."""
    spark = feed.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        first_arrivals_of_batch(spark, batch, target, batch_id + 1)

    run_available(feed.writeStream.foreachBatch(handle), checkpoint)


def read_first_arrivals(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(SEEN_SCHEMA).parquet(target).select(*tables.SALE_COLUMNS)


def maintain_daily(feed: DataFrame, sales_table: str, gold_table: str, checkpoint: str) -> None:
    """Keep Silver sales and the Gold daily table up to date from the feed.

    Each micro-batch is merged into Silver (a correction replaces its sale)
    and the days it touches are adjusted in Gold, late rows included.
    """
    spark = feed.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        lot = batch_id + 1
        if lot not in lots.stored_lots(spark, sales_table):
            lots.apply_sales(spark, batch, sales_table, lot)
        lots.refresh_gold(spark, sales_table, gold_table, lot)

    run_available(feed.writeStream.foreachBatch(handle), checkpoint)


def daily_table(spark: SparkSession, gold_table: str) -> DataFrame:
    return lots.read_gold(spark, gold_table, max(lots.stored_lots(spark, gold_table), default=0))


# --- revenue windows ---------------------------------------------------------

HOUR = clock.MICROS_PER_HOUR
WINDOW_SCHEMA = f"debut_us bigint, nb_ventes bigint, ca_total decimal(28,2), {LOT} bigint"
QUARANTINE_COLUMNS = ["vente_id", "date_vente", "montant_total", "recu_le", "fin_us"]
QUARANTINE_SCHEMA = ("vente_id bigint, date_vente timestamp_ntz, montant_total decimal(18,2), "
                     f"recu_le timestamp, fin_us bigint, {LOT} bigint")
ALLOWED_LATENESS = 48 * HOUR


def _window_rows(rows: DataFrame, length: int, step: int) -> DataFrame:
    """Each dated row once per window holding it: ``debut_us``, ``fin_us`` and
    whether it arrived too late for that window."""
    t = clock.wall_clock_micros("date_vente")
    last_start = F.floor(t / F.lit(step)) * F.lit(step)
    offsets = F.sequence(F.lit(0), F.lit(length - step), F.lit(step)) if length > step \
        else F.array(F.lit(0))
    exploded = (rows.where(F.col("date_vente").isNotNull())
                .withColumn("debut_us", F.explode(F.transform(offsets, lambda o: last_start - o))))
    end = F.col("debut_us") + F.lit(length)
    return exploded.withColumns({
        "fin_us": end,
        "__late": clock.instant_micros("recu_le") > end + F.lit(ALLOWED_LATENESS)})


def _added_to_windows(windowed: DataFrame) -> DataFrame:
    """What the rows that are not late add to each window."""
    return windowed.where(~F.col("__late")).groupBy("debut_us").agg(
        F.count(F.lit(1)).alias("nb_ventes"),
        F.sum("montant_total").cast("decimal(28,2)").alias("ca_total"))


def windows_as_of(spark: SparkSession, windows_table: str, lot: int) -> DataFrame:
    """Every window with what the batches up to ``lot`` added to it; revenue stays NULL without amounts."""
    return lots.read_lots(spark, windows_table, WINDOW_SCHEMA, lot).groupBy("debut_us").agg(
        F.sum("nb_ventes").alias("nb_ventes"), F.sum("ca_total").cast("decimal(28,2)").alias("ca_total"))


def maintain_windows(feed: DataFrame, windows_table: str, checkpoint: str,
                     length_minutes: int = 60, step_minutes: int = 60,
                     quarantine: str | None = None, closed: str | None = None,
                     first_arrivals: str | None = None) -> None:
    """Revenue per time window of ``date_vente`` (read as UTC), from the feed.

    A row counts for a window unless it arrived more than 48 hours after the
    window's end; with ``quarantine`` set, such rows are written there with
    their sale key.  With ``closed`` set, each window is also written there
    once, in the batch after which no row can still count for it (the feed
    arrives in arrival order, so that is when the latest arrival passed the
    window's end plus 48 hours).  With ``first_arrivals`` set, only each
    sale's first arrival counts (see :func:`first_arrivals_of_batch`).  A
    replayed batch rewrites what it wrote before.
    """
    spark = feed.sparkSession
    length = length_minutes * clock.MICROS_PER_MINUTE
    step = step_minutes * clock.MICROS_PER_MINUTE

    def handle(batch: DataFrame, batch_id: int) -> None:
        lot = batch_id + 1
        counted = batch if first_arrivals is None else \
            first_arrivals_of_batch(spark, batch, first_arrivals, lot)
        windowed = _window_rows(counted, length, step).persist()
        try:
            if quarantine is not None:
                layers.write_table(windowed.where(F.col("__late")).select(*QUARANTINE_COLUMNS),
                                   f"{quarantine}/{LOT}={lot}")
            layers.write_table(_added_to_windows(windowed), f"{windows_table}/{LOT}={lot}")
        finally:
            windowed.unpersist()
        if closed is not None:
            _emit_closed(spark, batch, windows_table, closed, lot, length)

    run_available(feed.writeStream.foreachBatch(handle), checkpoint)


def _emit_closed(spark: SparkSession, batch: DataFrame, windows_table: str, closed: str,
                 lot: int, length: int) -> None:
    """Write the windows that this batch closed.

    Later batches hold later arrivals only, so a window whose closing time lies
    before this batch's latest arrival receives nothing more.  Those not written
    by an earlier batch are written now.
    """
    last_arrival = batch.agg(F.max(clock.instant_micros("recu_le"))).first()[0]
    if last_arrival is None:
        return
    # A row arriving exactly 48 hours after its window's end still counts, so
    # a window is closed only when the latest arrival is strictly later.
    cutoff = last_arrival - ALLOWED_LATENESS - length
    earlier = lots.read_lots(spark, closed, WINDOW_SCHEMA, lot - 1).select("debut_us")
    newly = windows_as_of(spark, windows_table, lot).where(F.col("debut_us") < F.lit(cutoff))
    layers.write_table(newly.join(earlier, "debut_us", "left_anti"), f"{closed}/{LOT}={lot}")


def windows_frame(spark: SparkSession, windows_table: str, length_minutes: int) -> DataFrame:
    """Stored windows as rows: start, end, sales and revenue."""
    last = max(lots.stored_lots(spark, windows_table), default=0)
    return _as_rows(windows_as_of(spark, windows_table, last), length_minutes)


def closed_windows(spark: SparkSession, closed: str, length_minutes: int) -> DataFrame:
    """The windows written on closing by :func:`maintain_windows`, as the same rows."""
    return _as_rows(spark.read.schema(WINDOW_SCHEMA).parquet(closed), length_minutes)


def _as_rows(stored: DataFrame, length_minutes: int) -> DataFrame:
    start = clock.micros_to_wall_clock(F.col("debut_us"))
    end = clock.micros_to_wall_clock(F.col("debut_us") + F.lit(length_minutes
                                                              * clock.MICROS_PER_MINUTE))
    return stored.where(F.col("nb_ventes") > 0).select(
        start.alias("debut"), end.alias("fin"), "nb_ventes", "ca_total")


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Rows set aside as too late by :func:`maintain_windows`."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)


def late_audit(quarantined: DataFrame) -> DataFrame:
    """Per UTC arrival day: quarantined rows, their revenue and the worst delay."""
    delay = clock.instant_micros("recu_le") - F.col("fin_us")
    return quarantined.groupBy(clock.utc_date("recu_le").alias("date_reception")).agg(
        F.count(F.lit(1)).alias("lignes"),
        F.sum("montant_total").cast("decimal(28,2)").alias("ca_total"),
        F.max(F.floor(delay / F.lit(HOUR))).cast("long").alias("retard_max_heures"))

"""Silver sales and Gold days kept up to date delivery by delivery, as plain partitions.

A *lot* is what one delivery changed: ``<table>/lot=<n>`` holds its new and corrected sales, or the days
whose figures they moved, and is never written again once committed.  Lots are numbered in the order in which
they are applied.  A sale's row is the one in the last lot that corrected it, so reading drops replaced rows
by a join with the corrected keys alone, which are few; a day's figures are those of its last lot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import aggregates
from strata.operators.dedup import first_per_key
from strata.sources import layers, tables

LOT = "lot"
SALES_SCHEMA = (", ".join(f"{name} {kind}" for name, kind in tables.EXPECTED_SCHEMAS[tables.SALES])
                + f", remplace boolean, {LOT} bigint")
GOLD_SCHEMA = ("date date, nb_ventes bigint, ca_total decimal(28,2), panier_moyen decimal(22,6), nb_montants bigint, "
               f"{LOT} bigint")


def stored_lots(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the committed lots of a table, ascending."""
    return sorted(int(name.split("=")[1]) for name in layers.committed_children(spark, table, f"{LOT}="))


def read_lots(spark: SparkSession, table: str, schema: str, up_to: int) -> DataFrame:
    """Rows of every lot up to ``up_to``."""
    if not layers.path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).where(F.col(LOT) <= F.lit(up_to))


def sales_as_of(spark: SparkSession, table: str, lot: int) -> DataFrame:
    """One row per sale as it was after ``lot``."""
    rows = read_lots(spark, table, SALES_SCHEMA, lot)
    if sum(n <= lot for n in stored_lots(spark, table)) < 2:
        return rows
    corrected = rows.where("remplace").groupBy("vente_id").agg(F.max(LOT).alias("__last"))
    return (rows.join(corrected, "vente_id", "left")
            .where(F.col("__last").isNull() | (F.col(LOT) == F.col("__last"))).drop("__last"))


def winners(rows: DataFrame) -> DataFrame:
    """One row per sale: greatest creation time, then earliest arrival."""
    return first_per_key(rows, ["vente_id"], [F.col("created_at").desc_nulls_last(), F.col("recu_le").asc_nulls_last()])


def apply_sales(spark: SparkSession, batch: DataFrame, table: str, lot: int) -> None:
    """Store the sales that ``batch`` adds or corrects as ``lot``; applying a batch again changes nothing."""
    new = winners(batch.select(*tables.SALE_COLUMNS))
    if any(n < lot for n in stored_lots(spark, table)):
        before = sales_as_of(spark, table, lot - 1).select(
            "vente_id", F.struct("created_at", "recu_le").alias("__stored"))
        later = F.col("created_at") > F.col("__stored.created_at")
        earlier_copy = ((F.col("created_at") == F.col("__stored.created_at"))
                        & (F.col("recu_le") < F.col("__stored.recu_le")))
        compared = new.join(before, "vente_id", "left")
        changed = compared.where(F.col("__stored").isNull() | later | earlier_copy)
        new = changed.select(*tables.SALE_COLUMNS, F.col("__stored").isNotNull().alias("remplace"))
    else:
        new = new.withColumn("remplace", F.lit(False))
    layers.write_table(new, f"{table}/{LOT}={lot}")


def _gold_rows(figures: DataFrame) -> DataFrame:
    return figures.select("date", "nb_ventes", "ca_total", aggregates.mean_from_sum(
        F.col("ca_total"), F.col("nb_montants")).alias("panier_moyen"), "nb_montants")


def days_as_of(spark: SparkSession, gold_table: str, lot: int) -> DataFrame:
    """The stored figures of every day as they were after ``lot``, days left without sales included."""
    rows = read_lots(spark, gold_table, GOLD_SCHEMA, lot)
    values = [field.split()[0] for field in GOLD_SCHEMA.split(", ")[1:-1]]
    return rows.groupBy("date").agg(F.max_by(F.struct(*values), LOT).alias("last")).select("date", "last.*")


def _moved(sales: DataFrame, sign: int) -> DataFrame:
    """What ``sales`` add to (1) or take from (-1) the figures of their days."""
    return sales.groupBy(F.to_date("date_vente").alias("date")).agg(
        (F.count(F.lit(1)) * sign).alias("nb_ventes"),
        (F.coalesce(F.sum("montant_total"), F.lit(0)) * sign).cast("decimal(28,2)").alias("ca_total"),
        (F.count("montant_total") * sign).alias("nb_montants"))


def refresh_gold(spark: SparkSession, sales_table: str, gold_table: str, lot: int) -> None:
    """Bring the Gold days to ``lot`` of the sales, writing only the days whose figures moved.

    New sales are added to the figures of their days, and the rows that corrections replaced are taken away.
    A day left without sales is stored with none and no longer shown.
    """
    done = stored_lots(spark, gold_table)
    if lot in done:
        return
    before = max((n for n in done if n < lot), default=None)
    if before is None:
        days = _gold_rows(aggregates.daily_figures(sales_as_of(spark, sales_table, lot)))
    else:
        changed = read_lots(spark, sales_table, SALES_SCHEMA, lot).where(F.col(LOT) > before).select("vente_id").distinct()
        new = sales_as_of(spark, sales_table, lot).join(changed, "vente_id", "left_semi")
        replaced = sales_as_of(spark, sales_table, before).join(changed, "vente_id", "left_semi")
        moved = _moved(new, 1).unionByName(_moved(replaced, -1))
        touched = moved.select(F.col("date").alias("__date")).distinct()
        stored = days_as_of(spark, gold_table, before).join(touched, F.col("date").eqNullSafe(F.col("__date")), "left_semi")
        summed = moved.unionByName(stored.select(*moved.columns)).groupBy("date").agg(
            F.sum("nb_ventes").alias("nb_ventes"), F.sum("ca_total").cast("decimal(28,2)").alias("ca_total"),
            F.sum("nb_montants").alias("nb_montants"))
        days = _gold_rows(summed.withColumn("ca_total", F.when(F.col("nb_montants") > 0, F.col("ca_total"))))
    layers.write_table(days.orderBy(F.col("date").asc_nulls_first()), f"{gold_table}/{LOT}={lot}")


def read_gold(spark: SparkSession, gold_table: str, lot: int) -> DataFrame:
    """The Gold daily table after ``lot``: days with sales, by date, the missing date first."""
    return (days_as_of(spark, gold_table, lot).where(F.col("nb_ventes") > 0).select(*aggregates.DAILY_COLUMNS)
            .orderBy(F.col("date").asc_nulls_first()))

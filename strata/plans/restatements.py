"""How later loads changed daily sales figures that were already published.

A load changes a day's figures only through sales it delivers or corrects.  Each sale is therefore followed
over the loads that delivered rows of it, and only its moves are summed: taken off the day it counted on,
added to the day it counts on now.  No load's Silver or Gold is rebuilt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources import calendar, tables

MONEY_SUM = "decimal(28,2)"


def gold_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Days whose published sales or revenue a later load changed, with the figures before and after.

    ``ventes_nouvelles`` and ``ca_nouvelles`` are the part due to sales first delivered by that load; the rest
    comes from corrections.  Sales without a date form a day of their own.
    """
    loads = calendar.read_loads(spark, root)
    # The first load that ran after a row arrived; NULL while it waits for the next one.
    load = reduce(lambda later, ld: F.when(F.col("recu_le") <= calendar.instant_literal(ld.ran_at), ld.load_id)
                  .otherwise(later), reversed(loads), F.lit(None).cast("int"))
    # The latest correction counts, and its first delivery.
    state = F.struct("created_at", (-F.unix_micros("recu_le")).alias("received"),
                     F.to_date("date_vente").alias("date"), F.col("montant_total").alias("amount"))
    delivered = tables.sales(spark, root).withColumn("load_id", load).where("load_id is not null").groupBy(
        "vente_id", "load_id").agg(F.max(state).alias("state"))
    by_sale = Window.partitionBy("vente_id").orderBy("load_id")
    followed = delivered.withColumn("now", F.max("state").over(by_sale)).withColumn("was", F.lag("now").over(by_sale))
    first = F.col("was").isNull()
    moves = followed.where(first | (F.col("now") != F.col("was"))).select("load_id", F.inline(F.array(
        F.struct(F.col("now.date").alias("date"), F.col("now.amount").alias("amount"), F.lit(1).alias("n"),
                 first.alias("new")),
        F.struct(F.col("was.date").alias("date"), (-F.col("was.amount")).cast("decimal(18,2)").alias("amount"),
                 F.when(first, 0).otherwise(-1).alias("n"), F.lit(False).alias("new"))))).where("n != 0")
    per_load = moves.groupBy("date", "load_id").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("ca"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("n")).otherwise(0)).alias("amounts"),
        F.count_if("new").alias("ventes_nouvelles"),
        F.coalesce(F.sum(F.when(F.col("new"), F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("ca_nouvelles"))
    by_day = Window.partitionBy("date").orderBy("load_id")
    after = per_load.select("*", *[F.sum(c).over(by_day).alias(f"all_{c}") for c in ("n", "ca", "amounts")])
    before = {c: F.col(f"all_{c}") - F.col(c) for c in ("n", "ca", "amounts")}
    figures = after.select(
        "load_id", "date", before["n"].alias("nb_avant"), F.col("all_n").alias("nb_apres"),
        F.when(before["amounts"] > 0, before["ca"]).cast(MONEY_SUM).alias("ca_avant"),
        F.when(F.col("all_amounts") > 0, F.col("all_ca")).cast(MONEY_SUM).alias("ca_apres"),
        "ventes_nouvelles", "ca_nouvelles")
    return figures.where((F.col("nb_avant") > 0) & (
        (F.col("nb_avant") != F.col("nb_apres")) | ~F.col("ca_avant").eqNullSafe(F.col("ca_apres"))))

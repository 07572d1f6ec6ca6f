"""Gold jobs: daily sales table, totals, best days and the sales report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import aggregates
from strata.plans import lots
from strata.plans.lake import lake_path
from strata.plans.silver import sales_table, silver_sales
from strata.sources import layers


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales, revenue and mean basket (as a DOUBLE) from Silver sales."""
    return aggregates.daily_with_exact_mean(silver_sales(spark, root))


def write_gold_daily(daily: DataFrame, path: str) -> None:
    """Write the Gold daily table sorted by date, the NULL date first."""
    layers.write_table(daily.orderBy(F.col("date").asc_nulls_first()), path)


def gold_daily_sales(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The stored Gold daily sales table, with the days refreshed that new deliveries touched."""
    path = lake_path(spark, root, "gold", "ventes_quotidiennes", lake=lake)
    sales, lot = sales_table(spark, root, lake)
    lots.refresh_gold(spark, sales, path, lot)
    return lots.read_gold(spark, path, lot)


def sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Overall totals with the unweighted and the weighted mean basket, unrounded."""
    t = aggregates.totals(aggregates.daily_figures(silver_sales(spark, root)))
    return t.select("total_ventes", "ca_global",
                    F.col("panier_moyen_global").cast("double").alias("panier_moyen_global"),
                    F.col("panier_moyen_pondere").cast("double").alias("panier_moyen_pondere"))


def top_days(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` days with the highest revenue, best first."""
    best = aggregates.top_days(aggregates.gold_daily(silver_sales(spark, root)), k)
    return best.select("rang", "date", "nb_ventes", "ca_total", "panier_moyen")


DEFAULT_REPORT_TIME = dt.datetime(2026, 1, 2, 6, 0)


def report_from_figures(figures: DataFrame, report_time: dt.datetime) -> DataFrame:
    """The one-row sales report over daily figures.

    Mean baskets are rounded half-even to cents; ``top_jours`` lists the five
    best days.  With no sales every value but the report time is NULL and the
    list is empty.
    """
    best = aggregates.top_days(figures.select(*aggregates.DAILY_COLUMNS), 5) \
        .select("date", "rang")
    # The five best days are marked by a join on the date (at most five rows
    # on that side), so one aggregate computes the totals and gathers them.
    marked = figures.join(F.broadcast(best), "date", "left")
    summary = aggregates.totals(marked, extra=[F.sort_array(F.collect_list(
        F.when(F.col("rang").isNotNull(), F.struct("rang", "date")))).alias("best")])
    stamp = report_time.strftime("%Y-%m-%d %H:%M")
    return summary.select(
        F.lit(stamp).alias("rapport_le"),
        "total_ventes",
        "ca_global",
        F.bround("panier_moyen_global", 2).cast("decimal(38,2)").alias("panier_moyen_global"),
        F.bround("panier_moyen_pondere", 2).cast("decimal(38,2)").alias("panier_moyen_pondere"),
        F.transform("best", lambda s: s["date"]).alias("top_jours"))


def sales_report(spark: SparkSession, root: str,
                 report_time: dt.datetime = DEFAULT_REPORT_TIME) -> DataFrame:
    """Sales report for the whole feed, stamped with ``report_time``."""
    return report_from_figures(aggregates.daily_figures(silver_sales(spark, root)),
                               report_time)

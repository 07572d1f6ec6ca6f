"""Incremental loads: Silver sales upserted and Gold days refreshed load by load.

Each load reads only the sales received since the load before and stores only the sales and days it changes,
as a lot numbered like the load (:mod:`strata.plans.lots`).  The first load asked for starts from everything
received before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import aggregates
from strata.plans import lots
from strata.plans.lake import lake_path
from strata.sources import calendar, tables


def received(spark: SparkSession, root: str, up_to: calendar.Load, after: calendar.Load | None = None) -> DataFrame:
    """Feed rows that a load finds, leaving out what the load ``after`` found already."""
    rows = tables.sales(spark, root).where(F.col("recu_le") <= calendar.instant_literal(up_to.ran_at))
    return rows if after is None else rows.where(F.col("recu_le") > calendar.instant_literal(after.ran_at))


def upsert_silver(spark: SparkSession, root: str, load_id: int, table: str) -> bool:
    """Apply every load up to ``load_id`` that the table lacks; false if the table begins with a later load."""
    calendar.load_info(spark, root, load_id)
    loads = calendar.read_loads(spark, root, up_to=load_id)
    stored = lots.stored_lots(spark, table)
    if not stored and len(loads) > 1:
        lots.apply_sales(spark, received(spark, root, loads[-2]), table, loads[-2].load_id)
        stored = [loads[-2].load_id]
    if stored and load_id < stored[0]:
        return False
    for before, load in zip([None, *loads], loads, strict=False):
        if load.load_id not in stored and load.load_id > min(stored, default=0):
            lots.apply_sales(spark, received(spark, root, load, before), table, load.load_id)
    return True


def silver_sales_upsert(spark: SparkSession, root: str, load_id: int = 10, lake: str | None = None) -> DataFrame:
    """Silver sales after upserting the sales received since the last load stored.

    A load before the first one stored is worked out from the feed.
    """
    table = lake_path(spark, root, "silver", "ventes_par_chargement", lake=lake)
    if upsert_silver(spark, root, load_id, table):
        sales = lots.sales_as_of(spark, table, load_id)
    else:
        sales = lots.winners(received(spark, root, calendar.load_info(spark, root, load_id)))
    return sales.select(*tables.SILVER_SALE_COLUMNS)


def incremental_gold_refresh(spark: SparkSession, root: str, load_id: int = 10, lake: str | None = None) -> DataFrame:
    """Gold daily sales after refreshing only the days touched by a load."""
    sales_table = lake_path(spark, root, "silver", "ventes_par_chargement", lake=lake)
    gold_table = lake_path(spark, root, "gold", "ventes_quotidiennes_par_chargement", lake=lake)
    if not upsert_silver(spark, root, load_id, sales_table):
        sales = lots.winners(received(spark, root, calendar.load_info(spark, root, load_id)))
        return aggregates.gold_daily(sales).orderBy(F.col("date").asc_nulls_first())
    for lot in lots.stored_lots(spark, sales_table):
        if lot <= load_id:
            lots.refresh_gold(spark, sales_table, gold_table, lot)
    return lots.read_gold(spark, gold_table, load_id)

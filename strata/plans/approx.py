"""Cheap approximate figures over Silver sales, for the whole feed at any size.

* distinct buying customers per day with HyperLogLog++ sketches, merged
  map-side, so no per-day set of keys is ever shuffled;
* monthly amount quantiles with Spark's approximate percentile sketch
  (rank error 1 / ``accuracy``), never sorting a month's amounts;
* heavy-hitter products: per-product counts are reduced map-side by the
  partial aggregate, which is already as small as a sketch would be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.silver import silver_sales

DISTINCT_RELATIVE_ERROR = 0.01
QUANTILE_ACCURACY = 10_000


def approx_daily_customers(spark: SparkSession, root: str,
                           relative_error: float = DISTINCT_RELATIVE_ERROR) -> DataFrame:
    """Estimated distinct buying customers and exact sales per day."""
    sales = silver_sales(spark, root).where(F.col("date_vente").isNotNull())
    return sales.groupBy(F.to_date("date_vente").alias("date")).agg(
        F.approx_count_distinct("client_id", relative_error).alias("clients_approx"),
        F.count(F.lit(1)).alias("ventes"))


def approx_amount_quantiles(spark: SparkSession, root: str,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale amounts per month."""
    sales = silver_sales(spark, root).where(
        F.col("date_vente").isNotNull() & F.col("montant_total").isNotNull())
    q = F.percentile_approx("montant_total", [0.5, 0.9, 0.99], accuracy)
    grouped = sales.groupBy(F.date_format("date_vente", "yyyy-MM").alias("mois")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return grouped.select("mois", "n", *[F.col("q")[i].cast("decimal(18,2)").alias(name)
                                         for i, name in enumerate(["p50", "p90", "p99"])])


def approx_top_products(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all sales with a product."""
    sales = silver_sales(spark, root).where(F.col("produit_id").isNotNull())
    counts = sales.groupBy("produit_id").agg(F.count(F.lit(1)).alias("ventes_approx"))
    total = counts.agg(F.sum("ventes_approx")).first()[0] or 0
    return counts.where(F.col("ventes_approx") >= F.lit(total) * F.lit(share))

"""Customer jobs: who is active, who is registered twice, and what was known about whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import text
from strata.operators import aggregates, bitemporal, cleaning, near_names
from strata.plans.silver import dedup_customers, silver_sales
from strata.sources import calendar, tables


def active_customers_28d(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Exact number of different customers who bought within the last ``days`` days, per calendar day."""
    return aggregates.trailing_distinct(silver_sales(spark, root), "client_id", "date_vente", days, "clients_28j")


def customer_near_duplicates(spark: SparkSession, root: str, load_id: int = 10) -> DataFrame:
    """Pairs of customers of one city whose full names are equal or one character apart.

    Different names are compared once, however many customers bear them; pairs of customers appear only in
    the result.  Case and outer spaces don't matter, accents do.
    """
    upper = dedup_customers(spark, root, load_id).select(
        "client_id", *[text.normalised_key(c).alias(c) for c in ("nom", "prenom", "ville")])
    named = upper.select("client_id", "ville", F.concat("nom", F.lit(" "), "prenom").alias("name")).dropna()
    shared = named.groupBy("ville", "name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = near_names.one_edit_apart(named, "ville", "name").withColumn("distance", F.lit(1)).unionByName(
        shared.select("ville", F.col("name").alias("first"), F.col("name").alias("second"),
                      F.lit(0).alias("distance")))
    first = named.select("ville", F.col("name").alias("first"), F.col("client_id").alias("a"))
    second = named.select("ville", F.col("name").alias("second"), F.col("client_id").alias("b"))
    return (pairs.join(first, ["ville", "first"]).join(second, ["ville", "second"])
            .where((F.col("distance") == 1) | (F.col("a") < F.col("b")))
            .select(F.least("a", "b").alias("client_a"), F.greatest("a", "b").alias("client_b"), "distance"))


def customer_bitemporal_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's e-mail, city and segment by when they held and by when the warehouse knew.

    ``valide_du`` and ``valide_au`` bound the time a state held, ``connu_du`` and ``connu_au`` the time during
    which that was believed; later loads may correct what earlier reports used.
    """
    observed = cleaning.dedup_customers_per_load(tables.customer_extracts(spark, root)).join(
        F.broadcast(calendar.loads_frame(spark, root)), "load_id")
    known = bitemporal.beliefs(observed, "client_id", "load_id", "updated_at", "horodatage",
                               ["email", "ville", "segment"])
    return known.select("client_id", "email", "ville", "segment", F.col("valid_from").alias("valide_du"),
                        F.col("valid_to").alias("valide_au"), F.col("known_from").alias("connu_du"),
                        F.col("known_to").alias("connu_au"))

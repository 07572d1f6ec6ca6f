"""Product recommendations from what customers bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.similarity import most_similar_sets
from strata.plans.silver import silver_sales

WALK_IN_ACCOUNT = 1  # shared by all shoppers without an account, so it says nothing about taste


def products_bought_together(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each product the ``k`` others whose buyers overlap most with its own.

    Buyers are distinct customers; ``similarite`` is the share of the buyers of either product who bought both.
    """
    buyers = silver_sales(spark, root).where(F.col("client_id") != WALK_IN_ACCOUNT)
    return most_similar_sets(buyers, "produit_id", "client_id", k).select(
        F.col("item").alias("produit_id"), F.col("rank").alias("rang"), F.col("other").alias("produit_associe"),
        F.col("common").alias("communs"), F.col("similarity").alias("similarite"))

"""Returned units matched to the purchases they came from.

The units a customer bought of a product are numbered in the order of purchase.  Returns always take the
oldest units left, so each return takes a run of these numbers, beginning where the return before it ended.
Where it ends follows from running sums and a running minimum; no purchase queue is replayed, and a customer
with very many sales is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.running import with_running
from strata.plans.silver import silver_sales

KEYS = ["client_id", "produit_id"]
UNITS_PER_PART = 4096


def match_returns(sales: DataFrame) -> DataFrame:
    """One row per return and purchase it takes units from, and one for units that no purchase explains.

    ``sales`` has one row per ``vente_id``.  Returns are settled in order of time, then key, from the oldest
    purchases made before them.
    """
    q = F.col("quantite").cast("long")
    bought, returned = F.greatest(q, F.lit(0)), F.greatest(-q, F.lit(0))
    moves = sales.select("vente_id", *KEYS, "date_vente", bought.alias("bought"), returned.alias("returned")).where(
        "client_id is not null and produit_id is not null and date_vente is not null and bought + returned > 0")
    # A purchase of the same instant comes after the return: it was not made before it.
    in_time = [F.col("date_vente"), F.col("bought") > 0, F.col("vente_id")]
    summed = with_running(moves, KEYS, F.to_date("date_vente"), in_time, {
        "all_bought": ("sum", F.col("bought")), "all_returned": ("sum", F.col("returned"))})
    purchases = summed.where("bought > 0").select(
        *KEYS, (F.col("all_bought") - F.col("bought")).alias("start"), F.col("all_bought").alias("end"),
        "vente_id", "date_vente").select(
        *KEYS, "start", F.struct("start", "end", "vente_id", "date_vente").alias("purchase"))
    # After a return, the units settled are those settled before plus its own, but no more than were bought.
    # Without the recursion: all units returned, less the worst shortage met so far.
    returns = with_running(summed.where("returned > 0"), KEYS, F.to_date("date_vente"), in_time, {
        "spare": ("min", F.col("all_bought") - F.col("all_returned"))}, including=False)
    start = F.col("all_returned") - F.col("returned") + F.least(F.col("spare"), F.lit(0))
    settled = returns.withColumn("start", start).withColumn(
        "end", F.least(F.col("start") + F.col("returned"), F.col("all_bought")))
    run = F.struct("start", "end", "vente_id", "date_vente")
    taking = settled.where(F.col("end") > F.col("start")).select(*KEYS, "start", run.alias("return"))
    # A piece begins wherever a return's or a purchase's run does; the latest of each then hold it.
    begins = taking.unionByName(purchases, allowMissingColumns=True).groupBy(*KEYS, "start").agg(
        F.max("return").alias("return"), F.max("purchase").alias("purchase"))
    pieces = with_running(begins, KEYS, F.floor(F.col("start") / UNITS_PER_PART), [F.col("start")], {
        "r": ("max", F.col("return")), "p": ("max", F.col("purchase"))})
    units = F.least(F.col("r.end"), F.col("p.end")) - F.col("start")
    matched = pieces.where(F.col("r").isNotNull() & F.col("p").isNotNull() & (units > 0)).select(
        F.col("r.vente_id").alias("vente_retour"), F.col("p.vente_id").alias("vente_achat"), *KEYS,
        F.col("r.date_vente").alias("date_retour"), F.col("p.date_vente").alias("date_achat"), units.alias("unites"))
    missing = F.col("returned") - (F.col("end") - F.col("start"))
    unexplained = settled.where(missing > 0).select(
        F.col("vente_id").alias("vente_retour"), F.lit(None).cast("long").alias("vente_achat"), *KEYS,
        F.col("date_vente").alias("date_retour"), F.lit(None).cast("timestamp_ntz").alias("date_achat"),
        missing.alias("unites"))
    return matched.unionByName(unexplained)


def returns_matched(spark: SparkSession, root: str) -> DataFrame:
    """Returned units with the purchases they came from, to charge them to the sale that earned the revenue."""
    return match_returns(silver_sales(spark, root))

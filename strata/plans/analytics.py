"""Sales analytics over Silver sales: feed health, customer-version joins,
calendars, rollups, rankings, cohorts, sessions and identity groups.

Grouped figures use hash aggregates with a partial phase, so the hot counter
account and the best-selling products are reduced map-side.  Joins of sales
to customer-level or product-level tables spread the hot keys over several
tasks; see :mod:`strata.operators.joins`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import clock, text
from strata.operators import aggregates, graph, joins, ranking, sessions
from strata.plans.history import scd2_history
from strata.plans.silver import silver_sales
from strata.sources import tables

MONEY_SUM = "decimal(28,2)"


def _dated_sales(spark: SparkSession, root: str) -> DataFrame:
    return silver_sales(spark, root).where(F.col("date_vente").isNotNull())


def _month(c: str = "date_vente"):
    return F.date_format(c, "yyyy-MM")


def _known_keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))


# --- feed health -----------------------------------------------------------

def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales whose set customer or product key is unknown elsewhere."""
    sales = silver_sales(spark, root).select("vente_id", "client_id", "produit_id")
    clients = _known_keys(tables.customer_extracts(spark, root), "client_id", "__c")
    products = _known_keys(tables.catalogue(spark, root), "produit_id", "__p")
    hot = joins.hot_keys(sales, "produit_id")
    flagged = joins.join_splitting_hot_keys(sales, clients, "client_id", "vente_id")
    flagged = joins.join_splitting_hot_keys(flagged, products, "produit_id", "vente_id", hot=hot)
    unknown_client = F.col("client_id").isNotNull() & F.col("__c").isNull()
    unknown_product = F.col("produit_id").isNotNull() & F.col("__p").isNull()
    return (flagged.where(unknown_client | unknown_product)
            .select("vente_id", "client_id", "produit_id",
                    unknown_client.alias("client_inconnu"),
                    unknown_product.alias("produit_inconnu")))


def duplicate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales delivered more than once: copies, versions, amount change, arrivals."""
    m = F.col("montant_total")
    grouped = tables.sales(spark, root).groupBy("vente_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("created_at").alias("versions"),
        F.min(m).alias("__lo"), F.max(m).alias("__hi"), F.count(m).alias("__n"),
        F.min("recu_le").alias("premiere_reception"),
        F.max("recu_le").alias("derniere_reception"))
    # More than one distinct amount, NULL counting as a value.
    changed = F.coalesce(F.col("__lo") != F.col("__hi"), F.lit(False)) | (
        (F.col("__n") > 0) & (F.col("__n") < F.col("copies")))
    return (grouped.where(F.col("copies") > 1)
            .select("vente_id", "copies", "versions", changed.alias("montant_change"),
                    "premiere_reception", "derniere_reception"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per sale day: feed rows, rows arriving over 24 hours after the day ended,
    and the worst delay in whole hours."""
    rows = tables.sales(spark, root).where(F.col("date_vente").isNotNull())
    day = F.to_date("date_vente")
    day_end = clock.day_start_micros(F.date_add(day, 1))
    delay = clock.instant_micros("recu_le") - day_end
    late = delay > F.lit(clock.MICROS_PER_DAY)
    return rows.groupBy(day.alias("date")).agg(
        F.count(F.lit(1)).alias("lignes"),
        F.count_if(late).alias("en_retard"),
        F.max(F.when(late, F.floor(delay / F.lit(clock.MICROS_PER_HOUR)))).cast("long")
        .alias("retard_max_heures"))


def gold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales and revenue against the Gold daily sums (one row); fails when they disagree."""
    from strata.plans.gold import gold_daily_sales
    silver = silver_sales(spark, root).agg(
        F.count(F.lit(1)).alias("ventes_silver"),
        F.sum("montant_total").cast("decimal(38,2)").alias("ca_silver"))
    gold = gold_daily_sales(spark, root).agg(
        F.sum("nb_ventes").alias("ventes_gold"),
        F.sum("ca_total").cast("decimal(38,2)").alias("ca_gold"))
    both = aggregates.side_by_side(silver, gold)
    agree = (F.col("ventes_silver") == F.col("ventes_gold")) & \
        F.col("ca_silver").eqNullSafe(F.col("ca_gold"))
    return both.select("ventes_silver", "ventes_gold", "ca_silver", "ca_gold",
                       F.when(agree, F.lit(True)).otherwise(F.raise_error(F.lit(
                           "Gold does not agree with Silver sales")).cast("boolean")).alias("accord"))


# --- sales joined to customer versions and products ------------------------

def attach_customer_version(sales: DataFrame, dim: DataFrame, hot: dict | None = None) -> DataFrame:
    """Each sale with the customer version valid on its sale date (or NULLs).

    An equi-join on the customer key with the validity interval as a join
    condition; see :mod:`strata.operators.joins` for the hot customer keys,
    which ``hot`` takes when ``sales`` is not a stored table.
    """
    versions = dim.select("client_id", "client_key", "segment", "ville",
                          F.col("date_debut").alias("__from"), F.col("date_fin").alias("__to"))
    sale_day = F.to_date("date_vente")
    valid = ((F.col("__from") <= sale_day)
             & (F.col("__to").isNull() | (sale_day <= F.col("__to"))))
    return joins.join_splitting_hot_keys(sales, versions, "client_id", "vente_id", "left", valid, hot) \
        .drop("__from", "__to")


def sales_with_customer_version(spark: SparkSession, root: str) -> DataFrame:
    """Each Silver sale with the segment and city its customer had that day."""
    sales = silver_sales(spark, root).select("vente_id", "client_id", "date_vente",
                                                   "montant_total")
    return attach_customer_version(sales, scd2_history(spark, root)).select(
        "vente_id", "client_id", "date_vente", "montant_total", "client_key", "segment", "ville")


def monthly_revenue_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales, revenue and buying customers by segment held at sale time."""
    sales = sales_with_customer_version(spark, root).where(F.col("date_vente").isNotNull())
    return sales.groupBy(_month().alias("mois"), "segment").agg(
        F.count(F.lit(1)).alias("nb_ventes"),
        F.sum("montant_total").cast(MONEY_SUM).alias("ca_total"),
        F.count_distinct("client_id").alias("clients"))


def monthly_revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales and revenue by city at sale time, spellings merged."""
    sales = sales_with_customer_version(spark, root).where(F.col("date_vente").isNotNull())
    return sales.groupBy(_month().alias("mois"), text.normalised_key("ville").alias("ville")) \
        .agg(F.count(F.lit(1)).alias("nb_ventes"),
             F.sum("montant_total").cast(MONEY_SUM).alias("ca_total"))


def category_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales, units and revenue per product category.

    Sales are summed per product and day first, so the catalogue is joined to
    few rows and no product is hot.
    """
    per_product = _dated_sales(spark, root).groupBy(
        F.to_date("date_vente").alias("date"), "produit_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantite").alias("unites"),
        F.sum("montant_total").alias("ca"))
    products = tables.catalogue(spark, root).select("produit_id", "categorie")
    return per_product.join(products, "produit_id", "left").groupBy("date", "categorie").agg(
        F.sum("n").alias("nb_ventes"), F.sum("unites").cast("long").alias("unites"),
        F.sum("ca").cast(MONEY_SUM).alias("ca_total"))


def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by year, month and day with subtotals and a grand total, from the daily sums."""
    days = _dated_sales(spark, root).groupBy(F.to_date("date_vente").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("montant_total").alias("ca"))
    rolled = days.rollup(F.year("date").alias("annee"), F.month("date").alias("mois"),
                         F.dayofmonth("date").alias("jour")).agg(
        F.sum("n").alias("nb_ventes"),
        F.sum("ca").cast(MONEY_SUM).alias("ca_total"),
        F.grouping_id().alias("__gid"))
    level = (F.lit(3) - F.bit_count(F.col("__gid"))).cast("int")
    return rolled.select(F.col("annee").cast("int"), F.col("mois").cast("int"),
                         F.col("jour").cast("int"), level.alias("niveau"), "nb_ventes", "ca_total")


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue over product category and customer segment with every subtotal."""
    sales = silver_sales(spark, root).select("vente_id", "client_id", "produit_id",
                                                   "date_vente", "montant_total")
    versioned = attach_customer_version(sales, scd2_history(spark, root))
    per_product = versioned.groupBy("produit_id", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.sum("montant_total").alias("ca"))
    products = tables.catalogue(spark, root).select("produit_id", "categorie")
    cubed = per_product.join(products, "produit_id", "left").cube("categorie", "segment").agg(
        F.grouping("categorie").alias("__gc"), F.grouping("segment").alias("__gs"),
        F.sum("n").alias("nb_ventes"),
        F.sum("ca").cast(MONEY_SUM).alias("ca_total"))
    return cubed.select("categorie", "segment", (F.col("__gc") == 1).alias("tous_categorie"),
                        (F.col("__gs") == 1).alias("tous_segment"), "nb_ventes", "ca_total")


PIVOT_YEARS = (2023, 2024, 2025)


def monthly_pivot_by_year(spark: SparkSession, root: str,
                          years: tuple[int, ...] = PIVOT_YEARS) -> DataFrame:
    """Monthly revenue with one column per year; all twelve months present."""
    sales = _dated_sales(spark, root)
    pivoted = (sales.withColumn("__year", F.year("date_vente"))
               .groupBy(F.month("date_vente").alias("mois"))
               .pivot("__year", list(years))
               .agg(F.sum("montant_total").cast(MONEY_SUM)))
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("mois"))
    return months.join(pivoted, "mois", "left").select(
        "mois", *[F.col(str(y)).alias(f"ca_{y}") for y in years])


def top_products_per_category(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest revenue in each category."""
    sales = silver_sales(spark, root).where(F.col("produit_id").isNotNull())
    per_product = sales.groupBy("produit_id").agg(
        F.sum("montant_total").cast(MONEY_SUM).alias("ca_total"))
    products = tables.catalogue(spark, root).where(F.col("categorie").isNotNull()) \
        .select("produit_id", "categorie")
    ranked = per_product.where(F.col("ca_total").isNotNull()).join(products, "produit_id")
    order = Window.partitionBy("categorie").orderBy(F.col("ca_total").desc(), "produit_id")
    return (ranked.withColumn("rang", F.row_number().over(order).cast("int"))
            .where(F.col("rang") <= k)
            .select("categorie", "rang", "produit_id", "ca_total"))


def top_customers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest revenue (a bounded top-k)."""
    sales = silver_sales(spark, root).where(F.col("client_id").isNotNull())
    per_client = sales.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("nb_ventes"),
        F.sum("montant_total").cast(MONEY_SUM).alias("ca_total"))
    order = [F.col("ca_total").desc(), F.col("client_id").asc()]
    best = per_client.where(F.col("ca_total").isNotNull()).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rang"),
                       "client_id", "nb_ventes", "ca_total")


# --- calendars -------------------------------------------------------------

def daily_sales_filled(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day from the first to the last sale date, gaps as zero."""
    daily = aggregates.gold_daily(silver_sales(spark, root))
    return aggregates.fill_calendar(daily, {"nb_ventes": "bigint", "ca_total": MONEY_SUM})


def rolling_revenue_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day trailing sales and revenue for every calendar day."""
    filled = daily_sales_filled(spark, root)
    return aggregates.trailing_sums(filled, 7, {"nb_ventes": ("ventes_7j", "bigint"),
                                                "ca_total": ("ca_7j", "decimal(38,2)")})


def cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running revenue since the start and since the first of the year.

    The running sum is per year (a window partitioned by year); the totals of
    the earlier years come from a one-row-per-year table.
    """
    filled = daily_sales_filled(spark, root).withColumn("__year", F.year("date"))
    in_year = Window.partitionBy("__year").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    yearly = filled.groupBy("__year").agg(F.sum("ca_total").alias("__year_total"))
    before = yearly.select("__year", F.coalesce(
        F.sum("__year_total").over(Window.orderBy("__year").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    running = filled.withColumn("ca_annee", F.sum("ca_total").over(in_year).cast("decimal(38,2)"))
    return running.join(F.broadcast(before), "__year").select(
        "date", (F.col("__before") + F.col("ca_annee")).cast("decimal(38,2)").alias("ca_cumule"),
        "ca_annee")


def daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct buying customers, and sales, per day."""
    return _dated_sales(spark, root).groupBy(F.to_date("date_vente").alias("date")).agg(
        F.count_distinct("client_id").alias("clients"), F.count(F.lit(1)).alias("ventes"))


# --- customers -------------------------------------------------------------

RFM_REFERENCE_DATE = dt.date(2026, 1, 1)


def customer_rfm(spark: SparkSession, root: str,
                 reference_date: dt.date = RFM_REFERENCE_DATE) -> DataFrame:
    """Recency, frequency and monetary value per customer with quintile scores.

    Scores come from exact global positions (see :mod:`strata.operators.ranking`).
    """
    sales = _dated_sales(spark, root).where(F.col("client_id").isNotNull())
    per_client = sales.groupBy("client_id").agg(
        F.to_date(F.max("date_vente")).alias("derniere_vente"),
        F.count(F.lit(1)).alias("frequence"),
        F.coalesce(F.sum("montant_total"), F.lit(0)).cast(MONEY_SUM).alias("montant"))
    per_client = per_client.withColumn(
        "recence_jours", F.datediff(F.lit(reference_date), F.col("derniere_vente")).cast("int"))
    n = per_client.count()
    if n == 0:
        return per_client.select("client_id", "derniere_vente", "recence_jours", "frequence",
                                 "montant", *[F.lit(None).cast("int").alias(c)
                                              for c in ("r_score", "f_score", "m_score")])
    total = F.lit(n)
    scored = ranking.with_global_position(
        per_client, [F.col("frequence").asc(), F.col("client_id").asc()], "__pf")
    scored = ranking.with_global_position(
        scored, [F.col("montant").asc(), F.col("client_id").asc()], "__pm")
    scored = ranking.with_global_position(
        scored, [F.col("recence_jours").desc(), F.col("client_id").asc()], "__pr")
    return scored.select(
        "client_id", "derniere_vente", "recence_jours", "frequence", "montant",
        ranking.quantile_score(F.col("__pr"), total).alias("r_score"),
        ranking.quantile_score(F.col("__pf"), total).alias("f_score"),
        ranking.quantile_score(F.col("__pm"), total).alias("m_score"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-purchase-month cohort buying in each later month."""
    sales = _dated_sales(spark, root).where(F.col("client_id").isNotNull())
    month_start = F.trunc("date_vente", "month")
    active = sales.select("client_id", month_start.alias("mois")).distinct()
    first = active.groupBy("client_id").agg(F.min("mois").alias("cohorte_mois"))
    sizes = first.groupBy("cohorte_mois").agg(F.count(F.lit(1)).alias("taille"))
    elapsed = F.months_between("mois", "cohorte_mois").cast("int")
    counts = (active.join(first, "client_id")
              .groupBy("cohorte_mois", elapsed.alias("mois_ecoules"))
              .agg(F.count(F.lit(1)).alias("actifs")))
    return counts.join(sizes, "cohorte_mois").select(
        F.date_format("cohorte_mois", "yyyy-MM").alias("cohorte"), "mois_ecoules", "taille",
        "actifs", (F.col("actifs") / F.col("taille")).cast("double").alias("taux"))


def purchase_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each customer's shopping sessions: purchases more than ``gap_minutes`` apart split."""
    sales = _dated_sales(spark, root).where(F.col("client_id").isNotNull()) \
        .select("client_id", "date_vente", "montant_total")
    started = sessions.session_starts(sales, "client_id", "date_vente",
                                      F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"))
    return started.groupBy("client_id", F.col("session_start").alias("debut")).agg(
        F.max("date_vente").alias("fin"), F.count(F.lit(1)).alias("nb_ventes"),
        F.sum("montant_total").cast(MONEY_SUM).alias("ca_total"))


def customer_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Groups of customer keys linked by a shared e-mail address in any extract."""
    extracts = tables.customer_extracts(spark, root).where(F.col("client_id").isNotNull())
    links = extracts.select("client_id", text.normalised_email("email").alias("adresse"))
    labels = graph.components(extracts.select("client_id"), "client_id", links, "adresse")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("taille"))
    return labels.join(sizes, "label").select("client_id", F.col("label").alias("groupe"),
                                              "taille")


def product_returns(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines, returns, returned units and return rate per product."""
    sales = silver_sales(spark, root).where(
        F.col("produit_id").isNotNull() & F.col("quantite").isNotNull()
        & (F.col("quantite") != 0))
    q = F.col("quantite")
    grouped = sales.groupBy("produit_id").agg(
        F.count_if(q > 0).alias("ventes"), F.count_if(q < 0).alias("retours"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("long").alias("unites_retournees"))
    return grouped.select("produit_id", "ventes", "retours", "unites_retournees",
                          (F.col("retours") / (F.col("ventes") + F.col("retours")))
                          .cast("double").alias("taux_retour"))

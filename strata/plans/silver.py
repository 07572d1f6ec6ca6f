"""Silver jobs: cleaned customers and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import text
from strata.operators import aggregates, cleaning
from strata.plans import lots
from strata.plans.lake import lake_path
from strata.sources import layers, tables


#: Feed files that each sales table was last found up to date with, to spare repeated looks.
_SEEN_FILES: dict[str, tuple] = {}


def sales_table(spark: SparkSession, root: str, lake: str | None = None) -> tuple[str, int]:
    """The stored Silver sales, brought up to date with the feed, and their last lot.

    Lots are numbered by the latest arrival they hold, in microseconds, so what arrived since is a filter
    on the feed's arrival time.
    """
    table = lake_path(spark, root, "silver", "ventes", lake=lake)
    done = max(lots.stored_lots(spark, table), default=None)
    files = layers.file_state(spark, tables.table_path(root, tables.SALES))
    if done is None or _SEEN_FILES.get(table) != files:
        arrived = tables.sales(spark, root)
        if done is not None:
            arrived = arrived.where(F.col("recu_le") > F.timestamp_micros(F.lit(done)))
        latest = arrived.agg(F.max(F.unix_micros("recu_le"))).first()[0]
        if done is None or latest is not None:
            done = latest or 0
            lots.apply_sales(spark, arrived, table, done)
        _SEEN_FILES[table] = files
    return table, done


def silver_sales(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Type and deduplicate the whole sales feed into the Silver sales table.

    Exactly one row per ``vente_id``: the latest correction wins.  What the feed delivered since the last
    time is merged into the stored table first; Gold and the analytics read that table, with their filters
    and columns pushed into the scan.
    """
    return lots.sales_as_of(spark, *sales_table(spark, root, lake)).select(*tables.SILVER_SALE_COLUMNS)


def dedup_customers(spark: SparkSession, root: str, load_id: int = 10) -> DataFrame:
    """One whole row per customer of one load's extract, the latest update winning."""
    return cleaning.dedup_customers(tables.extract_of_load(spark, root, load_id))


def standardise_names(spark: SparkSession, root: str) -> DataFrame:
    """Every extract row with its last name upper-cased and first name title-cased."""
    return cleaning.standardise_names(tables.customer_extracts(spark, root))


def valid_emails(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct e-mail value of the extracts, whether it is well-formed, and its rows."""
    return (tables.customer_extracts(spark, root)
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("lignes"))
            .select("email", text.is_valid_email("email").alias("valide"), "lignes"))


def silver_customers(spark: SparkSession, root: str, load_id: int = 10,
                     lake: str | None = None) -> DataFrame:
    """Clean one load's customers into Silver and write it, with its quarantine.

    Rows without ``client_id`` go to ``quarantine/clients_sans_cle``; the
    counts before and after each cleaning step go to
    ``silver/clients_comptes``.  All counts are taken from stored rows, so tasks that
    ran twice cannot change them.  The counts table is written last, so its presence
    means the load is complete.
    """
    base = lake_path(spark, root, "silver", lake=lake)
    target = f"{base}/clients/load_id={load_id}"
    counts_path = f"{base}/clients_comptes/load_id={load_id}"
    if not layers.is_committed(spark, counts_path):
        extract = tables.extract_of_load(spark, root, load_id)
        layers.write_table(cleaning.rows_without_key(extract),
                           f"{base}/quarantine/clients_sans_cle/load_id={load_id}")
        layers.write_table(cleaning.clean_customers(extract), target)
        raw = extract.agg(F.count(F.lit(1)).alias("lignes_bronze"),
                          F.count_if(F.col("client_id").isNull()).alias("rejets_cle"),
                          F.count_distinct("client_id").alias("lignes_dedup"))
        kept = layers.read_table(spark, target).agg(F.count(F.lit(1)).alias("lignes_silver"))
        counts = aggregates.side_by_side(raw, kept).select(
            "lignes_bronze", "rejets_cle", "lignes_dedup",
            (F.col("lignes_dedup") - F.col("lignes_silver")).alias("rejets_email"), "lignes_silver")
        layers.write_table(counts.coalesce(1), counts_path)
    return layers.read_table(spark, target)


def stored_silver_counts(spark: SparkSession, root: str, load_id: int = 10,
                         lake: str | None = None) -> DataFrame:
    """The counts recorded when :func:`silver_customers` cleaned a load."""
    silver_customers(spark, root, load_id, lake)
    base = lake_path(spark, root, "silver", lake=lake)
    return layers.read_table(spark, f"{base}/clients_comptes/load_id={load_id}")


def silver_counts(spark: SparkSession, root: str, load_id: int = 10) -> DataFrame:
    """Rows of one extract before cleaning, after deduplication and in Silver.

    One pass over the extract: deduplicated rows carry a flag for the e-mail
    test, and a single aggregate counts every stage.
    """
    extract = tables.extract_of_load(spark, root, load_id)
    raw = extract.agg(F.count(F.lit(1)).alias("lignes_bronze"),
                      F.count_if(F.col("client_id").isNull()).alias("rejets_cle"))
    deduped = cleaning.standardise_names(cleaning.dedup_customers(extract))
    kept = deduped.agg(F.count(F.lit(1)).alias("lignes_dedup"),
                       F.count_if(text.is_valid_email("email")).alias("lignes_silver"))
    return (aggregates.side_by_side(raw, kept)
               .select("lignes_bronze", "rejets_cle", "lignes_dedup",
                       (F.col("lignes_dedup") - F.col("lignes_silver")).alias("rejets_email"),
                       "lignes_silver"))

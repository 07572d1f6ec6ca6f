"""Silver cleaning operators: typed, deduplicated, standardised rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import text
from strata.operators.dedup import first_per_key
from strata.sources.tables import CUSTOMER_COLUMNS, SILVER_SALE_COLUMNS


def clean_sales(raw: DataFrame) -> DataFrame:
    """One row per sale: the latest correction, first delivery of it.

    Among the feed rows of a ``vente_id`` the one with the greatest
    ``created_at`` wins, then the smallest ``recu_le``; rows equal in all three
    are identical copies.  Nothing else is dropped or changed.
    """
    latest = first_per_key(raw, ["vente_id"],
                           [F.col("created_at").desc_nulls_last(),
                            F.col("recu_le").asc_nulls_last()])
    return latest.select(*SILVER_SALE_COLUMNS)


# Order of the columns that break ties between rows of one customer updated at
# the same instant (smallest value wins, NULL first).
CUSTOMER_TIE_BREAK = ["email", "ville", "segment", "nom", "prenom", "created_at"]


def dedup_customers(extract: DataFrame) -> DataFrame:
    """One whole row per customer from one extract: the latest update wins.

    Rows without ``client_id`` are left out (quarantine them with
    :func:`rows_without_key`).  Among rows updated at the same instant, the
    smallest (email, ville, segment, nom, prenom) wins, comparing by code
    point with NULL first, so the choice never depends on row order.
    """
    keyed = extract.where(F.col("client_id").isNotNull())
    order = ([F.col("updated_at").desc_nulls_last()]
             + [F.col(c).asc_nulls_first() for c in CUSTOMER_TIE_BREAK])
    return first_per_key(keyed, ["client_id"], order).select(*CUSTOMER_COLUMNS)


def dedup_customers_per_load(extracts: DataFrame) -> DataFrame:
    """:func:`dedup_customers` applied to every load's extract at once (keeps ``load_id``)."""
    keyed = extracts.where(F.col("client_id").isNotNull())
    order = ([F.col("updated_at").desc_nulls_last()]
             + [F.col(c).asc_nulls_first() for c in CUSTOMER_TIE_BREAK])
    return first_per_key(keyed, ["load_id", "client_id"], order).select(
        "load_id", *CUSTOMER_COLUMNS)


def rows_without_key(extract: DataFrame, key: str = "client_id") -> DataFrame:
    return extract.where(F.col(key).isNull())


def standardise_names(df: DataFrame, last: str = "nom", first: str = "prenom") -> DataFrame:
    """Last name in full upper case, first name in title case; nothing trimmed."""
    return df.withColumns({last: text.upper_full(last), first: text.title_case(first)})


def keep_valid_emails(df: DataFrame, column: str = "email") -> DataFrame:
    return df.where(text.is_valid_email(column))


def clean_customers(extract: DataFrame) -> DataFrame:
    """Silver customers: deduplicate, standardise names, then drop bad e-mails.

    Deduplication comes first, so a customer whose latest row has a bad
    address disappears rather than falling back to an older row.
    """
    return keep_valid_emails(standardise_names(dedup_customers(extract)))

"""CSV extract jobs: typed sales and customer rows from raw extract lines, and
the quarantine of lines that do not fit their file's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import csv_lines
from strata.sources import tables

# Columns and types of the two kinds of extract file, in header order.
SALES_FILE_SCHEMA = [
    ("vente_id", "bigint"), ("client_id", "bigint"), ("produit_id", "bigint"),
    ("date_vente", "timestamp_ntz"), ("quantite", "int"),
    ("montant_total", "decimal(18,2)"), ("created_at", "timestamp_ntz"),
]
CUSTOMER_FILE_SCHEMA = [
    ("client_id", "bigint"), ("nom", "string"), ("prenom", "string"), ("email", "string"),
    ("ville", "string"), ("segment", "string"), ("created_at", "timestamp_ntz"),
    ("updated_at", "timestamp_ntz"),
]
FILE_KINDS = {"ventes_": SALES_FILE_SCHEMA, "clients_": CUSTOMER_FILE_SCHEMA}


def _lines_of(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    lines = csv_lines.data_lines(tables.csv_lines(spark, root))
    return lines.where(F.col("fichier").startswith(prefix))


def parse_kind(spark: SparkSession, root: str, prefix: str) -> tuple[DataFrame, DataFrame]:
    return csv_lines.parse_lines(_lines_of(spark, root, prefix), FILE_KINDS[prefix])


def parse_sales_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejected lines of sales files, header and empty lines left out."""
    return csv_lines.parse_lines(csv_lines.data_lines(lines), SALES_FILE_SCHEMA)


def csv_scan_ventes(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed lines of the sales extract files as typed rows."""
    return parse_kind(spark, root, "ventes_")[0]


def csv_scan_clients(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed lines of the customer extract files as typed rows."""
    return parse_kind(spark, root, "clients_")[0]


def csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Data lines that fit no schema, with the reason.

    Lines of files whose name announces no known kind are rejected whole,
    for the number of fields (no header defines it).
    """
    rejected = [parse_kind(spark, root, prefix)[1] for prefix in FILE_KINDS]
    known = F.lit(False)
    for prefix in FILE_KINDS:
        known = known | F.col("fichier").startswith(prefix)
    unknown = csv_lines.data_lines(tables.csv_lines(spark, root)).where(~known)
    out = csv_lines.reject_all(unknown)
    for r in rejected:
        out = out.unionByName(r)
    return out

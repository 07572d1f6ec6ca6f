"""The warehouse's source tables and their documented schemas.

The sources are the raw tables the load jobs receive: the sales feed, the
customer extracts taken at each load, the product catalogue, raw lines of CSV
extract files and the load calendar.  Column names follow the source system
(French): vente = sale, client = customer, produit = product, montant =
amount, quantite = quantity, chargement = load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALES = "ventes_brutes"
CUSTOMER_EXTRACTS = "extraits_clients"
CATALOGUE = "catalogue_produits"
CSV_LINES = "lignes_csv"
LOADS = "chargements"
LOYALTY = "segments_fidelite"

SOURCE_TABLES = (SALES, CUSTOMER_EXTRACTS, CATALOGUE, CSV_LINES, LOADS)

# Expected column names and SQL types of each source table, in column order.
EXPECTED_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    SALES: [
        ("vente_id", "bigint"),
        ("client_id", "bigint"),
        ("produit_id", "bigint"),
        ("date_vente", "timestamp_ntz"),
        ("quantite", "int"),
        ("montant_total", "decimal(18,2)"),
        ("created_at", "timestamp_ntz"),
        ("recu_le", "timestamp"),
    ],
    CUSTOMER_EXTRACTS: [
        ("load_id", "int"),
        ("client_id", "bigint"),
        ("nom", "string"),
        ("prenom", "string"),
        ("email", "string"),
        ("ville", "string"),
        ("segment", "string"),
        ("created_at", "timestamp_ntz"),
        ("updated_at", "timestamp_ntz"),
    ],
    CATALOGUE: [
        ("produit_id", "bigint"),
        ("nom_produit", "string"),
        ("categorie", "string"),
        ("prix", "decimal(18,2)"),
        ("actif", "boolean"),
        ("created_at", "timestamp_ntz"),
        ("updated_at", "timestamp_ntz"),
    ],
    CSV_LINES: [
        ("fichier", "string"),
        ("num_ligne", "int"),
        ("ligne", "string"),
    ],
    LOADS: [
        ("load_id", "int"),
        ("date_effet", "date"),
        ("horodatage", "timestamp"),
        ("commentaire", "string"),
    ],
}

SALE_COLUMNS = [c for c, _ in EXPECTED_SCHEMAS[SALES]]
SILVER_SALE_COLUMNS = [c for c in SALE_COLUMNS if c != "recu_le"]
CUSTOMER_COLUMNS = [c for c, _ in EXPECTED_SCHEMAS[CUSTOMER_EXTRACTS] if c != "load_id"]
CUSTOMER_ATTRIBUTES = ["nom", "prenom", "email", "ville", "segment"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def sales(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, SALES)


def customer_extracts(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, CUSTOMER_EXTRACTS)


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, CATALOGUE)


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, CSV_LINES)


def loads(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, LOADS)


def extract_of_load(spark: SparkSession, root: str, load_id: int) -> DataFrame:
    """The customer extract taken at one load (filter pushed into the scan)."""
    return customer_extracts(spark, root).where(F.col("load_id") == F.lit(load_id))


def loyalty_segments(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty segments granted to customers by staff."""
    return read_source(spark, root, LOYALTY)

"""Exports for outside tools: a repeatable sample of Silver sales as CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.hashing import business_key_hash
from strata.plans.lake import lake_path
from strata.plans.silver import silver_sales
from strata.sources import tables

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
SAMPLE_BUCKETS = 10_000


def in_sample(key: str | Column, fraction: float) -> Column:
    """True for the keys of a repeatable ``fraction`` sample.

    The first 8 hex digits of the key's SHA-256 (in decimal), read as an
    unsigned number modulo 10000, must be below ``fraction * 10000``: the
    same key is kept at every run, at any scale and in any slice of the data.
    """
    head = F.conv(F.substring(business_key_hash(key), 1, 8), 16, 10).cast("long")
    return (head % F.lit(SAMPLE_BUCKETS)) < F.lit(int(round(fraction * SAMPLE_BUCKETS)))


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header row."""
    (df.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT).csv(path))


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (spark.read.option("header", True).option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
            .schema(schema).csv(path))


SILVER_SALES_SCHEMA = ", ".join(f"{c} {t}" for c, t in tables.EXPECTED_SCHEMAS[tables.SALES]
                                if c != "recu_le")


def bi_extract(spark: SparkSession, root: str, fraction: float = 0.01,
               lake: str | None = None) -> DataFrame:
    """A repeatable sample of Silver sales written as a CSV extract and read back."""
    path = lake_path(spark, root, "exports", f"ventes_echantillon_{fraction}", lake=lake)
    sample = silver_sales(spark, root, lake).where(in_sample("vente_id", fraction))
    export_csv(sample, path)
    return read_export(spark, path, SILVER_SALES_SCHEMA)

"""Reading extract files straight from storage, with their fixed schema.

Spark's CSV reader splits files across tasks; malformed lines are kept in a
``_corrupt_record`` column instead of failing the job, so they can be
quarantined (:func:`split_corrupt`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """CSV files with a header row, typed by ``schema`` (a DDL string), plus the
    text of any line that does not fit it in ``_corrupt_record``."""
    return (spark.read.option("header", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
            .option("enforceSchema", False)
            .schema(f"{schema}, {CORRUPT} string")
            .csv(path))


def split_corrupt(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows without the corrupt column, corrupt lines with their file)."""
    good = rows.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = rows.where(F.col(CORRUPT).isNotNull()).select(
        F.input_file_name().alias("fichier"), F.col(CORRUPT).alias("ligne"))
    return good, bad

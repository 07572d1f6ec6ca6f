"""Data quality operators: named rules, table profiles and schema checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose test is false or NULL, in rule order."""
    return F.array_compact(F.array(*[
        F.when(~F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in rules]))


def check(df: DataFrame, rules: Sequence[tuple[str, Column]],
          reasons: str = "raisons") -> tuple[DataFrame, DataFrame]:
    """Split rows into those passing every rule and those failing some.

    The rejected rows carry ``reasons``, the failing rule names.  Passed plus
    rejected equals the input.
    """
    flagged = df.withColumn(reasons, failed_rules(rules))
    passed = flagged.where(F.size(reasons) == 0).drop(reasons)
    rejected = flagged.where(F.size(reasons) > 0)
    return passed, rejected


def failures_per_rule(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per rule, zeros included: rows failing it, and the row total.

    One aggregate over ``df`` computes every count.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(~F.coalesce(test, F.lit(False))).alias(f"__r{i}")
          for i, (_, test) in enumerate(rules)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("regle"), F.col(f"__r{i}").alias("echecs"),
                 F.col("__total").alias("total"))
        for i, (name, _) in enumerate(rules)])))


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Schema of ``df`` as rows, with the row count and NULLs per column.

    One aggregate pass computes every count; the schema itself is metadata.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(f.name).isNull()).alias(f"__n{i}")
                      for i, f in enumerate(fields)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                 F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("__rows").alias("row_count"),
                 F.col(f"__n{i}").alias("null_count"))
        for i, f in enumerate(fields)])))


def schema_rows(spark: SparkSession, table_name: str, schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        [(table_name, f.name, f.dataType.simpleString()) for f in schema.fields],
        "table_name string, column_name string, type_trouve string")


def compare_schema(spark: SparkSession, table_name: str,
                   expected: Sequence[tuple[str, str]], found: StructType) -> DataFrame:
    """One row per expected or found column with its status.

    ``ok`` when present with the expected type, ``type`` when present with
    another, ``absente`` when missing, ``inattendue`` when not expected.
    """
    want = spark.createDataFrame([(table_name, c, t) for c, t in expected],
                                 "table_name string, column_name string, type_attendu string")
    got = schema_rows(spark, table_name, found)
    both = want.join(got, ["table_name", "column_name"], "full_outer")
    status = (F.when(F.col("type_trouve").isNull(), F.lit("absente"))
              .when(F.col("type_attendu").isNull(), F.lit("inattendue"))
              .when(F.col("type_attendu") == F.col("type_trouve"), F.lit("ok"))
              .otherwise(F.lit("type")))
    return both.select("table_name", "column_name", "type_attendu", "type_trouve",
                       status.alias("statut"))

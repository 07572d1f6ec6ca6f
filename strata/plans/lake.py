"""Where a job's layer tables live."""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.session import lake_root


def lake_path(spark: SparkSession, root: str, *parts: str, lake: str | None = None) -> str:
    """Path of a table of the lake built from ``root``.

    ``lake`` overrides the default location (a folder under the shared
    ``spark.checkpoint.dir``).
    """
    base = (lake or lake_root(spark, root)).rstrip("/")
    return "/".join([base, *parts])

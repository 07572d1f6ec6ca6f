"""Lineage columns added to raw rows as they enter the Bronze layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INGESTED_AT = "ingestion_timestamp"
SOURCE_SYSTEM = "source_system"
SOURCE_TABLE = "source_table"
LINEAGE_COLUMNS = [INGESTED_AT, SOURCE_SYSTEM, SOURCE_TABLE]

# Name of the relational system the warehouse's sources come from.
DEFAULT_SOURCE_SYSTEM = "PostgreSQL"


def with_lineage(df: DataFrame, source_table: str, loaded_at: Column | None = None,
                 source_system: str = DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """``df`` unchanged plus when, from which system and from which table it came.

    ``loaded_at`` is one instant for the whole run (a literal), so every row
    of a load carries the same value; by default the query's start time.
    """
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    return df.withColumns({
        INGESTED_AT: stamp.cast("timestamp"),
        SOURCE_SYSTEM: F.lit(source_system),
        SOURCE_TABLE: F.lit(source_table),
    })


def bronze_name(source_table: str) -> str:
    """Bronze table name of a source table: the name without its ``_source`` suffix."""
    return source_table[:-len("_source")] if source_table.endswith("_source") else source_table

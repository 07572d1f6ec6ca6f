"""Bronze jobs: raw source rows with lineage, stored load by load.

Each Bronze table keeps one folder per load (``bronze/<table>/load_id=<L>``),
so rerunning a load replaces only that load and earlier loads stay readable:
reading the table folder gives every stored load, with ``load_id`` as a
partition column that filters prune.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators.lineage import bronze_name, with_lineage
from strata.plans import audit
from strata.plans.lake import lake_path
from strata.sources import calendar, layers, tables

# Source tables of one load, as the relational source names them.
CUSTOMERS_SOURCE = "clients_source"
PRODUCTS_SOURCE = "produits_source"
SALES_SOURCE = "ventes_source"
SOURCES = (CUSTOMERS_SOURCE, PRODUCTS_SOURCE, SALES_SOURCE)

INGEST_SCHEMA = "source_table string, bronze_table string, load_id int, lignes long"


def source_rows(spark: SparkSession, root: str, source_table: str,
                load: calendar.Load) -> DataFrame:
    """What the source holds at a load: that load's customer extract, the
    whole catalogue, and the sales received up to the load's instant."""
    if source_table == CUSTOMERS_SOURCE:
        return tables.extract_of_load(spark, root, load.load_id).drop("load_id")
    if source_table == PRODUCTS_SOURCE:
        return tables.catalogue(spark, root)
    if source_table == SALES_SOURCE:
        return tables.sales(spark, root).where(
            F.col("recu_le") <= calendar.instant_literal(load.ran_at))
    raise ValueError(f"unknown source table {source_table}")


def bronze_path(spark: SparkSession, root: str, table: str, load_id: int | None = None,
                lake: str | None = None) -> str:
    base = lake_path(spark, root, "bronze", table, lake=lake)
    return base if load_id is None else f"{base}/load_id={load_id}"


def ingest_table(spark: SparkSession, root: str, source_table: str, load: calendar.Load,
                 lake: str | None = None) -> int:
    """Copy one source table of a load into Bronze; return the rows written.

    The source is read once: rows are counted by an observation while the
    write runs.  A load stored before is replaced; other loads stay as they are.
    """
    target = bronze_path(spark, root, bronze_name(source_table), load.load_id, lake)
    observed = Observation(f"bronze_{source_table}_{load.load_id}_{uuid.uuid4().hex}")
    rows = with_lineage(source_rows(spark, root, source_table, load), source_table,
                        calendar.instant_literal(load.ran_at))
    layers.write_table(rows.observe(observed, F.count(F.lit(1)).alias("lignes")), target)
    return int(observed.get["lignes"])


def ingest_customer_loads(spark: SparkSession, root: str, loads: list[calendar.Load],
                          lake: str | None = None) -> None:
    """Store the customer extracts of every load not stored yet, in one job.

    The extracts are written partitioned by load (only the missing loads'
    partitions are replaced), each row stamped with its own load's instant
    from the calendar; each load's folder is then marked committed.
    """
    table = bronze_path(spark, root, bronze_name(CUSTOMERS_SOURCE), lake=lake)
    missing = [ld for ld in loads
               if not layers.is_committed(spark, f"{table}/load_id={ld.load_id}")]
    if not missing:
        return
    ids = [ld.load_id for ld in missing]
    stamps = calendar.loads_frame(spark, root).where(F.col("load_id").isin(ids)) \
        .select("load_id", "horodatage")
    rows = (tables.customer_extracts(spark, root).where(F.col("load_id").isin(ids))
            .join(F.broadcast(stamps), "load_id"))
    stamped = with_lineage(rows, CUSTOMERS_SOURCE, F.col("horodatage")).drop("horodatage")
    (stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(table))
    for load_id in ids:
        folder = f"{table}/load_id={load_id}"
        if not layers.path_exists(spark, folder):
            empty = rows.drop("load_id", "horodatage").limit(0)
            layers.write_table(with_lineage(empty, CUSTOMERS_SOURCE, F.lit(None)), folder)
        layers.commit(spark, folder)


def bronze_ingest(spark: SparkSession, root: str, load_id: int = 10,
                  lake: str | None = None) -> DataFrame:
    """Copy the three source tables of one load into Bronze, with lineage columns.

    Returns one row per source table with the Bronze table name, the load and
    the number of rows written.  Nothing is written when a source table lacks
    its expected columns.
    """
    audit.enforce_schemas(spark, root)
    load = calendar.load_info(spark, root, load_id)
    written = [(s, bronze_name(s), load.load_id, ingest_table(spark, root, s, load, lake))
               for s in SOURCES]
    return spark.createDataFrame(written, INGEST_SCHEMA)


def bronze_lineage(spark: SparkSession, root: str, load_id: int = 10) -> DataFrame:
    """The product catalogue with the lineage columns of one load."""
    load = calendar.load_info(spark, root, load_id)
    return with_lineage(tables.catalogue(spark, root), PRODUCTS_SOURCE,
                        calendar.instant_literal(load.ran_at))


def stored_loads(spark: SparkSession, root: str, table: str,
                 lake: str | None = None) -> list[int]:
    """Loads committed in a Bronze table, ascending."""
    names = layers.committed_children(spark, bronze_path(spark, root, table, lake=lake),
                                      "load_id=")
    return sorted(int(n.split("=", 1)[1]) for n in names)


def as_of_load(spark: SparkSession, root: str, table: str, load_id: int,
               lake: str | None = None) -> DataFrame | None:
    """A Bronze table as it was after ``load_id``: its greatest stored load not
    above it, exactly as stored.  ``None`` when no such load was stored."""
    candidates = [ld for ld in stored_loads(spark, root, table, lake) if ld <= load_id]
    if not candidates:
        return None
    chosen = candidates[-1]
    stored = layers.read_table(spark, bronze_path(spark, root, table, lake=lake))
    return stored.where(F.col("load_id") == F.lit(chosen))


SNAPSHOT_COLUMNS = ["load_id", *tables.CUSTOMER_COLUMNS, "ingestion_timestamp"]


def snapshot_as_of(spark: SparkSession, root: str, load_id: int = 5,
                   lake: str | None = None) -> DataFrame:
    """Bronze customers as they were after ``load_id``, while later loads exist.

    Every load of the calendar is ingested first (committed loads are
    skipped), so later loads are present and must not leak into the answer.
    """
    ingest_customer_loads(spark, root, calendar.read_loads(spark, root), lake)
    snap = as_of_load(spark, root, bronze_name(CUSTOMERS_SOURCE), load_id, lake)
    if snap is None:
        schema = ("load_id int, client_id long, nom string, prenom string, email string, "
                  "ville string, segment string, created_at timestamp_ntz, "
                  "updated_at timestamp_ntz, ingestion_timestamp timestamp")
        return spark.createDataFrame([], schema)
    return snap.select(F.col("load_id").cast("int").alias("load_id"),
                       *SNAPSHOT_COLUMNS[1:])

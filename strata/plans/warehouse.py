"""One whole warehouse load, from the sources to the report, restartable.

Stages run in order; each writes its table for the load, then records its
row count in the run's log (``runs/load_id=<L>/<stage>``).  A restarted run
skips the stages already logged and resumes at the first unfinished one, so
no row is written twice or lost.  A source table without its expected
schema, a failing stage, an integrity violation in
the customer dimension or Gold disagreeing with Silver stops the run with an
error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import aggregates, cleaning, scd2
from strata.operators.lineage import LINEAGE_COLUMNS
from strata.plans import audit, bronze, gold, history
from strata.plans.lake import lake_path
from strata.sources import calendar, layers

STAGES = ["bronze_clients", "bronze_produits", "bronze_ventes", "silver_clients",
          "silver_ventes", "dim_client", "gold_ventes_quotidiennes"]


def _logged(spark: SparkSession, log: str, stage: str) -> int | None:
    path = f"{log}/{stage}"
    if layers.is_committed(spark, path):
        return layers.read_table(spark, path).first()["lignes"]
    return None


def _log(spark: SparkSession, log: str, stage: str, rows: int) -> None:
    layers.write_table(spark.createDataFrame([(stage, rows)], "etape string, lignes long")
                       .coalesce(1), f"{log}/{stage}")


def warehouse_run(spark: SparkSession, root: str, load_id: int = 10, lake: str | None = None,
                  report_time: dt.datetime | None = None) -> DataFrame:
    """Run load ``load_id`` through every layer; one row per stage with its rows."""
    audit.enforce_schemas(spark, root)
    load = calendar.load_info(spark, root, load_id)
    log = lake_path(spark, root, "runs", f"load_id={load_id}", lake=lake)
    silver_base = lake_path(spark, root, "warehouse", "silver", lake=lake)
    gold_base = lake_path(spark, root, "warehouse", "gold", lake=lake)

    def bronze_rows(table: str) -> DataFrame:
        stored = layers.read_table(spark, bronze.bronze_path(spark, root, table, load_id, lake))
        return stored.drop(*LINEAGE_COLUMNS)

    def silver_clients() -> int:
        return layers.write_counted(cleaning.clean_customers(bronze_rows("clients")),
                                    f"{silver_base}/clients/load_id={load_id}")

    def silver_sales() -> int:
        return layers.write_counted(cleaning.clean_sales(bronze_rows("ventes")),
                                    f"{silver_base}/ventes/load_id={load_id}")

    def dimension() -> int:
        dim = history.dimension_after(spark, root, load_id, lake)
        history.enforce_integrity(scd2.integrity_counts(dim))
        return dim.count()

    def gold_daily() -> int:
        sales = layers.read_table(spark, f"{silver_base}/ventes/load_id={load_id}")
        path = f"{gold_base}/ventes_quotidiennes/load_id={load_id}"
        gold.write_gold_daily(aggregates.gold_daily(sales), path)
        stored = layers.read_table(spark, path)
        check = stored.agg(F.sum("nb_ventes").alias("n"), F.sum("ca_total").alias("ca")).first()
        expected = sales.agg(F.count(F.lit(1)).alias("n"),
                             F.sum("montant_total").alias("ca")).first()
        if (check["n"] or 0) != expected["n"] or check["ca"] != expected["ca"]:
            raise RuntimeError("Gold daily sales do not agree with Silver sales")
        return stored.count()

    steps: list[tuple[str, Callable[[], int]]] = [
        ("bronze_clients", lambda: bronze.ingest_table(spark, root, bronze.CUSTOMERS_SOURCE,
                                                       load, lake)),
        ("bronze_produits", lambda: bronze.ingest_table(spark, root, bronze.PRODUCTS_SOURCE,
                                                        load, lake)),
        ("bronze_ventes", lambda: bronze.ingest_table(spark, root, bronze.SALES_SOURCE,
                                                      load, lake)),
        ("silver_clients", silver_clients),
        ("silver_ventes", silver_sales),
        ("dim_client", dimension),
        ("gold_ventes_quotidiennes", gold_daily),
    ]
    counts = []
    for stage, run in steps:
        rows = _logged(spark, log, stage)
        if rows is None:
            rows = run()
            _log(spark, log, stage, rows)
        counts.append((stage, rows))

    report_path = lake_path(spark, root, "warehouse", "rapports", f"load_id={load_id}", lake=lake)
    if not layers.is_committed(spark, report_path):
        sales = layers.read_table(spark, f"{silver_base}/ventes/load_id={load_id}")
        stamp = report_time or load.ran_at.replace(tzinfo=None)
        layers.write_table(gold.report_from_figures(aggregates.daily_figures(sales), stamp)
                           .coalesce(1), report_path)
    return spark.createDataFrame(counts, "etape string, lignes long")


def sales_report_of_load(spark: SparkSession, root: str, load_id: int = 10,
                         lake: str | None = None) -> DataFrame:
    """The report written by :func:`warehouse_run` for a load."""
    warehouse_run(spark, root, load_id, lake)
    return layers.read_table(spark, lake_path(spark, root, "warehouse", "rapports",
                                              f"load_id={load_id}", lake=lake))



import pytest

from strata.plans import bronze, reference_sql
from strata.sources import tables
from tests.compare import assert_same

JOBS_WITH_SQL = [
    ("bronze_lineage", bronze.bronze_lineage),
    ("bronze_ingest", bronze.bronze_ingest),
    ("snapshot_as_of", bronze.snapshot_as_of),
]


@pytest.mark.parametrize("name, job", JOBS_WITH_SQL)
def test_matches_sql(spark, medium_root, duck_medium, name, job):
    assert_same(job(spark, medium_root), duck_medium, reference_sql(name))


@pytest.mark.parametrize("name, job", JOBS_WITH_SQL)
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, name, job):
    assert_same(job(spark, odd_root), duck_odd, reference_sql(name))


def test_bronze_replaces_a_load_that_is_run_again(spark, small_root, medium_root, tmp_path):
    lake = str(tmp_path / "lake")
    rows = lambda frame: {r["source_table"]: r["lignes"] for r in frame.collect()}
    stored = lambda load: bronze.as_of_load(spark, medium_root, "ventes", load, lake).count()
    earlier = rows(bronze.bronze_ingest(spark, medium_root, 9, lake))["ventes_source"]
    first = rows(bronze.bronze_ingest(spark, medium_root, 10, lake))["ventes_source"]
    # The same load from other sources stands for one whose sources were mended.
    again = bronze.source_rows(spark, small_root, bronze.SALES_SOURCE, bronze.calendar.load_info(spark, small_root, 10)).count()
    assert bronze.ingest_table(spark, small_root, bronze.SALES_SOURCE,
                               bronze.calendar.load_info(spark, small_root, 10), lake) == again != first
    assert (stored(9), stored(10)) == (earlier, again)

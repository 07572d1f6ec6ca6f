import pytest

from strata.plans import analytics, gold, history, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    gold.daily_sales, analytics.sales_with_customer_version, analytics.purchase_sessions,
    analytics.customer_rfm, history.scd2_replay, analytics.monthly_revenue_by_segment,
])
def test_no_python_in_plans(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_load_filter_reaches_the_scan(spark, small_root):
    plan = _plan(silver.dedup_customers(spark, small_root, 10))
    assert "PushedFilters: [IsNotNull(load_id), EqualTo(load_id,10)" in plan


def test_daily_aggregate_reads_only_needed_columns(spark, small_root):
    plan = _plan(gold.daily_sales(spark, small_root))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "quantite" not in scan and "produit_id" not in scan


def test_sales_windows_are_partitioned(spark, small_root):
    # Windows over sales are keyed (sale, customer-day); none runs in one task.
    plan = _plan(analytics.purchase_sessions(spark, small_root))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line
            spec = line.split("windowspecdefinition(", 1)[1]
            assert not spec.startswith("specifiedwindowframe") and not spec.startswith(" ")


def test_salted_join_scans_the_sales_once(spark, small_root):
    plan = _plan(analytics.sales_with_customer_version(spark, small_root))
    sales_scans = [line for line in plan.splitlines()
                   if "FileScan parquet" in line and "montant_total" in line]
    assert len(sales_scans) == 1

import pytest

from strata.plans import approx, exports, reference_sql, warehouse
from strata.plans.analytics import daily_active_customers
from tests.compare import assert_same, normalise, spark_rows


def test_warehouse_run_matches_sql(spark, medium_root, duck_medium, tmp_path):
    lake = str(tmp_path / "lake")
    first = warehouse.warehouse_run(spark, medium_root, 10, lake)
    assert_same(first, duck_medium, reference_sql("warehouse_run"))
    # A second start finds every stage logged and returns the same counts.
    again = warehouse.warehouse_run(spark, medium_root, 10, lake)
    assert normalise(spark_rows(first)) == normalise(spark_rows(again))
    report = warehouse.sales_report_of_load(spark, medium_root, 10, lake).first()
    assert report["total_ventes"] > 0 and len(report["top_jours"]) == 5


def test_warehouse_run_resumes_after_a_stop(spark, medium_root, tmp_path):
    lake = str(tmp_path / "lake")
    full = normalise(spark_rows(warehouse.warehouse_run(spark, medium_root, 10,
                                                        str(tmp_path / "ref"))))
    # Stop after the Bronze stages: log only those, as a stopped run would.
    calls = []
    original = warehouse.layers.write_counted

    def failing(df, path, **options):
        calls.append(path)
        raise RuntimeError("stopped")

    warehouse.layers.write_counted = failing
    try:
        with pytest.raises(RuntimeError):
            warehouse.warehouse_run(spark, medium_root, 10, lake)
    finally:
        warehouse.layers.write_counted = original
    assert calls
    resumed = normalise(spark_rows(warehouse.warehouse_run(spark, medium_root, 10, lake)))
    assert resumed == full


def test_bi_extract_matches_sql(spark, medium_root, duck_medium):
    assert_same(exports.bi_extract(spark, medium_root), duck_medium, reference_sql("bi_extract"))


def test_sample_is_repeatable_in_any_slice(spark):
    keys = spark.range(0, 20000).withColumnRenamed("id", "vente_id")
    whole = {r[0] for r in keys.where(exports.in_sample("vente_id", 0.05)).collect()}
    part = {r[0] for r in keys.where("vente_id >= 5000").where(
        exports.in_sample("vente_id", 0.05)).collect()}
    assert part == {k for k in whole if k >= 5000}
    assert 600 < len(whole) < 1400


def test_approx_daily_customers_within_bounds(spark, medium_root):
    exact = {r["date"]: r["clients"] for r in daily_active_customers(spark, medium_root).collect()}
    approx_rows = approx.approx_daily_customers(spark, medium_root).collect()
    assert {r["date"] for r in approx_rows} == set(exact)
    errors = [abs(r["clients_approx"] - exact[r["date"]]) / max(exact[r["date"]], 1)
              for r in approx_rows]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(r["clients_approx"] == 0 for r in approx_rows if exact[r["date"]] == 0)


def test_approx_quantiles_rank_bound(spark, medium_root):
    from pyspark.sql import functions as F
    from strata.plans.silver import silver_sales
    sales = silver_sales(spark, medium_root).where(
        F.col("date_vente").isNotNull() & F.col("montant_total").isNotNull())
    amounts = {}
    for r in sales.select(F.date_format("date_vente", "yyyy-MM").alias("m"),
                          "montant_total").collect():
        amounts.setdefault(r["m"], []).append(r["montant_total"])
    for row in approx.approx_amount_quantiles(spark, medium_root).collect():
        values = sorted(amounts[row["mois"]])
        n = len(values)
        assert row["n"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n


def test_approx_top_products_matches_sql(spark, medium_root, duck_medium):
    assert_same(approx.approx_top_products(spark, medium_root), duck_medium,
                reference_sql("approx_top_products"))

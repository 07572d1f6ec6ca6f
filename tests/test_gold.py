import datetime as dt

import pytest

from strata.plans import gold, reference_sql
from tests.compare import assert_same


@pytest.mark.parametrize("name, job", [
    ("daily_sales", gold.daily_sales),
    ("sales_totals", gold.sales_totals),
    ("top_days", gold.top_days),
])
def test_matches_sql(spark, medium_root, duck_medium, name, job):
    assert_same(job(spark, medium_root), duck_medium, reference_sql(name))


def test_report_small_case(spark):
    # Made-up sales: day 1 holds 10, 20, 30; day 2 holds 100 and a NULL amount.
    rows = [(1, dt.datetime(2024, 1, 1, 9), "10.00"), (2, dt.datetime(2024, 1, 1, 10), "20.00"),
            (3, dt.datetime(2024, 1, 1, 11), "30.00"), (4, dt.datetime(2024, 1, 2, 9), "100.00"),
            (5, dt.datetime(2024, 1, 2, 9), None)]
    sales = spark.createDataFrame(rows, "vente_id long, date_vente timestamp_ntz, m string") \
        .selectExpr("vente_id", "date_vente", "cast(m as decimal(18,2)) as montant_total")
    from strata.operators import aggregates
    report = gold.report_from_figures(aggregates.daily_figures(sales),
                                      dt.datetime(2026, 1, 2, 6, 0)).collect()[0]
    assert report["rapport_le"] == "2026-01-02 06:00"
    assert report["total_ventes"] == 5
    assert str(report["panier_moyen_global"]) == "60.00"
    assert str(report["panier_moyen_pondere"]) == "40.00"
    assert report["top_jours"] == [dt.date(2024, 1, 2), dt.date(2024, 1, 1)]


def test_report_without_sales(spark):
    from strata.operators import aggregates
    empty = spark.createDataFrame([], "vente_id long, date_vente timestamp_ntz, montant_total decimal(18,2)")
    report = gold.report_from_figures(aggregates.daily_figures(empty),
                                      dt.datetime(2026, 1, 2, 6, 0)).collect()
    assert len(report) == 1
    row = report[0]
    assert row["total_ventes"] is None and row["ca_global"] is None
    assert row["top_jours"] == []


@pytest.mark.parametrize("name", ["valid_emails", "silver_counts"])
def test_customer_cleaning_matches_sql(spark, medium_root, duck_medium, odd_root, duck_odd, name):
    from strata.plans import silver
    job = getattr(silver, name)
    assert_same(job(spark, medium_root), duck_medium, reference_sql(name))
    assert_same(job(spark, odd_root), duck_odd, reference_sql(name))


@pytest.mark.parametrize("name, module", [("standardise_names", "silver"),
                                          ("silver_customers", "silver"),
                                          ("sales_report", "gold")])
def test_named_jobs_match_sql(spark, medium_root, duck_medium, odd_root, duck_odd, name, module):
    import importlib
    job = getattr(importlib.import_module(f"strata.plans.{module}"), name)
    assert_same(job(spark, medium_root), duck_medium, reference_sql(name))
    assert_same(job(spark, odd_root), duck_odd, reference_sql(name))


def test_name_rules_small_cases(spark):
    from strata.operators import cleaning
    # Made-up names covering the title-case and upper-case rules.
    rows = [("straße", "anne-sophie"), ("o'neil", "o'neil"), (" dupont ", "  jean  luc "),
            (None, None), ("", "éLODIE")]
    df = spark.createDataFrame(rows, "nom string, prenom string")
    once = cleaning.standardise_names(df)
    got = [(r["nom"], r["prenom"]) for r in once.collect()]
    assert got == [("STRASSE", "Anne-sophie"), ("O'NEIL", "O'neil"), (" DUPONT ", "  Jean  Luc "),
                   (None, None), ("", "Élodie")]
    twice = cleaning.standardise_names(once)
    assert [tuple(r) for r in twice.collect()] == [tuple(r) for r in once.collect()]


def test_email_rule_small_cases(spark):
    from strata.functions.text import is_valid_email
    # Made-up addresses covering the pattern's edges.
    cases = {"a.b@x.fr": True, "a..b@x.fr": True, " a@x.fr": False, "a@x.fr ": False,
             "a@b@x.fr": False, "a@xfr": False, "é@x.fr": False, "": False, None: False,
             "a@x.f": False, "a@x.fr\n": False, "A+B%C_D-E@X-Y.COM": True}
    df = spark.createDataFrame([(k,) for k in cases], "email string")
    got = {r["email"]: r["v"] for r in df.select("email", is_valid_email("email").alias("v")).collect()}
    assert got == cases


def test_counts_observed_while_cleaning_equal_counted_ones(spark, medium_root, tmp_path):
    from strata.plans import silver
    from tests.compare import normalise, spark_rows
    stored = silver.stored_silver_counts(spark, medium_root, 10, lake=str(tmp_path))
    assert normalise(spark_rows(stored)) == normalise(spark_rows(
        silver.silver_counts(spark, medium_root, 10)))

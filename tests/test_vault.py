"""The Data Vault: whole tables against SQL, load by load, and after a stop."""

import datetime as dt

import pytest

from strata.plans import reference_sql, vault
from strata.sources import calendar, layers, tables
from tests.compare import assert_same, normalise, spark_rows

JOBS = {
    "vault_hub_client": vault.vault_hub_client,
    "vault_hub_vente": vault.vault_hub_vente,
    "vault_hub_produit": vault.vault_hub_produit,
    "vault_link_vente": vault.vault_link_vente,
    "vault_sat_client": vault.vault_sat_client,
    "vault_sat_vente": vault.vault_sat_vente,
    "vault_run": vault.vault_run,
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, medium_root, duck_medium, name):
    assert_same(JOBS[name](spark, medium_root), duck_medium, reference_sql(name))


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, name):
    assert_same(JOBS[name](spark, odd_root), duck_odd, reference_sql(name))


def contents(spark, root, lake):
    return {name: normalise(spark_rows(job(spark, root, lake=lake))) for name, job in JOBS.items()}


def test_loads_one_by_one_and_resumed_give_the_same_tables(spark, small_root, tmp_path, monkeypatch):
    """Loads applied in one go, in several runs, twice, and after stops while writing, leave the same tables."""
    at_once, in_steps = str(tmp_path / "a"), str(tmp_path / "b")
    expected = contents(spark, small_root, at_once)
    added = {}
    for load_id in (1, 7):
        added[load_id] = vault.vault_run(spark, small_root, load_id, in_steps).collect()
    real_write = layers.write_table

    def stop_after_writing(df, path, **options):
        real_write(df, path, **options)
        raise KeyboardInterrupt

    monkeypatch.setattr(layers, "write_table", stop_after_writing)
    with pytest.raises(KeyboardInterrupt):
        vault.vault_run(spark, small_root, 10, in_steps)
    monkeypatch.setattr(layers, "write_table", real_write)
    assert contents(spark, small_root, in_steps) == expected
    for load_id, report in added.items():
        assert vault.vault_run(spark, small_root, load_id, at_once).collect() == report


def test_a_stopped_first_write_is_started_again(spark, small_root, tmp_path):
    """Leftovers of a stopped write, an unfinished folder without rows, do not count as a stored load."""
    lake = str(tmp_path / "lake")
    for table in vault.VAULT_TABLES:
        (tmp_path / "lake" / "vault" / table.name / "load_id=1" / "_temporary").mkdir(parents=True)
    assert contents(spark, small_root, lake) == contents(spark, small_root, str(tmp_path / "clean"))


def test_a_first_sale_dates_a_product_stored_before(spark, small_root, tmp_path):
    """The catalogue comes first; the date is filled when the feed delivers the product's first sale."""
    root = str(tmp_path / "sources")
    for name in tables.SOURCE_TABLES:
        frame = tables.read_source(spark, small_root, name)
        (frame.limit(0) if name == tables.SALES else frame).write.parquet(tables.table_path(root, name))
    lake = str(tmp_path / "lake")
    before = vault.vault_hub_produit(spark, root, lake).collect()
    assert before and all(r["load_date"] is None for r in before)
    sold = before[0]["produit_id"]
    arrival = calendar.read_loads(spark, root)[-1].ran_at + dt.timedelta(hours=1)
    sale = spark.range(1).selectExpr("id AS vente_id").withColumns({
        "client_id": vault.F.lit(5).cast("long"), "produit_id": vault.F.lit(sold),
        "date_vente": vault.F.lit(None).cast("timestamp_ntz"), "quantite": vault.F.lit(1),
        "montant_total": vault.F.lit(2).cast("decimal(18,2)"),
        "created_at": vault.F.lit("2026-01-03 00:00:00").cast("timestamp_ntz"),
        "recu_le": calendar.instant_literal(arrival)})
    sale.write.mode("append").parquet(tables.table_path(root, tables.SALES))
    after = vault.vault_hub_produit(spark, root, lake).collect()
    assert len(after) == len(before)
    assert [(r["produit_id"], r["record_source"]) for r in after if r["load_date"]] == [(sold, tables.CATALOGUE)]


def test_hash_keys_of_links_are_made_after_the_shuffle(spark, small_root):
    """New rows come with their business keys; the long hash keys are added where rows are written."""
    span = vault.Span((), tuple(calendar.read_loads(spark, small_root)))
    stored = spark.createDataFrame([], f"{vault.LINK_VENTE.columns}, load_id int")
    rows = vault.LINK_VENTE.new_rows(spark, small_root, span, stored)
    assert set(rows.columns) == {"vente_id", "client_id", "produit_id", "load_date", "load_id"}
    assert vault.LINK_VENTE.complete(rows).columns == stored.columns


def test_hash_keys_of_sale_states_are_made_after_the_shuffle(spark, small_root):
    span = vault.Span((), tuple(calendar.read_loads(spark, small_root)))
    stored = spark.createDataFrame([], f"{vault.SAT_VENTE.columns}, load_id int")
    rows = vault.SAT_VENTE.new_rows(spark, small_root, span, stored)
    assert "vente_id" in rows.columns and "hk_vente" not in rows.columns
    assert vault.SAT_VENTE.complete(rows).columns == stored.columns

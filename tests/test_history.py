import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strata.operators import scd2
from strata.plans import history, reference_sql
from strata.sources import layers
from tests.compare import assert_same, normalise, spark_rows

JOBS_WITH_SQL = [
    ("scd2_history", history.scd2_history),
    ("scd2_merge", history.scd2_merge),
    ("scd2_current", history.scd2_current),
    ("scd2_as_of", history.scd2_as_of),
    ("scd2_initial_load", history.scd2_initial_load),
    ("scd2_load_summary", history.scd2_load_summary),
    ("scd2_change_reason", history.scd2_change_reason),
    ("scd2_replay", history.scd2_replay),
    ("load_diff", history.load_diff),
]


def test_integrity_of_built_history(spark, medium_root):
    counts = {r["regle"]: r["violations"]
              for r in history.scd2_integrity_check(spark, medium_root).collect()}
    assert counts == {rule: 0 for rule in scd2.INTEGRITY_RULES}


def _dim_rows(spark, rows):
    return spark.createDataFrame(rows, scd2.empty_dimension(spark).schema)


def _src(spark, rows):
    return spark.createDataFrame(
        rows, "client_id long, nom string, prenom string, email string, ville string, segment string")


D1 = dt.date(2024, 1, 1)
D2 = dt.date(2024, 6, 1)


def test_merge_small_case(spark):
    first = _src(spark, [(1, "A", "a", "a@x.fr", "Lyon", "Gold"),
                         (2, "B", "b", None, "Nice", None),
                         (3, "C", "c", "c@x.fr", "Paris", "Bronze")])
    dim = scd2.initial_load(first, D1)
    # Key 1 changes city, key 2 keeps its NULLs but renames (untracked), key 3
    # goes from a value to NULL, key 4 is new; key 5 never appears.
    second = _src(spark, [(1, "A", "a", "a@x.fr", "Lille", "Gold"),
                          (2, "BB", "b", None, "Nice", None),
                          (3, "C", "c", "c@x.fr", "Paris", None),
                          (4, "D", "d", "d@x.fr", "Metz", "Silver")])
    merged = scd2.merge(dim, second, D2)
    rows = {(r["client_id"], r["version"]): r for r in merged.collect()}
    assert sorted(rows) == [(1, 1), (1, 2), (2, 1), (3, 1), (3, 2), (4, 1)]
    assert rows[(1, 1)]["date_fin"] == dt.date(2024, 5, 31) and not rows[(1, 1)]["est_courant"]
    assert rows[(1, 1)]["ville"] == "Lyon"
    assert rows[(1, 2)]["date_debut"] == D2 and rows[(1, 2)]["ville"] == "Lille"
    assert rows[(2, 1)]["nom"] == "B" and rows[(2, 1)]["est_courant"]
    assert rows[(3, 2)]["segment"] is None
    assert rows[(4, 1)]["date_debut"] == D2
    # Merging the same snapshot again changes nothing.
    again = scd2.merge(merged, second, D2)
    assert normalise(spark_rows(again)) == normalise(spark_rows(merged))


def test_change_reason_names_first_tracked_difference(spark):
    dim = scd2.initial_load(_src(spark, [(1, "A", "a", "a@x.fr", "Lyon", "Gold"),
                                         (2, "B", "b", "b@x.fr", "Nice", "Gold")]), D1)
    src = _src(spark, [(1, "A", "a", "A@x.fr", "lyon", "Gold"),
                       (2, "Z", "b", "b@x.fr", "Nice", "Gold"),
                       (9, "N", "n", None, None, None)])
    got = {r["client_id"]: (r["change"], r["raison"])
           for r in scd2.change_reasons(src, dim).collect()}
    assert got == {1: (True, "email"), 2: (False, None)}


def test_merge_fails_on_repeated_key(spark):
    dim = scd2.initial_load(_src(spark, [(1, "A", "a", None, None, None)]), D1)
    src = _src(spark, [(1, "A", "a", "x@y.fr", None, None), (1, "A", "a", "z@y.fr", None, None)])
    with pytest.raises(PySparkException):
        scd2.merge(dim, src, D2).collect()


def test_merge_fails_on_several_current_rows(spark):
    bad = _dim_rows(spark, [("k1", 1, "A", "a", None, None, None, D1, None, True, 1),
                            ("k2", 1, "A", "a", None, None, None, D1, None, True, 2)])
    src = _src(spark, [(1, "A", "a", "x@y.fr", None, None)])
    with pytest.raises(PySparkException):
        scd2.merge(bad, src, D2).collect()


def test_merge_fails_on_null_key(spark):
    dim = scd2.initial_load(_src(spark, [(1, "A", "a", None, None, None)]), D1)
    src = _src(spark, [(None, "A", "a", "x@y.fr", None, None)])
    with pytest.raises(PySparkException):
        scd2.merge(dim, src, D2).collect()


def test_merge_fails_on_effective_date_before_current_start(spark):
    dim = scd2.initial_load(_src(spark, [(1, "A", "a", None, None, None)]), D2)
    src = _src(spark, [(1, "A", "a", "x@y.fr", None, None)])
    with pytest.raises(PySparkException):
        scd2.merge(dim, src, D1).collect()


def test_same_day_change_leaves_empty_interval(spark):
    dim = scd2.initial_load(_src(spark, [(1, "A", "a", "a@x.fr", None, None)]), D1)
    dim = scd2.merge(dim, _src(spark, [(1, "A", "a", "b@x.fr", None, None)]), D2)
    dim = scd2.merge(dim, _src(spark, [(1, "A", "a", "c@x.fr", None, None)]), D2)
    v2 = dim.where(F.col("version") == 2).collect()[0]
    assert v2["date_fin"] == dt.date(2024, 5, 31) and v2["date_debut"] == D2
    assert scd2.as_of_date(dim, D2).collect()[0]["version"] == 3
    counts = {r["regle"]: r["violations"] for r in scd2.integrity_counts(dim).collect()}
    assert counts["fin_adjacente"] == 0 and counts["un_courant"] == 0


def test_integrity_counts_detect_each_rule(spark):
    rows = [("k", 1, None, None, None, None, None, D1, None, True, 1),
            ("k", 2, None, None, None, None, None, D1, dt.date(2024, 2, 1), False, 1),
            ("x", 2, None, None, None, None, None, dt.date(2024, 3, 1), None, True, 3),
            ("y", 3, None, None, None, None, None, D1, None, False, 1)]
    counts = {r["regle"]: r["violations"]
              for r in scd2.integrity_counts(_dim_rows(spark, rows)).collect()}
    assert counts == {"un_courant": 1, "versions_suivies": 1, "fin_adjacente": 1,
                      "courant_ouvert": 1, "cle_unique": 1}


def test_backfill_equals_load_by_load_merges(spark, medium_root, tmp_path):
    from strata.sources import calendar
    lake_a, lake_b = str(tmp_path / "a"), str(tmp_path / "b")
    backfilled = normalise(spark_rows(history.scd2_history(spark, medium_root, lake=lake_a)))
    base = history._history_base(spark, medium_root, lake_b)
    previous = 0
    for load in calendar.read_loads(spark, medium_root):
        history.merge_load(spark, medium_root, load, base, previous)
        previous = load.load_id
    merged = normalise(spark_rows(history._read_state(spark, base, previous)))
    assert backfilled == merged
    # Every intermediate state agrees too.
    for load_id in (1, 5, 8, 9):
        a = history._read_state(spark, history._history_base(spark, medium_root, lake_a), load_id)
        b = history._read_state(spark, base, load_id)
        assert normalise(spark_rows(a)) == normalise(spark_rows(b))


def test_summary_pass_equals_classification_against_states(spark, medium_root, tmp_path):
    lake = str(tmp_path / "lake")
    summary = history.scd2_load_summary(spark, medium_root, lake=lake).drop("rejetes")
    base = history._history_base(spark, medium_root, lake)
    by_states = history.summary_from_states(spark, medium_root, base)
    assert normalise(spark_rows(summary)) == normalise(spark_rows(
        by_states.select("load_id", "nouveaux", "modifies", "inchanges")))


def test_merge_steps_add_up(spark, medium_root):
    for load_id in (2, 9):
        deduped = history.deduplicated_extract(spark, medium_root, load_id).count()
        lookup = history.scd2_lookup(spark, medium_root, load_id)
        new = history.scd2_new_keys(spark, medium_root, load_id).count()
        matched = history.scd2_matched(spark, medium_root, load_id)
        changed = matched.where("change").count()
        assert lookup.count() == deduped
        assert lookup.where("client_key_courant IS NULL").count() == new
        assert new + matched.count() == deduped
        assert history.scd2_closed(spark, medium_root, load_id).count() == changed
        assert history.scd2_next_version(spark, medium_root, load_id).count() == changed
    assert history.customer_extract(spark, medium_root).columns == [
        "client_id", "nom", "prenom", "email", "ville", "segment"]


def test_merge_fails_for_a_key_with_closed_versions_only(spark):
    dim = _dim_rows(spark, [("k1", 1, "A", "a", None, None, None, D1, D2, False, 1)])
    for src in (_src(spark, [(1, "A", "a", None, None, None)]),
                _src(spark, [(2, "B", "b", None, None, None)])):
        with pytest.raises(PySparkException, match="no current version for key 1"):
            scd2.merge(dim, src, D2).collect()


def test_a_state_that_breaks_a_rule_is_not_committed(spark, medium_root, tmp_path, monkeypatch):
    broken = _dim_rows(spark, [("k", 1, "A", "a", None, None, None, D2, D1, False, 1)])
    monkeypatch.setattr(scd2, "merge", lambda *_: broken)
    load = history.calendar.load_info(spark, medium_root, 1)
    with pytest.raises(RuntimeError, match="violates"):
        history.merge_load(spark, medium_root, load, str(tmp_path), 0)
    assert not history._load_done(spark, str(tmp_path), 1)


def test_version_keys_are_made_after_the_shuffle(spark, small_root, tmp_path, monkeypatch):
    """The long hash keys of all states are not moved between tasks."""
    plans = []
    real_write = layers.write_table

    def write(df, path, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        real_write(df, path, **options)

    monkeypatch.setattr(layers, "write_table", write)
    history.scd2_history(spark, small_root, str(tmp_path / "lake"))
    made, _, moved = plans[0].partition("RepartitionByExpression")
    assert "sha2" in made and moved and "sha2" not in moved

import pytest

from strata.plans import incremental, reference_sql
from tests.compare import assert_same, normalise, spark_rows


def test_load_by_load_equals_full_build(spark, medium_root, tmp_path):
    lake = str(tmp_path / "lake")
    for load_id in range(1, 11):
        gold = normalise(spark_rows(incremental.incremental_gold_refresh(
            spark, medium_root, load_id, lake=lake)))
    again = incremental.incremental_gold_refresh(spark, medium_root, 10, lake=lake)
    assert gold == normalise(spark_rows(again))
    fresh = incremental.incremental_gold_refresh(spark, medium_root, 10,
                                                 lake=str(tmp_path / "other"))
    assert gold == normalise(spark_rows(fresh))
    silver = incremental.silver_sales_upsert(spark, medium_root, 10, lake=lake)
    whole = incremental.silver_sales_upsert(spark, medium_root, 10, lake=str(tmp_path / "other"))
    assert normalise(spark_rows(silver)) == normalise(spark_rows(whole))


def test_skipped_and_late_loads_equal_a_fresh_build(spark, medium_root, tmp_path):
    lake = str(tmp_path / "lake")

    def state(load_id, folder):
        gold = incremental.incremental_gold_refresh(spark, medium_root, load_id, lake=folder)
        silver = incremental.silver_sales_upsert(spark, medium_root, load_id, lake=folder)
        return normalise(spark_rows(gold)), normalise(spark_rows(silver))

    for load_id in (5, 10, 7):
        assert state(load_id, lake) == state(load_id, str(tmp_path / f"fresh-{load_id}"))
    # Load 7, added afterwards, leaves the state of load 10 as it was.
    assert state(10, lake) == state(10, str(tmp_path / "fresh-10"))


def test_a_configured_lake_outlasts_changes_of_its_sources(spark, small_root, tmp_path):
    from strata.session import lake_root
    spark.conf.set("spark.strata.lake", str(tmp_path))
    try:
        spark.range(1).write.parquet(str(tmp_path / "sources" / "a.parquet"))
        before = lake_root(spark, str(tmp_path / "sources"))
        spark.range(1).write.parquet(str(tmp_path / "sources" / "b.parquet"))
        assert lake_root(spark, str(tmp_path / "sources")) == before != lake_root(spark, small_root)
    finally:
        spark.conf.unset("spark.strata.lake")

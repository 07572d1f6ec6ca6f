import pytest

from strata.operators import joins


@pytest.mark.parametrize("how", ["left", "inner"])
def test_hot_and_missing_keys_join_as_in_a_plain_join(spark, how):
    # Key 1 holds half of the rows, a quarter has no key, key 7 is unknown to the other side.
    facts = spark.range(4000).selectExpr(
        "id", "case when id % 4 < 2 then 1 when id % 4 = 3 then id % 8 end as k")
    keyed = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (9, "d")], "k long, v string")
    hot = joins.hot_keys(facts, "k", fraction=1.0)
    assert hot[1] > 1 and set(hot) <= {1, 3, 7}
    joined = joins.join_splitting_hot_keys(facts, keyed, "k", "id", how, hot=hot)
    plain = facts.join(keyed, "k", how).select(*joined.columns)
    assert joined.columns == ["id", "k", "v"]
    assert joined.exceptAll(plain).count() == plain.exceptAll(joined).count() == 0


def test_only_needed_columns_are_read(spark, tmp_path):
    path = str(tmp_path / "facts")
    spark.range(100).selectExpr("id", "id % 3 as k", "id as unused").write.parquet(path)
    keyed = spark.createDataFrame([(1, "a")], "k long, v string")
    joined = joins.join_splitting_hot_keys(spark.read.parquet(path), keyed, "k", "id").select("id", "v")
    assert "unused" not in joined._jdf.queryExecution().executedPlan().toString()

"""Joining rows to figures of their group, with groups of every size."""

import pytest
from pyspark.sql import functions as F

from strata.llm.repeats import join_group_figures


@pytest.mark.parametrize("most_large", [1, 4, 1000])
def test_every_row_meets_its_group_once(spark, most_large):
    sizes = {"hot": 60, "warm": 25, "cold": 2, "lone": 1}
    rows = spark.createDataFrame([(k, i) for k, n in sizes.items() for i in range(n)], "k string, i int")
    groups = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("i").alias("last"))
    found = join_group_figures(rows, groups, "k", "n", most_large).collect()
    assert sorted(map(tuple, found)) == sorted((k, i, n, n - 1) for k, n in sizes.items() for i in range(n))
    assert join_group_figures(rows.limit(0), groups.limit(0), "k", "n").collect() == []

"""Connected components of long chains and of hubs."""

from __future__ import annotations

from strata.operators.graph import components


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1000).selectExpr("id", "explode(array(id, id + 1)) as shared").union(
        spark.createDataFrame([(5000, -1), (5001, -1), (None, -1), (6000, None)], "id long, shared long"))
    nodes = links.select("id").union(spark.createDataFrame([(7000,)], "id long"))
    found = {r["id"]: r["label"] for r in components(nodes, "id", links, "shared").collect()}
    assert found == {i: 0 for i in range(1000)} | {5000: 5000, 5001: 5000, 6000: 6000, 7000: 7000}

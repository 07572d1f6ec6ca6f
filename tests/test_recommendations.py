"""Most similar sets against plain SQL and against comparing every pair."""

import random

import pytest

from strata.operators.similarity import lists_for_cells, most_similar_sets
from strata.plans import recommendations, reference_sql
from tests.compare import assert_same


def test_products_match_sql(spark, medium_root, duck_medium):
    assert_same(recommendations.products_bought_together(spark, medium_root), duck_medium,
                reference_sql("products_bought_together"))


def test_products_match_sql_on_odd_rows(spark, odd_root, duck_odd):
    assert_same(recommendations.products_bought_together(spark, odd_root), duck_odd,
                reference_sql("products_bought_together"))


@pytest.mark.parametrize("block_items, cell_rows", [(1024, 2_000_000), (7, 2_000_000), (7, 50)])
def test_blocks_and_slices_lose_nothing(spark, block_items, cell_rows):
    rng = random.Random(11)
    sets = {i: set(rng.sample(range(200), rng.choice([1, 2, 3, 20, 60]))) for i in range(60)}
    sets |= {60: set(range(200)), 61: {500}, 62: set(sets[3]), 63: set(sets[3]), 64: set(range(120))}
    rows = [(i, m) for i, members in sets.items() for m in members] * 2 + [(None, 1), (1, None)]
    found = most_similar_sets(spark.createDataFrame(rows, "a long, b long"), "a", "b", 3, block_items, cell_rows)
    expected = set()
    for i, own in sets.items():
        pairs = sorted((-len(own & o) / len(own | o), j, len(own & o)) for j, o in sets.items() if j != i and own & o)
        expected |= {(i, rank, j, common, -s) for rank, (s, j, common) in enumerate(pairs[:3], 1)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_lists_go_only_where_they_are_counted(spark):
    """However many blocks there are, a list of two sets is sent twice at most."""
    lists = spark.range(50).selectExpr("array(int(2 * id + 1), int(2 * id + 2)) AS others")
    assert [lists_for_cells(lists, blocks, 91).count() for blocks in (1, 10, 1000)] == [45, 90, 90]


def test_no_sets(spark):
    assert most_similar_sets(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []

import pytest

from strata.plans import reference_sql, restatements
from tests.compare import assert_same


@pytest.mark.parametrize("root, duck", [("medium_root", "duck_medium"), ("odd_root", "duck_odd")])
def test_matches_sql(spark, request, root, duck):
    found = restatements.gold_restatements(spark, request.getfixturevalue(root))
    assert not found.isEmpty()
    assert_same(found, request.getfixturevalue(duck), reference_sql("gold_restatements"))

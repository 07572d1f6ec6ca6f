"""Customer jobs against SQL, and their operators against comparing everything with everything."""

import datetime as dt
import random

import pytest

from strata.operators.aggregates import trailing_distinct
from strata.operators.bitemporal import beliefs
from strata.operators.near_names import one_edit_apart
from strata.plans import customers, reference_sql
from tests.compare import assert_same

JOBS = [customers.active_customers_28d, customers.customer_near_duplicates, customers.customer_bitemporal_history]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_matches_sql(spark, medium_root, duck_medium, job):
    assert_same(job(spark, medium_root), duck_medium, reference_sql(job.__name__))


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, job):
    assert_same(job(spark, odd_root), duck_odd, reference_sql(job.__name__))


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(short, long)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_names_one_edit_apart_equal_all_pairs(spark):
    rng = random.Random(3)
    names = {"".join(rng.choices("aé😀", k=rng.randint(1, 5))) for _ in range(150)} | {"x" * 400, "x" * 399 + "y"}
    rows = [(g, n) for g in ("A", "B") for n in sorted(names) if g == "A" or len(n) < 4]
    found = one_edit_apart(spark.createDataFrame(rows * 2 + [(None, "a"), ("A", None), ("A", "")], "g string, n string"),
                           "g", "n").collect()
    expected = {(g, frozenset((a, b))) for g, a in rows for h, b in rows if g == h and one_edit(a, b)}
    assert len(found) == len(expected) and {(r.g, frozenset((r.first, r.second))) for r in found} == expected


def test_trailing_distinct_edges(spark):
    day = dt.datetime(2024, 2, 27, 13)
    rows = [(1, day), (1, day), (1, day + dt.timedelta(3)), (2, day + dt.timedelta(1)), (None, day + dt.timedelta(8)),
            (3, None)]
    got = trailing_distinct(spark.createDataFrame(rows, "k long, t timestamp_ntz"), "k", "t", 3, "n").collect()
    assert [r.n for r in sorted(got)] == [1, 2, 2, 2, 1, 1, 0, 0, 0]
    assert trailing_distinct(spark.createDataFrame([], "k long, t timestamp_ntz"), "k", "t", 3, "n").collect() == []


def test_beliefs_answer_every_question_as_a_replay_does(spark):
    rng = random.Random(5)
    observed = [(key, load, rng.choice([None, *range(6)]), load * 10, rng.choice(["x", "y", None]))
                for key in range(40) for load in range(1, 8) if rng.random() < 0.8]
    frame = spark.createDataFrame(observed, "key long, load int, since int, known_at int, value string")
    rows = beliefs(frame, "key", "load", "since", "known_at", ["value"]).collect()
    for key in range(40):
        for load in range(1, 8):
            for instant in range(6):
                told = [o for o in observed if o[0] == key and o[1] <= load and o[2] is not None and o[2] <= instant]
                expected = [max(told, key=lambda o: o[1])[4]] if told else []
                assert expected == [
                    r.value for r in rows
                    if r.key == key and r.valid_from <= instant and (r.valid_to is None or instant < r.valid_to)
                    and r.known_from <= load * 10 and (r.known_to is None or load * 10 < r.known_to)]

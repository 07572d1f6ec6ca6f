import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators import scd2
from tests.compare import normalise, spark_rows

# Made-up snapshots: a few keys, attributes from tiny alphabets with NULLs.
VALUES = st.sampled_from([None, "a", "b", "A", " a"])
ROW = st.tuples(st.integers(1, 5), VALUES, VALUES, VALUES, VALUES, VALUES)
SNAPSHOT = st.lists(ROW, max_size=6).map(lambda rows: list({r[0]: r for r in rows}.values()))
LOADS = st.lists(SNAPSHOT, min_size=1, max_size=4)
SCHEMA = "client_id long, nom string, prenom string, email string, ville string, segment string"


def _days(n):
    # Two loads may share a day, as real loads sometimes do.
    start = dt.date(2024, 1, 1)
    return [start + dt.timedelta(days=30 * (i // 2 * 2 if i % 3 == 2 else i)) for i in range(n)]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(LOADS)
def test_merges_keep_history_rules(spark, loads):
    dim = scd2.empty_dimension(spark)
    days = sorted(_days(len(loads)))
    for snapshot, day in zip(loads, days):
        dim = scd2.merge(dim, spark.createDataFrame(snapshot, SCHEMA), day)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    counts = {r["regle"]: r["violations"] for r in scd2.integrity_counts(dim).collect()}
    # Same-day changes leave an empty interval, which the adjacency rule allows.
    assert counts["un_courant"] == 0 and counts["versions_suivies"] == 0
    assert counts["courant_ouvert"] == 0 and counts["cle_unique"] == 0
    assert counts["fin_adjacente"] == 0
    keys = {r[0] for snap in loads for r in snap}
    assert dim.where("est_courant").count() == len(keys)
    # Merging the last snapshot again changes nothing.
    again = scd2.merge(dim, spark.createDataFrame(loads[-1], SCHEMA), days[-1])
    assert normalise(spark_rows(again)) == normalise(spark_rows(dim))
    # Closed rows never change when a later load is merged.
    closed = normalise(spark_rows(dim.where("NOT est_courant")))
    later = scd2.merge(dim, spark.createDataFrame(loads[0], SCHEMA), days[-1] + dt.timedelta(1))
    assert set(closed) <= set(normalise(spark_rows(later.where("NOT est_courant"))))


# Made-up observations: (key, day offset, tracked and untracked attributes).
OBSERVATION = st.tuples(st.integers(1, 3), st.integers(0, 40), VALUES, VALUES, VALUES, VALUES,
                        VALUES)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(OBSERVATION, min_size=1, max_size=5))
def test_replay_equals_merging_observations_one_by_one(spark, observations):
    from pyspark.sql import functions as F

    start = dt.date(2024, 1, 1)
    rows = [(k, dt.datetime.combine(start + dt.timedelta(days=d), dt.time(12)), i, n, p, e, v, s)
            for i, (k, d, n, p, e, v, s) in enumerate(observations)]
    schema = ("client_id long, updated_at timestamp_ntz, seq int, nom string, prenom string, "
              "email string, ville string, segment string")
    frame = spark.createDataFrame(rows, schema)
    replayed = scd2.replay(frame, [F.col("updated_at").asc(), F.col("seq").asc()],
                           F.to_date("updated_at"))
    dim = scd2.empty_dimension(spark)
    for k, ts, _, n, p, e, v, s in sorted(rows, key=lambda r: (r[1], r[2])):
        snapshot = spark.createDataFrame([(k, n, p, e, v, s)], SCHEMA)
        dim = scd2.merge(dim, snapshot, ts.date())
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    assert normalise(spark_rows(replayed)) == normalise(spark_rows(dim))

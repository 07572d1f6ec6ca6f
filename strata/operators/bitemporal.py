"""History on two time axes: when a state held, and when it was known.

Every load observes keys with the time since which their values hold.  After a load, what is believed about
an instant is the latest load's observation that reaches back to it.  An observation is thus hidden from the
start of any later one, and what stays visible divides a key's time into spans.  A span that stands unchanged
over several loads becomes one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.scd2 import differs


def beliefs(observations: DataFrame, key: str, load: str, since: str, known_at: str,
            values: Sequence[str]) -> DataFrame:
    """Spans of equal ``values`` per key, with the loads during which they were believed.

    ``observations`` has one row per key and load; ``since`` is when its values began to hold and ``known_at``
    when the load ran.  Rows with a NULL ``since`` say nothing.  Returns the key, ``values``, ``valid_from``,
    ``valid_to``, ``known_from`` and ``known_to``; ends are exclusive and NULL while open.

    All windows are within a key, so the rows are shuffled once.  A load that repeats what the load before
    said is dropped first: a key costs as many rows as the square of its changes, not of its loads.
    """
    by_key = Window.partitionBy(key).orderBy(load)
    stated = [since, *values]
    new = (F.row_number().over(by_key) == 1) | differs(
        [F.col(c) for c in stated], [F.lag(c).over(by_key) for c in stated])
    changes = (observations.where(F.col(since).isNotNull()).select(key, load, known_at, *stated)
               .withColumn("__new", new).where("__new"))
    numbered = changes.select("*", F.row_number().over(by_key).alias("__step"),
                              F.lead(known_at).over(by_key).alias("__next"))
    # Each change is seen again after every later one.
    after = F.collect_list(F.struct(F.col("__step").alias("__after"), F.col(known_at).alias("known_from"),
                                    F.col("__next").alias("known_to")))
    later = after.over(by_key.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    seen = numbered.withColumn("__later", later).select(key, "__step", *stated, F.inline("__later"))
    state = Window.partitionBy(key, "__after")
    hidden_from = F.min(since).over(state.orderBy(F.desc("__step")).rowsBetween(Window.unboundedPreceding, -1))
    visible = seen.withColumn("__hidden", hidden_from).where(
        F.col("__hidden").isNull() | (F.col(since) < F.col("__hidden")))
    in_time = state.orderBy(since)
    begins = (F.row_number().over(in_time) == 1) | differs(
        [F.col(c) for c in values], [F.lag(c).over(in_time) for c in values])
    spans = (visible.withColumn("__begins", begins).where("__begins")
             .withColumn("valid_to", F.lead(since).over(in_time)))
    span = [key, *values, since, "valid_to"]
    series = F.col("__after") - F.row_number().over(Window.partitionBy(*span).orderBy("__after"))
    return spans.withColumn("__series", series).groupBy(*span, "__series").agg(
        F.min("known_from").alias("known_from"), F.max_by("known_to", "__after").alias("known_to")).select(
        key, *values, F.col(since).alias("valid_from"), "valid_to", "known_from", "known_to")

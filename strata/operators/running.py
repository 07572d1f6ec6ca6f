"""Running figures over groups of any length.

An ordinary window puts a whole group into one task.  Here a group is cut into consecutive parts, such as
days; each part is a window of its own, and what the parts before it add up to comes from a table with one
row per part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_JOINED = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "min": F.least, "max": F.greatest}


def with_running(rows: DataFrame, keys: Sequence[str], part: Column, order_by: Sequence[Column],
                 figures: dict[str, tuple[str, Column]], including: bool = True) -> DataFrame:
    """``rows`` plus, for each name in ``figures``, the sum, min or max of a column up to the row.

    The row itself counts unless ``including`` is false.  ``figures`` maps a name to (``sum``, ``min`` or ``max``; column).  ``keys`` are never NULL.  ``part`` must
    not decrease in the order of ``order_by``, which must be total within a part.
    """
    cut = rows.withColumn("__part", part)
    so_far = Window.partitionBy(*keys, "__part").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if including else -1)
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut.groupBy(*keys, "__part").agg(*[getattr(F, f)(c).alias(n) for n, (f, c) in figures.items()])
    before = parts.select(*keys, "__part", *[getattr(F, f)(n).over(earlier).alias(f"__{n}")
                                             for n, (f, _) in figures.items()])
    within = cut.withColumns({n: getattr(F, f)(c).over(so_far) for n, (f, c) in figures.items()})
    return within.join(before, [*keys, "__part"]).withColumns(
        {n: _JOINED[f](F.col(n), F.col(f"__{n}")) for n, (f, _) in figures.items()}).drop(
        "__part", *[f"__{n}" for n in figures])

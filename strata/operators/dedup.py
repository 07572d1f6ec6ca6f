"""Keep one whole row per key.

One shuffle on the key.  ``row_number() = 1`` over a window lets Spark insert
a partial per-key limit before the shuffle (``WindowGroupLimit``), so copies
of a key that sit in the same input partition are dropped map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def first_per_key(df: DataFrame, keys: Sequence[str],
                  order_by: Sequence[Column]) -> DataFrame:
    """For each key, the first row in ``order_by`` order, returned whole.

    ``order_by`` must make the choice deterministic: rows tied on all of it
    are expected to be identical.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn(_RANK, F.row_number().over(window))
              .where(F.col(_RANK) == 1)
              .drop(_RANK))


def latest_per_key(df: DataFrame, key: str, newest_first: Sequence[str],
                   tie_break: Sequence[str] = ()) -> DataFrame:
    """For each key, the row with the greatest ``newest_first`` values.

    Ties are broken by the smallest ``tie_break`` values, NULL first (strings
    compare by code point).
    """
    order = ([F.col(c).desc_nulls_last() for c in newest_first]
             + [F.col(c).asc_nulls_first() for c in tie_break])
    return first_per_key(df, [key], order)

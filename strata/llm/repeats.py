"""A fixed-size filter that tells which keys may occur more than once.

Finding repeats among all rows of a corpus starts with a cheap key per row; only rows whose key
occurs again go on to the expensive comparison.  The repeated keys themselves grow with the data,
so they are folded into a bitmap of a fixed number of bits, small enough to hand to every task.  A
key that occurs twice always finds its bit set; a lone key may share a bit with a repeated one,
which costs a needless comparison and never a wrong result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32768  # what bitmap_construct_agg packs into one row of 4 KB


def repeated_bitmap(keys: DataFrame, key: str, bits: int = 26, counted: str | None = None) -> DataFrame:
    """Rows (``block``, ``bitmap``) marking the values of the long column ``key`` seen twice or more.

    ``keys`` should be well mixed hashes.  There are at most ``2**bits / 32768`` rows of 4 KB: with
    the default, 8 MB however large the input.  NULL keys are ignored.  If each key has one row with its number, name that
    column in ``counted``.
    """
    slot = F.col(key).bitwiseAND(F.lit((1 << bits) - 1))
    counts = keys.where(F.col(key).isNotNull())
    counts = (counts.where(F.col(counted) > 1) if counted else
              counts.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    return (counts.select(slot.alias("slot"))
            .groupBy((F.col("slot") / BLOCK_BITS).cast("int").alias("block"))
            .agg(F.bitmap_construct_agg(F.col("slot") % BLOCK_BITS).alias("bitmap")))


def flag_repeated(rows: DataFrame, key: str, bitmap: DataFrame, flag: str, bits: int = 26) -> DataFrame:
    """``rows`` plus the boolean ``flag``: whether ``key`` may be one of the repeated keys."""
    slot = f"(`{key}` & {(1 << bits) - 1})"
    byte = f"substring(bitmap, cast(({slot} % {BLOCK_BITS}) div 8 as int) + 1, 1)"
    test = f"shiftright(cast(conv(hex({byte}), 16, 10) as int), cast({slot} % 8 as int)) & 1"
    return (rows.withColumn("block", F.expr(f"cast({slot} div {BLOCK_BITS} as int)"))
            .join(F.broadcast(bitmap), "block", "left")
            .withColumn(flag, F.coalesce(F.expr(f"({test}) = 1"), F.lit(False)))
            .drop("block", "bitmap"))


def as_array(bitmap: DataFrame, bits: int = 26) -> np.ndarray:
    """The bitmap as one byte array of ``2**bits / 8`` bytes, for use inside Python tasks."""
    out = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for row in bitmap.collect():
        start = row["block"] * BLOCK_BITS // 8
        out[start:start + BLOCK_BITS // 8] = np.frombuffer(row["bitmap"], dtype=np.uint8)
    return out


def may_repeat(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` have their bit set in an array made by :func:`as_array`."""
    slots = keys.astype(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def join_group_figures(rows: DataFrame, groups: DataFrame, key: str, size: str, most_large: int = 1000) -> DataFrame:
    """``rows`` inner joined to their group's figures on ``key``, no large group landing in one task.

    ``groups`` has one row per key, with the number of its ``rows`` in ``size``.  Groups that hold more than
    one in ``most_large`` of all rows number fewer than that, so their figures go to every task; only the
    rows of the others are shuffled.
    """
    total = rows.count()
    is_large = F.col(size) * most_large > total
    large = F.broadcast(groups.where(is_large))
    others = rows.join(F.broadcast(groups.where(is_large).select(key)), key, "left_anti")
    return rows.join(large, key).unionByName(others.join(groups.where(~is_large), key))

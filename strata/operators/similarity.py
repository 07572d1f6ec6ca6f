"""For each set, the sets most similar to it, exact over any number of sets and members.

Only sets with a common member can be similar, so each member brings the list of its sets to the cells that
count for them.  A cell counts for some of the sets how many members each shares with any other, and keeps the
best of those.  A list comes once to each cell that has one of its sets, so what is moved grows with the pairs
of sets that members make and not with the square of the number of sets.

Sets whose members bring more than one cell should hold get cells of their own, with the members dealt over
several.  The sets are numbered by size, so a short table tells every task how large each is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import join_splitting_hot_keys
from strata.operators.ranking import with_global_position
from strata.session import shared_dir

COUNTED = 1 << 22  # pairs counted at a time
COUNTS = "place int, other int, common long"


def common_members(lists: pa.ListArray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many ``lists`` hold both of two different numbers, the first of them from a ``chosen`` entry.

    ``chosen`` flags entries of the flattened lists.  Returns both numbers and the count of every pair found.
    """
    values, lengths = lists.flatten().to_numpy().astype(np.int64), lists.value_lengths().to_numpy().astype(np.int64)
    mine = np.flatnonzero(chosen)
    row = np.repeat(np.arange(len(lengths)), lengths)[mine]
    first, matches = (np.cumsum(lengths) - lengths)[row], lengths[row]
    ends = np.cumsum(matches)
    pairs, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    start = 0
    while start < len(mine):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + COUNTED, "right")))
        n = matches[start:stop]
        others = values[np.repeat(first[start:stop] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        found, times = np.unique(np.repeat(values[mine[start:stop]], n) << 32 | others, return_counts=True)
        pairs, at = np.unique(np.append(pairs, found), return_inverse=True)
        counts = np.bincount(at, np.append(counts, times), len(pairs)).astype(np.int64)
        start = stop
    place, other = pairs >> 32, pairs & 0xFFFFFFFF
    differ = place != other
    return place[differ], other[differ], counts[differ]


def may_be_best(place: np.ndarray, other: np.ndarray, similarity: np.ndarray, other_n: np.ndarray, k: int) -> np.ndarray:
    """Which pairs can be among the ``k`` best of their ``place``, whatever decides between equal similarities.

    Others of one size are numbered in the order that decides, so ``k`` of them are enough.
    """
    def rank(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
        new = np.append(True, np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0))[:len(order)]
        first = np.flatnonzero(new)
        return np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))

    order = np.lexsort((other, -similarity, place))
    kth = np.flatnonzero(rank(order, place) == k - 1)
    places = place[order][kth]
    at = np.searchsorted(places, place)
    enough = np.append(similarity[order][kth], 0.0)[np.where(np.append(places, -1)[at] == place, at, len(places))]
    fit = np.zeros(len(place), dtype=bool)
    fit[order] = rank(order, place, similarity, other_n) < k
    return fit & (similarity >= enough)


def lists_for_cells(lists: DataFrame, blocks: int, large: int) -> DataFrame:
    """Each list of sets (``others``) once for every ``block`` that counts for one of them smaller than ``large``."""
    own = F.transform(F.filter("others", lambda p: p < large), lambda p: p % blocks)
    return lists.select("others", F.explode(F.array_distinct(own)).alias("block"), F.lit(0).alias("slice"))


def best_per_item(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar others of each item, ranked from 1; the smaller other wins a tie."""
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "other")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def most_similar_sets(memberships: DataFrame, item: str, member: str, k: int = 5, block_items: int = 1024,
                      cell_rows: int = 2_000_000) -> DataFrame:
    """For each ``item`` the ``k`` others whose sets of ``member`` have the highest Jaccard similarity.

    ``memberships`` may repeat rows; both columns are whole numbers, and rows with a NULL are ignored.
    Returns ``item``, ``rank`` (from 1), ``other``, ``common`` and ``similarity``.  Sets without a common
    member are never a pair, so an item may have fewer than ``k`` rows.  A cell counts for about
    ``block_items`` sets, fewer if their members bring more than ``cell_rows`` pairs.
    """
    shared_dir(memberships.sparkSession)
    rows = memberships.select(F.col(item).cast("long").alias("item"), F.col(member).cast("long").alias("member")
                              ).where("item is not null and member is not null").distinct().checkpoint()
    sizes = rows.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    sets = with_global_position(sizes, [F.col("n"), F.col("item")], "place").select(
        "item", "n", F.col("place").cast("int").alias("place")).checkpoint()
    # One row for each size that occurs: where the sets of that size begin.
    steps = sets.groupBy("n").agg(F.min("place").alias("place")).orderBy("n").collect()
    if not steps:
        return memberships.sparkSession.createDataFrame(
            [], "item long, rank int, other long, common long, similarity double")
    step_size, step_place = (np.array([s[c] for s in steps]) for c in ("n", "place"))
    lists = join_splitting_hot_keys(rows, sets, "item", "member", how="inner").groupBy("member").agg(
        F.sort_array(F.collect_list("place")).alias("others")).where(F.size("others") > 1).checkpoint()

    brought = lists.select(F.explode("others").alias("place"), F.size("others").cast("long").alias("n")).groupBy(
        "place").agg(F.sum("n").alias("pairs"))
    is_large = F.col("pairs") > cell_rows
    total, most, large = brought.agg(F.sum("pairs"), F.max("pairs"), F.min(F.when(is_large, F.col("place")))).first()
    blocks = max(-(-sets.count() // block_items), -(-(total or 0) // cell_rows))
    slices = -(-(most or 0) // cell_rows)
    large = large or 2**31 - 1  # sets from this place on have cells of their own

    def count(cell: pa.Table) -> pa.Table:
        block, others = cell["block"][0].as_py(), cell["others"].combine_chunks()
        values = others.flatten().to_numpy()
        chosen = values == -block if block < 0 else (values % blocks == block) & (values < large)
        place, other, common = common_members(others, chosen)
        if block >= 0 or slices == 1:
            n, other_n = (step_size[np.searchsorted(step_place, p, "right") - 1] for p in (place, other))
            best = may_be_best(place, other, common / (n + other_n - common), other_n, k)
            place, other, common = place[best], other[best], common[best]
        return pa.table({"place": place.astype(np.int32), "other": other.astype(np.int32), "common": common})

    found = lists_for_cells(lists, blocks, large).groupBy("block", "slice").applyInArrow(count, COUNTS)
    if slices > 1:
        apart = lists.select("others", F.explode(F.filter("others", lambda p: p >= large)).alias("block"),
                             F.pmod(F.xxhash64("member"), F.lit(slices)).cast("int").alias("slice"))
        found = found.unionByName(
            apart.withColumn("block", -F.col("block")).groupBy("block", "slice").applyInArrow(count, COUNTS)
            .groupBy("place", "other").agg(F.sum("common").alias("common")))
    pairs = found.join(sets, "place").join(sets.select(
        F.col("place").alias("other"), F.col("item").alias("other_item"), F.col("n").alias("other_n")), "other").select(
        "item", F.col("other_item").alias("other"), "common",
        (F.col("common") / (F.col("n") + F.col("other_n") - F.col("common"))).alias("similarity"))
    return best_per_item(pairs, k).select("item", "rank", "other", "common", "similarity")

"""Comparing sets that meet in buckets, with buckets of any size spread over many tasks.

A similarity join first sends each set to buckets by some of its elements and then compares the sets
of a bucket.  How many sets a key draws is known to every task from two maps of fixed size.  They say
which keys draw nobody else and can be dropped, and into how many blocks a crowded bucket is dealt.
Each pair of blocks is compared in a cell of its own, so no task ever holds more than two blocks, and
only sums for each set leave a cell, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.repeats import as_array, may_repeat, repeated_bitmap

SLOTS = 1 << 20
BLOCK_SLOTS = 1 << 15


@dataclass
class Crowds:
    """How crowded the buckets are: ``shared`` has a bit for each shared key, ``sizes`` a byte."""

    shared: np.ndarray
    sizes: np.ndarray

    def of(self, keys: np.ndarray, met: np.ndarray | None = None) -> np.ndarray:
        """For each key 0 if it is alone, else 1 + log2 of the blocks that its bucket needs.

        If the map of shared keys was made from other values (see :func:`measure_crowds`), give them in ``met``.
        Keys whose hashes fall together get the larger answer, which costs work but loses nothing.
        """
        return np.where(may_repeat(keys if met is None else met, self.shared), self.sizes[keys & np.uint64(SLOTS - 1)] + 1, 0)


def measure_crowds(sizes: DataFrame, block_rows: int, bits: int = 26, met: DataFrame | None = None) -> Crowds:
    """Fold ``sizes`` (a long ``key`` and its ``size``, one row for each key) into :class:`Crowds`.

    ``met`` (of the same columns) replaces the keys in the map of shared ones, to tell apart who meets in a bucket.
    The maps take ``2**bits / 8 + SLOTS`` bytes however many keys there are.
    """
    crowded = (sizes.where(F.col("size") > block_rows)
               .select(F.col("key").bitwiseAND(F.lit(SLOTS - 1)).alias("slot"),
                       F.ceil(F.log2(F.col("size") / block_rows)).cast("int").alias("crowd"))
               .groupBy("slot").agg(F.max("crowd").alias("crowd"))
               .withColumn("block", (F.col("slot") / BLOCK_SLOTS).cast("int")))

    def pack(table: pa.Table) -> pa.Table:
        out = np.zeros(BLOCK_SLOTS, dtype=np.uint8)
        out[table["slot"].to_numpy() % BLOCK_SLOTS] = table["crowd"].to_numpy()
        return pa.table({"block": table["block"][:1], "crowds": pa.array([out.tobytes()], pa.binary())})

    blocks = np.zeros(SLOTS, dtype=np.uint8)
    for row in crowded.groupBy("block").applyInArrow(pack, "block int, crowds binary").collect():
        start = row["block"] * BLOCK_SLOTS
        blocks[start:start + BLOCK_SLOTS] = np.frombuffer(row["crowds"], dtype=np.uint8)
    return Crowds(as_array(repeated_bitmap(sizes if met is None else met, "key", bits, counted="size"), bits), blocks)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                 rows: int = 2048) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of about ``rows`` rows that never cut a group, and where their groups begin and end.

    The batches must be sorted by the integer columns ``keys``.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            held.append(batch.slice(start, rows))
            table = pa.Table.from_batches(held)
            cuts = _group_starts(table, keys)
            if table.num_rows >= rows and len(cuts) > 2:
                yield table.slice(0, cuts[-2]), cuts[:-1]
                held = table.slice(cuts[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, _group_starts(table, keys)


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def cells(key: int, crowd: int, owner: int) -> Iterator[tuple[int, int, int]]:
    """The cells in which a set meets the other sets of a bucket: (key, cell, own block).

    ``crowd`` is what :class:`Crowds` says of the key and ``owner`` a hash of the set.
    """
    blocks = 1 << (crowd - 1)
    own = owner % blocks
    for other in range(blocks):
        yield key, min(own, other) * blocks + max(own, other), own


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of sets has in common."""
    n = len(sets)
    common = np.zeros((n, n), dtype=np.float32)
    values = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint32)
    rows = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    rows, values = rows[order], values[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, int)
    counts = np.diff(np.append(starts, len(values)))
    # Elements of few sets are counted pair by pair, the others by a product of 0/1 columns.
    for count in range(2, 5):
        at = starts[counts == count]
        for a in range(count):
            for b in range(a + 1, count):
                pairs = np.bincount(rows[at + a] * n + rows[at + b], minlength=n * n).reshape(n, n)
                common += pairs + pairs.T
    wide = np.flatnonzero(counts > 4)
    for part in range(0, len(wide), 2048):
        chosen = wide[part:part + 2048]
        column = np.repeat(np.arange(len(chosen)), counts[chosen])
        at = np.repeat(starts[chosen], counts[chosen]) + np.concatenate([np.arange(c) for c in counts[chosen]])
        held = np.zeros((n, len(chosen)), dtype=np.float32)
        held[rows[at], column] = 1
        common += held @ held.T
    return common


def similar(sets: list[np.ndarray], blocks: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of ``threshold`` or more.

    If the sets come from two blocks, pairs within a block are left to that block's own cell.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    common = overlaps(sets)
    close = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(close, False)
    if len(set(blocks.tolist())) > 1:
        close &= blocks[:, None] != blocks[None, :]
    return close

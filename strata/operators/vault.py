"""Data Vault 2.0 loading: hubs, links and satellites, insert-only.

* A hub holds one row per business key with its hash key, the time it was
  first loaded and where it came from.
* A link holds one row per distinct combination of business keys.
* A satellite appends a key's descriptive attributes whenever they differ
  from that key's latest satellite row, compared through a hash of the
  attributes (``hash_diff``).

Every load is an anti join against what is stored followed by an append, so
reloading the same data adds nothing.  Candidates are pre-aggregated (one row
per key, earliest time) before they are shuffled against the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.hashing import business_key_hash, composite_key_hash, hash_diff
from strata.session import shared_dir

LOAD_DATE = "load_date"
RECORD_SOURCE = "record_source"
HASH_DIFF = "hash_diff"
FEW_ROWS = 500_000  # keys that every task can hold


def append_new_keys(stored: DataFrame, candidates: DataFrame,
                    keys: Sequence[str]) -> DataFrame:
    """Rows of ``candidates`` whose keys are not stored yet (what to append)."""
    return candidates.join(stored.select(*keys), list(keys), "left_anti")


def append_few_new_keys(stored: DataFrame, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same for a delivery that is usually small beside the table: the stored rows are then not shuffled."""
    shared_dir(stored.sparkSession)
    candidates = candidates.checkpoint()
    if candidates.count() <= FEW_ROWS:
        stored = stored.select(*keys).join(F.broadcast(candidates.select(*keys)), list(keys), "left_semi")
    return append_new_keys(stored, candidates, keys)


def link_candidates(src: DataFrame, keys: Sequence[str], loaded_at: Column) -> DataFrame:
    """One row per distinct combination of non-NULL ``keys``, with the earliest time."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return src.where(present).groupBy(*keys).agg(F.min(loaded_at).alias(LOAD_DATE))


def link_hash_keys(keys: Sequence[tuple[str, str]], link_key: str) -> dict[str, Column]:
    """The hash keys of a link row by column name.

    ``keys`` pairs each business key with the name of its hash key column;
    the link hash is over the keys in that order, joined by ``|``.
    """
    return {link_key: composite_key_hash(*[k for k, _ in keys]), **{h: business_key_hash(k) for k, h in keys}}


def satellite_rows(src: DataFrame, key: str, hash_key: str,
                   attributes: Sequence[str], loaded_at: Column,
                   record_source: str, extra: Sequence[str] = ()) -> DataFrame:
    """Satellite-shaped rows of a snapshot: hash key, load time, hash diff, attributes."""
    return src.select(business_key_hash(key).alias(hash_key), loaded_at.alias(LOAD_DATE),
                      hash_diff(*attributes).alias(HASH_DIFF), *attributes,
                      F.lit(record_source).alias(RECORD_SOURCE), *extra)


def changed_rows(stored: DataFrame, snapshots: DataFrame, hash_key: str, order: str) -> DataFrame:
    """Rows to append to a satellite from one snapshot or several, told apart by ``order``.

    A row is kept when it is its key's first, or when its hash diff differs from
    the key's row before it: that of the snapshot before, or the latest one stored.
    Every stored row must come before the snapshots in ``order``.
    """
    latest = stored.groupBy(hash_key).agg(F.max_by(HASH_DIFF, order).alias("__before"))
    rows = snapshots.join(latest, hash_key, "left")
    previous = F.coalesce(F.lag(HASH_DIFF).over(Window.partitionBy(hash_key).orderBy(order)), F.col("__before"))
    return (rows.withColumn("__before", previous)
            .where(F.col("__before").isNull() | (F.col("__before") != F.col(HASH_DIFF))).drop("__before"))

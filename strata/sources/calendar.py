"""The load calendar: effective date and run instant of each numbered load.

The calendar holds one row per load (a handful per year, whatever the size of
the loads), so its values are read once on the driver and used as literals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from strata.sources import layers, tables


@dataclass(frozen=True)
class Load:
    load_id: int
    effective_date: dt.date
    ran_at: dt.datetime  # UTC instant, timezone-aware


def _as_utc(value: dt.datetime) -> dt.datetime:
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


_CACHE: dict[tuple, list[Load]] = {}


def read_loads(spark: SparkSession, root: str, up_to: int | None = None) -> list[Load]:
    """Loads in load order, optionally only those up to ``up_to``.

    ``horodatage`` is read as microseconds since the epoch so the instant does
    not depend on the session time zone.  The calendar is read again only
    when its files change.
    """
    path = tables.table_path(root, tables.LOADS)
    key = (path, layers.file_state(spark, path), up_to)
    if key not in _CACHE:
        _CACHE[key] = _read_loads(spark, root, up_to)
    return list(_CACHE[key])


def _read_loads(spark: SparkSession, root: str, up_to: int | None) -> list[Load]:
    df = tables.loads(spark, root)
    if up_to is not None:
        df = df.where(F.col("load_id") <= F.lit(up_to))
    rows = (df.select("load_id", "date_effet",
                      F.unix_micros("horodatage").alias("micros"))
            .orderBy("load_id")
            .collect())
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return [Load(r["load_id"], r["date_effet"],
                 epoch + dt.timedelta(microseconds=r["micros"])) for r in rows]


def loads_frame(spark: SparkSession, root: str):
    """The load calendar as a DataFrame (``load_id``, ``date_effet``, ``horodatage``).

    It holds one row per load run, a few per year, so it is safe to broadcast.
    """
    return tables.loads(spark, root).select("load_id", "date_effet", "horodatage")


def load_info(spark: SparkSession, root: str, load_id: int) -> Load:
    """One load of the calendar; fails when it does not exist."""
    rows = [ld for ld in read_loads(spark, root, up_to=load_id) if ld.load_id == load_id]
    if not rows:
        raise ValueError(f"load {load_id} is not in the load calendar")
    return rows[0]


def micros(value: dt.datetime) -> int:
    """Microseconds since the epoch of an instant (naive values are UTC)."""
    return ((_as_utc(value) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
            // dt.timedelta(microseconds=1))


def instant_literal(value: dt.datetime):
    """A TIMESTAMP literal for a UTC instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(micros(value)))

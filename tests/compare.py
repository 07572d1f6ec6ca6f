"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (2, f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return (2, f"{float(value):.9g}") if value.as_tuple().exponent < -6 else (3, str(value.normalize()))
    if isinstance(value, int):
        return (3, str(decimal.Decimal(value).normalize()))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, value.isoformat())
    if isinstance(value, dt.date):
        return (5, value.isoformat())
    if isinstance(value, (list, tuple)):
        return (6, repr([_norm(v) for v in value]))
    return (7, str(value))


def normalise(rows) -> list:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def assert_same(df, con, sql: str) -> None:
    expected, columns = duck_rows(con, sql)
    assert df.columns == columns, (df.columns, columns)
    got = normalise(spark_rows(df))
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]

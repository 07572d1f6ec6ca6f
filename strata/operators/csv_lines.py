"""Typed parsing of raw CSV extract lines against a fixed schema, with quarantine.

Input rows are the lines of extract files (file name, line number, text).
Each line is parsed independently with column expressions, so files of any
size are split across tasks like any table; nothing is collected.

Rules: one trailing carriage return is removed; line 1 is the header and
never data; empty lines are skipped; every comma separates fields (no
quoting); a line is good only with exactly the schema's number of fields
and every non-empty field parsing as its type.  Empty fields are NULL, text
is kept as is.  Bad lines keep their original text and a reason: ``champs``
for a wrong number of fields, else ``type``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_COUNT = "champs"
BAD_TYPE = "type"

# Accepted spellings of each field type (the whole field must match).
INTEGER_PATTERN = r"\A-?[0-9]+\z"
MONEY_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_field(raw: Column, sql_type: str) -> tuple[Column, Column]:
    """(value, ok) of one field: ``ok`` is false when a non-empty field does
    not parse as ``sql_type``; empty fields are NULL and ok."""
    empty = raw == F.lit("")
    if sql_type == "string":
        return F.when(~empty, raw), F.lit(True)
    if sql_type in ("bigint", "int"):
        pattern = INTEGER_PATTERN
    elif sql_type.startswith("decimal"):
        pattern = MONEY_PATTERN
    elif sql_type == "timestamp_ntz":
        pattern = TIMESTAMP_PATTERN
    else:
        raise ValueError(f"no CSV rule for type {sql_type}")
    value = F.when(raw.rlike(pattern), raw.try_cast(sql_type))
    ok = empty | value.isNotNull()
    return F.when(~empty, value), ok


def data_lines(lines: DataFrame, text: str = "ligne", line_no: str = "num_ligne") -> DataFrame:
    """Data lines only: line 1 and lines empty once a final CR is removed are dropped.

    Adds ``__text``, the line without its trailing carriage return.
    """
    cleaned = lines.withColumn("__text", F.regexp_replace(F.col(text), "\r\\z", ""))
    return cleaned.where((F.col(line_no) != 1) & (F.col("__text") != F.lit("")))


def parse_lines(lines: DataFrame, schema: Sequence[tuple[str, str]],
                keep: Sequence[str] = ("fichier", "num_ligne")) -> tuple[DataFrame, DataFrame]:
    """(good, rejected) rows of data lines parsed against ``schema``.

    ``good`` has the ``keep`` columns then the typed fields; ``rejected`` has
    the ``keep`` columns, the original ``ligne`` and ``raison``.
    """
    fields = F.split(F.col("__text"), ",", -1)
    parsed = lines.withColumn("__fields", fields)
    values, oks = [], []
    for i, (name, sql_type) in enumerate(schema):
        # try_element_at gives NULL past the end of a short line (ANSI mode
        # would raise on a plain index); such lines are rejected anyway.
        value, ok = parse_field(F.try_element_at("__fields", F.lit(i + 1)), sql_type)
        values.append(value.alias(name))
        oks.append(ok)
    count_ok = F.size("__fields") == F.lit(len(schema))
    all_ok = F.lit(True)
    for ok in oks:
        all_ok = all_ok & ok
    reason = F.when(~count_ok, F.lit(FIELD_COUNT)).when(~all_ok, F.lit(BAD_TYPE))
    flagged = parsed.select(*keep, "ligne", *values, reason.alias("raison"))
    good = flagged.where(F.col("raison").isNull()).select(*keep, *[n for n, _ in schema])
    rejected = flagged.where(F.col("raison").isNotNull()).select(*keep, "ligne", "raison")
    return good, rejected


def reject_all(lines: DataFrame, reason: str = FIELD_COUNT,
               keep: Sequence[str] = ("fichier", "num_ligne")) -> DataFrame:
    """Every data line rejected with ``reason`` (files with no known schema)."""
    return lines.select(*keep, "ligne", F.lit(reason).alias("raison"))

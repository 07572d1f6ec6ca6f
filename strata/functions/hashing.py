"""Hash keys for history and Data Vault tables.

All hashes are lower-case hex SHA-256 over UTF-8 text, so they can be
recomputed by any engine (and by hand) from the business keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of

# Marker standing for NULL inside an encoded attribute list.  Every non-NULL
# value is written as "<length>:<value>", which never starts with "~", so the
# encoding is unambiguous and NULL differs from every string.
NULL_MARKER = "~"


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def business_key_hash(key: str | Column) -> Column:
    """SHA-256 of a key written in decimal (a hub hash key)."""
    return sha256_hex(col_of(key).cast("string"))


def composite_key_hash(*keys: str | Column, sep: str = "|") -> Column:
    """SHA-256 of several non-NULL keys in decimal joined by ``sep`` (a link key)."""
    return sha256_hex(F.concat_ws(sep, *[col_of(k).cast("string") for k in keys]))


def version_key(key: str | Column, version: str | Column) -> Column:
    """Surrogate key of one version of a dimension row: SHA-256 of 'key:version'.

    It needs no global counter and is the same on every retry.
    """
    return sha256_hex(F.concat(col_of(key).cast("string"), F.lit(":"),
                               col_of(version).cast("string")))


def encode_values(*values: str | Column) -> Column:
    """Unambiguous text encoding of a list of nullable values."""
    parts = []
    for v in values:
        s = col_of(v).cast("string")
        parts.append(F.when(s.isNull(), F.lit(NULL_MARKER))
                     .otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s)))
    return F.concat(*parts)


def hash_diff(*values: str | Column) -> Column:
    """Hash of attribute values: equal exactly when all values are equal.

    NULL is distinguished from every string, including the empty one, and
    ('a', NULL) differs from (NULL, 'a').
    """
    return sha256_hex(encode_values(*values))

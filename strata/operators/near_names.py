"""Texts that differ by at most one inserted, deleted or replaced character.

Each text is filed under itself and under every text left when one character is taken out.  Two texts one
edit apart always share an entry.  An entry can only hold the texts that yield it by losing one character,
so its size is bounded by the text's length times the alphabet, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _entries(group: Column, text: Column) -> Column:
    """Hashes of ``text`` and of each text it becomes by losing one character."""
    shortened = F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.xxhash64(
        group, F.concat(F.left(text, i - 1), F.substr(text, i + 1))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(group, text)), shortened))


def one_edit_apart(texts: DataFrame, group: str, text: str) -> DataFrame:
    """Pairs (``group``, ``first``, ``second``) of distinct texts of a group that are exactly one edit apart.

    ``first`` is the smaller text.  Rows with a NULL group or a NULL or empty text take no part; repeated
    rows count once.
    """
    known = texts.where(F.col(group).isNotNull() & (F.col(text) != "")).select(group, text).distinct()
    filed = known.select(F.col(group).alias("__group"), F.col(text).alias("first"),
                         F.explode(_entries(F.col(group), F.col(text))).alias("__entry"))
    others = filed.select(F.col("__group").alias("__other"), F.col("first").alias("second"),
                          F.col("__entry").alias("__same"))
    met = filed.join(others, (F.col("__entry") == F.col("__same")) & (F.col("__group") == F.col("__other"))
                     & (F.col("first") < F.col("second")))
    near = met.where(F.levenshtein("first", "second", 1) == 1)
    return near.select(F.col("__group").alias(group), "first", "second").distinct()

"""Grouping spelling variants: each rare word with a much more frequent one that is a single edit away.

Two words that differ by one edit agree in their first or in their second half, whichever the edit does not
touch.  So words meet only those that share a half with them.  The words of such a bucket are laid out as a
matrix of code points, padded to equal width, and compared row by row, many pairs at a time: they are one
edit apart if the lengths of their common start and common end add up to that of the longer word less one.
Buckets with many words are dealt into blocks, and each pair of blocks is compared by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.buckets import whole_groups
from strata.session import shared_dir

LETTERS = "A-Za-zÀ-ÿ"
COUNTED = 1 << 18  # distinct words a task counts before it passes them on
COMPARED = 1 << 22  # code points compared at a time
FIRST, SECOND = 0, 1


def lower_ascii(text: str) -> str:
    """``text`` with A to Z as small letters and every other character as it is."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """``word`` and ``n`` of every run of ``letters`` in the texts, in small letters as far as A to Z go.

    NULL and empty texts have no words.  Tasks add up their own words first.
    """
    runs = re.compile(f"[{letters}]+")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()),
                                               pa.array(list(seen.values()), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                seen.update(runs.findall(lower_ascii(text.as_py() or "")))
                if len(seen) > COUNTED:
                    yield counted()
                    seen.clear()
        yield counted()

    return (docs.select(F.col(text_col).cast("string").alias("text"))
            .mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def dealt_halves(words: DataFrame, block_rows: int) -> DataFrame:
    """``words`` (``word``, ``n``) once for each bucket and cell in which they meet others.

    Adds ``size`` (length of the longer word of the pairs sought), ``half``, ``key`` (a hash of the half),
    ``cell``, ``block`` and ``across``: whether the cell is for pairs across two blocks.  A word of length L
    looks for equal or shorter ones as the longer word and for longer ones in the buckets of L + 1.  Words
    alone in a bucket are left out.
    """
    length = F.char_length("word")

    def bucket(size, half):
        cut = F.floor(size / 2).cast("int")
        part = (F.substring(F.col("word"), F.lit(1), cut) if half == FIRST
                else F.substring(F.col("word"), length - (size - cut) + 1, size - cut))
        return F.struct(size.alias("size"), F.lit(half).alias("half"), F.xxhash64(part).alias("key"))

    keys = ["size", "half", "key"]
    placed = words.select("word", "n", F.explode(F.array(
        *[bucket(size, half) for size in (length, length + 1) for half in (FIRST, SECOND)])).alias("b")
    ).select("word", "n", "b.*")
    crowds = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    blocks = F.ceil(F.col("crowd") / block_rows)
    own = F.col("block")
    return (placed.join(crowds, keys)
            .withColumn("block", F.pmod(F.xxhash64(F.lit(7), "word"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
            .withColumn("cell", F.least(own, "other") * blocks + F.greatest(own, "other"))
            .select("word", "n", *keys, "cell", "block", (own != F.col("other")).alias("across")))


def near_pairs(codes: np.ndarray, ends: np.ndarray, left: np.ndarray, right: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of rows: whether one edit parts their words, and how long the common start is.

    ``codes`` holds words of at most one length less than its width, as code points followed by a zero if
    need be; ``ends`` the same words after the zero.  The longer word of each pair fills the width.
    """
    start = np.argmin(codes[left] == codes[right], axis=1)
    end = np.argmin((ends[left] == ends[right])[:, ::-1], axis=1)
    return start + end >= codes.shape[1] - 1, start


def pairs_of_width(words: list[str], width: int, group: np.ndarray, block: np.ndarray, across: np.ndarray,
                   half: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of rows one edit apart whose longer word has ``width`` code points.

    Rows of one ``group`` lie together and are compared with each other; where ``across`` is set, only with
    those of the other ``block``, as pairs within a block have a cell of their own.
    """
    codes = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    ends = np.where(codes[:, -1:] == 0, np.roll(codes, 1, axis=1), codes)
    long = codes[:, -1] != 0
    left = np.arange(len(words))
    for step in range(1, len(words)):
        left = left[left + step < len(words)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            return
        for part in np.array_split(left, -(-len(left) * width // COMPARED)):
            other = part + step
            fit = (long[part] | long[other]) & (~across[part] | (block[part] != block[other]))
            part, other = part[fit], other[fit]
            close, start = near_pairs(codes, ends, part, other)
            # A pair that shares both halves counts in the bucket of the first.
            close &= (start >= width // 2) == (half[part] == FIRST)
            yield part[close], other[close]


def near_words(words: DataFrame, block_rows: int = 1024) -> DataFrame:
    """For every word that has others one edit away: how many, and the most frequent of them.

    ``words`` has one row for each ``word`` with its number ``n``.  Returns ``word``, ``n_near``, ``form`` and
    ``form_n``; of equally frequent forms the first in code-point order.
    """
    keys = ["size", "half", "key", "cell"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, keys):
            words, n = table["word"].to_pylist(), table["n"].to_numpy()
            size, half, block, across = (table[name].to_numpy() for name in ("size", "half", "block", "across"))
            group = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
            for width in np.unique(size):  # rows are sorted by size
                at = slice(*np.searchsorted(size, [width, width + 1]))
                for pair in pairs_of_width(words[at], int(width), group[at], block[at], across[at], half[at]):
                    for mine, theirs in (pair, pair[::-1]):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([words[at.start + i] for i in mine], pa.string()),
                             pa.array([words[at.start + i] for i in theirs], pa.string()),
                             pa.array(n[at][theirs], pa.int64())], names=["word", "form", "form_n"])

    dealt = dealt_halves(words, block_rows).repartition(*keys).sortWithinPartitions(*keys)
    pairs = dealt.mapInArrow(compare, "word string, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of forms that starts at the word ends.

    ``forms`` has one row (``word``, ``form``) for each word with a form, without cycles.  Each round
    doubles the distance covered, so chains of a million words take twenty.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        moved = roots.join(ahead, "root", "left").select(
            "word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_forms(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5,
                   ratio: int = 5, letters: str = LETTERS, block_rows: int = 1024) -> DataFrame:
    """The words of a corpus, each with the usual spelling that it is probably a variant of.

    Words are runs of ``letters`` with at least ``min_length`` code points and ``min_count`` occurrences.
    Two are near if one inserted, deleted or replaced code point parts them.  A word's ``form`` is the most
    frequent of its near words, if that occurs at least ``ratio`` times as often as the word itself.
    Returns ``word``, ``form``, ``root`` (the end of the chain of forms; the word itself if it has none),
    ``n``, ``n_near`` and ``form_n``.

    NULL and empty texts have no words, and an empty corpus gives no rows.  Other columns of ``docs`` are not
    read, whatever their names.  Of equally frequent near words the first in code-point order is the form.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or chains of forms could turn back")
    shared_dir(docs.sparkSession)
    words = (count_words(docs, text_col, letters)
             .where((F.col("n") >= min_count) & (F.char_length("word") >= min_length)).checkpoint())
    near = words.join(near_words(words, block_rows), "word", "left")
    frequent = F.col("form_n") >= ratio * F.col("n")
    formed = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         F.when(frequent, F.col("form")).alias("form"),
                         F.when(frequent, F.col("form_n")).alias("form_n")).checkpoint()
    roots = follow_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Exact deduplication of documents by progressive refinement.

Texts that are equal have equal length, an equal start and an equal digest.  The three are compared
in that order: documents whose length nobody shares are settled first, then those whose start
nobody of the same length shares, and only the rest is digested in full and grouped.  Between the
steps only hashes are counted, with partial sums on the reading side, so a text copied millions of
times costs one row per task, and no text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.repeats import flag_repeated, join_group_figures, repeated_bitmap
from strata.session import shared_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column | str) -> Column:
    """The text with every run of white space as one space; NULL is the empty text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                start_chars: int = 64, digest_all: bool = False) -> DataFrame:
    """For every row of ``docs``: which row of its group of equal texts stays.

    Returns ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` and
    ``digest`` (SHA-256 of the normalised text, in hex).  The digest of a text that has no copy is
    NULL unless ``digest_all`` asks for it.  Other columns of ``docs`` are not read.

    NULL and empty texts are equal.  Rows that repeat an id with the same text get the same verdict.
    A row with a NULL id counts in ``group_size`` and is kept only when no row of its group has an id.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("body"))
    by_length = texts.withColumn("length_key", F.xxhash64(F.length("body")))
    lengths = repeated_bitmap(by_length, "length_key")
    by_start = flag_repeated(by_length, "length_key", lengths, "same_length").withColumn(
        "start_key", F.when(F.col("same_length"),
                            F.xxhash64(F.length("body"), F.substring("body", 1, start_chars))))
    starts = repeated_bitmap(by_start, "start_key")
    suspects = flag_repeated(by_start, "start_key", starts, "suspect")
    digest = F.sha2(F.col("body"), 256)
    read = suspects.select(
        "doc_id", "suspect",
        (digest if digest_all else F.when(F.col("suspect"), digest)).alias("digest")).checkpoint()

    alone = read.where(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    compared = read.where("suspect").select("doc_id", "digest")
    groups = compared.groupBy("digest").agg(F.min("doc_id").alias("keep_id"),
                                            F.count(F.lit(1)).alias("group_size"))
    settled = join_group_figures(compared, groups, "digest", "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest")
    return alone.unionByName(settled)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the copies: of equal texts, the row with the smallest id stays.

    All columns are returned as they are.  Rows with a NULL id cannot be told apart and stay.
    """
    dropped = (copy_groups(docs, id_col, text_col).where("not kept")
               .select(F.col("doc_id").alias("__dropped")).distinct())
    return docs.join(dropped, docs[id_col] == dropped["__dropped"], "left_anti")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and its text's digest."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return copy_groups(docs, digest_all=True).withColumnRenamed("digest", "text_sha256")

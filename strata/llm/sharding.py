"""Contiguous shards of nearly equal size, cut from global prefix sums of the documents' bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.ordering import with_running_total

ROW_OVERHEAD = 16  # bytes a stored document takes besides its text


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every row of ``docs`` into one of ``shards`` shards, in id order.

    The running byte total is cut at equal targets; a document belongs to the shard that holds its
    middle byte.  A shard so differs from the target by less than one document at either end.
    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus a fixed overhead), ``text_crc32``,
    ``shard`` and ``slot`` (place within the shard from 0).  A NULL text has no bytes; rows with a
    NULL id come first; repeated ids each get a slot of their own.  With few or very long documents
    some shards may stay empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).alias("doc_id"),
                        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    summed = with_running_total(sized, ["doc_id", "text_crc32"], "size")
    total = summed.agg(F.sum("size")).first()[0] or 1
    middle = F.col("before") + (F.col("size") / 2).cast("long")
    placed = summed.withColumn("shard", F.least(
        F.lit(shards - 1), F.floor(middle.cast("double") * shards / total)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return (placed.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot; shards hold nearly the same number of bytes."""
    placed = assign_shards(spark.read.parquet(f"{root}/documents.parquet"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

"""Prepare a training corpus: from raw documents to token counts, stage by stage.

Each stage works on what the one before it kept.  Its result is written as Parquet in the shared
folder and read again, so a lost executor never repeats earlier stages.

Ids may repeat or be NULL.  The first stage therefore gives every row a key of its own, by which the
later ones tell rows apart.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, exact_dedup, jaccard_join, mixing, quality
from strata.session import shared_dir


#: Sorts rows by their ids, those without one last; the number makes it unique.
KEY = "row_key"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, each with its key."""
    good = quality.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return good.withColumn(KEY, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id",
                                         F.monotonically_increasing_id().alias("number")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs, id_col=KEY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar texts."""
    return jaccard_join.keep_one_of_each_class(docs, id_col=KEY)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for, repeats included."""
    return mixing.mixed_documents(docs, mixing.corpus_levels(), mixing.WEIGHTS, key_col=KEY)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token count and digests of every document in the mix."""
    return byte_bpe.token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


STAGES = [
    ("quality classifier", keep_good),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns what the last one does."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

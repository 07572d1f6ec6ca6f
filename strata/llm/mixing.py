"""Mixing sources to target weights by hierarchical budgeting.

The corpus is a tree: domain, language, source.  A token budget is handed down from the root, each
node sharing it among its children by weight.  A child that cannot use its share, because its
documents run out even when repeated, passes the rest to its siblings; only what they cannot take
goes further up.  Each source then takes whole epochs of its documents and, in a seeded order, the
start of one more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.ordering import with_running_total

#: Weights among siblings; a node that is not named weighs 1.
WEIGHTS = {"hub": 1.0, "web": 3.0, "web/en": 4.0, "web/de": 2.0, "hub/en": 2.0}


def count_words(text: Column) -> Column:
    """Tokens of a text for budgeting: its runs of characters that are no white space."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")).cast("long")


def share_budget(leaves: DataFrame, levels: Sequence[str], budget: float, weights: Mapping[str, float]) -> DataFrame:
    """Hand ``budget`` down a tree whose leaves have a ``capacity``; adds ``node_path`` and ``granted`` to each leaf.

    Among siblings the budget is shared by weight, none gets more than its capacity, and what one
    leaves over goes to the others.  As no node is given more than its whole subtree can use, a
    shortage stays among siblings while they can take it.  ``weights`` names nodes by their path,
    joined by ``/``.
    """
    spark = leaves.sparkSession
    named = spark.createDataFrame([(k, float(v)) for k, v in weights.items()] or [("", 1.0)], "node string, weight double")
    path = lambda depth: F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in levels[:depth]])
    granted = None
    for depth in range(1, len(levels) + 1):
        nodes = (leaves.groupBy(path(depth).alias("node"), (path(depth - 1) if depth > 1 else F.lit("")).alias("parent"))
                 .agg(F.sum("capacity").alias("capacity")).join(F.broadcast(named), "node", "left")
                 .withColumn("weight", F.coalesce("weight", F.lit(1.0))))
        nodes = (nodes.withColumn("given", F.lit(float(budget))) if granted is None
                 else nodes.join(granted.select(F.col("node").alias("parent"), F.col("granted").alias("given")), "parent"))
        # Children fill up in the order of capacity per weight; those after share what is left.
        order = Window.partitionBy("parent").orderBy(F.col("capacity") / F.col("weight"), "node")
        full = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        heavier = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        level = F.max(F.least(F.col("capacity") / F.col("weight"), F.greatest(F.lit(0.0), F.col("rest")))).over(
            order.rowsBetween(Window.unboundedPreceding, 0))
        granted = (nodes.where("weight > 0").withColumn("rest", (F.col("given") - full) / heavier)
                   .withColumn("level", level)
                   .select("node", F.least(F.col("capacity").cast("double"), F.col("level") * F.col("weight")).alias("granted")))
    return leaves.join(granted.withColumnRenamed("node", "node_path"), path(len(levels)) == F.col("node_path"), "left").withColumn(
        "granted", F.coalesce("granted", F.lit(0.0)))


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, float], budget_share: float = 0.8,
        max_epochs: int = 2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
        key_col: str | None = None) -> DataFrame:
    """How often each document enters the mix.

    ``levels`` names the tree's levels from the root and says how to compute them.  The budget is
    ``budget_share`` of all tokens; no document is taken more than ``max_epochs`` times.  Returns one
    row per row of ``docs``: ``doc_id``, ``leaf``, ``tokens`` and ``copies`` (0: left out).  In a
    source's last, partial epoch a document is taken if it ends within the budget that is left.

    NULLs in a level are a node of their own, ``?``; texts without words cost nothing and are taken
    with their source, unless it is granted nothing.

    Where ids repeat or are NULL, ``key_col`` names a column that tells the rows apart; ``doc_id`` then
    holds that key.  The seeded order still follows the ids, and the keys of rows without one.
    """
    key = F.col(key_col or id_col)
    draw = F.xxhash64(F.lit(seed), F.col(id_col), F.when(F.col(id_col).isNull(), key))
    rows = docs.select(key.alias("doc_id"), draw.alias("draw"), *[c.cast("string").alias(n) for n, c in levels.items()],
                       count_words(F.col(text_col)).alias("tokens"))
    leaf = F.concat_ws("/", *[F.coalesce(F.col(n), F.lit("?")) for n in levels])
    rows = rows.withColumn("leaf", leaf)
    drawn = with_running_total(rows, ["leaf", "draw", "doc_id"], "tokens")
    leaves = drawn.groupBy("leaf", *levels).agg(F.sum("tokens").alias("available"), F.min("before").alias("start"))
    leaves = leaves.withColumn("capacity", F.col("available") * F.lit(max_epochs)).checkpoint()
    budget = (leaves.agg(F.sum("available")).first()[0] or 0) * budget_share
    shares = share_budget(leaves.drop("leaf"), list(levels), budget, weights).select(
        F.col("node_path").alias("leaf"), "start", "available", "granted")
    epochs = F.when(F.col("available") > 0, F.floor(F.col("granted") / F.col("available"))).otherwise(0)
    left = F.col("granted") - F.col("epochs") * F.col("available")
    ends = F.col("before") - F.col("start") + F.col("tokens")
    return (drawn.drop(*levels).join(shares.withColumn("epochs", epochs), "leaf")
            .select("doc_id", "leaf", "tokens",
                    (F.col("epochs") + F.when((ends <= left) & (F.col("epochs") < max_epochs), 1).otherwise(0))
                    .cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, float],
                    id_col: str = "doc_id", key_col: str | None = None, **options) -> DataFrame:
    """``docs`` with each row as often as :func:`mix` says; the columns stay as they are."""
    taken = mix(docs, levels, weights, id_col=id_col, key_col=key_col, **options).where("copies > 0").select(
        F.col("doc_id").alias("__taken"), F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("__copy"))
    return docs.join(taken, docs[key_col or id_col] == taken["__taken"]).select(*[docs[c] for c in docs.columns])


def corpus_levels() -> dict[str, Column]:
    """Domain, language and source of a document; the largest source is a domain of its own."""
    return {"domain": F.when(F.col("source") == "src0", "hub").otherwise("web"),
            "lang": F.col("lang"), "source": F.col("source")}


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document enters a training mix with the weights of this corpus."""
    return mix(spark.read.parquet(f"{root}/documents.parquet"), corpus_levels(), WEIGHTS)

"""Connected components, in a number of rounds that grows with the logarithm of a chain's length.

Each round turns the links around every node into a star: first its larger neighbours, then the node
itself and its smaller neighbours, are linked to the smallest node in reach.  Chains shorten by a
factor every round, whatever their length, and the number of links never grows.  Every step is a
grouped minimum with a partial aggregate and a join that adaptive execution can split, so a node with
very many links is no burden.  The links are checkpointed to the shared folder after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that is linked to another.

    ``links`` has columns ``a`` and ``b`` of one orderable type; NULLs, repeated links and links of a
    node to itself are ignored.
    """
    shared_dir(links.sparkSession)
    stars = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint()
    seen = _state(stars)
    while True:
        both = stars.union(stars.select("lo", "hi")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("root"))
        stars = (both.where("other > node").join(nearest, "node")
                 .select(F.col("other").alias("hi"), F.col("root").alias("lo")).distinct())
        nearest = stars.groupBy("hi").agg(F.min("lo").alias("root"))
        stars = (stars.join(nearest, "hi").where("lo != root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
                 .union(nearest.select("hi", "root")).distinct().checkpoint())
        state = _state(stars)
        if state == seen:
            return stars.toDF("node", "component")
        seen = state


def _state(links: DataFrame) -> tuple:
    """Number and hash sum of the links: equal when a round changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def components(nodes: DataFrame, key: str, links: DataFrame, value: str) -> DataFrame:
    """Component label (the smallest key of the component) of every node.

    ``nodes`` has one column ``key`` (any rows; repeats are fine); ``links`` has ``key`` and ``value``
    columns, one row per use of a value by a key, and keys that share a value are linked.  Each key is
    linked to the smallest key of its value, so no pairs of keys are formed.  Nodes without links are
    their own component.
    """
    used = links.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value).distinct()
    smallest = used.groupBy(value).agg(F.min(key).alias("__smallest"))
    found = link_components(used.join(smallest, value), key, "__smallest")
    return (nodes.where(F.col(key).isNotNull()).select(key).distinct()
            .join(found, F.col(key) == F.col("node"), "left")
            .select(key, F.coalesce("component", key).alias("label")))

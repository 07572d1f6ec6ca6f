"""Mining hard negatives: for an anchor and its positive, the vectors of other labels that score a little less.

Every vector is stored with its angles to a few reference directions.  The triangle inequality then limits
the angle between any two vectors from both sides: it is at least the difference and at most the sum of
their angles to the same direction.  The cosines of these limits times the lengths of the vectors bound the
score.  Only pairs whose bounds overlap the scores asked for are scored, in whole numbers.

Anchors and vectors are dealt into blocks of bounded size, and each pair of blocks is searched by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir

SLACK = 1e-6  # radians by which angles are widened for rounding
FOUND = "anchor long, slot int, row long, vec_id long, score long"


def labelled_vectors(vectors: DataFrame, is_anchor: Column, scale: int, id_col: str, vector_col: str,
                     label_col: str) -> DataFrame:
    """The usable rows: ``row`` (a number of its own), ``vec_id``, ``label``, ``is_anchor``, ``vector``, ``size``.

    Each component becomes floor(scale * x).  Rows without id or label, and vectors that are NULL or empty
    or hold a NULL or a number that is not finite, are left out.
    """
    broken = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & ~broken
    return vectors.where(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("vec_id"),
        F.col(label_col).cast("string").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        whole.alias("vector"), F.size(vector_col).alias("size"))


def reference_directions(rows: DataFrame, directions: int, sampled: int = 1024) -> dict[int, np.ndarray]:
    """For each length of vector, ``directions`` of them that lie far apart, from a sample of ``sampled`` rows.

    Any directions give right results; the sample only decides how many pairs the bounds rule out.
    """
    sample = rows.select("size", "vector").orderBy(F.xxhash64("row")).limit(sampled).collect()
    chosen = {}
    for size in {row["size"] for row in sample}:
        units = np.array([row["vector"] for row in sample if row["size"] == size], dtype=float)
        units /= np.maximum(np.linalg.norm(units, axis=1, keepdims=True), 1)
        picked = [0]
        while len(picked) < min(directions, len(units)):
            picked.append(int(np.argmin((units @ units[picked].T).max(axis=1))))
        chosen[size] = units[picked]
    return chosen


def with_angles(rows: DataFrame, directions: dict[int, np.ndarray]) -> DataFrame:
    """``rows`` plus ``norm`` and ``angles``, the angles to the reference directions of that length."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                values = part.column("vector").flatten().to_numpy().reshape(-1, size).astype(float)
                norms = np.linalg.norm(values, axis=1)
                units = directions.get(size, np.empty((0, size)))
                lengths = np.maximum(np.linalg.norm(units, axis=1), 1e-9) * np.maximum(norms, 1e-9)[:, None]
                angles = np.arccos(np.clip(values @ units.T / lengths, -1, 1))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(norms), pa.array(list(angles), pa.list_(pa.float64()))],
                    names=[*part.schema.names, "norm", "angles"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(measure, f"{columns}, norm double, angles array<double>")


class Block:
    """Some vectors of equal length with what is stored beside them."""

    def __init__(self, table: pa.Table):
        self.table = table
        self.rows, self.ids = table["row"].to_numpy(), table["vec_id"].to_numpy()
        self.labels = np.array(table["label"].to_pylist(), dtype=object)
        self.vectors, self.angles = self.matrix("vector", np.int64), self.matrix("angles", float)
        self.norms = table["norm"].to_numpy()

    def matrix(self, name: str, kind: type) -> np.ndarray:
        values = self.table[name].combine_chunks().flatten().to_numpy().astype(kind)
        return values.reshape(self.table.num_rows, len(values) // max(self.table.num_rows, 1))


def score_bounds(norm: float, angles: np.ndarray, others: Block) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each of ``others`` can have with a vector."""
    least = np.abs(others.angles - angles).max(axis=1, initial=0) - SLACK
    total = others.angles + angles
    most = np.minimum(total, 2 * np.pi - total).min(axis=1, initial=np.pi) + SLACK
    scale = norm * others.norms
    slack = scale * SLACK + 1
    return (scale * np.cos(np.minimum(most, np.pi)) - slack, scale * np.cos(np.maximum(least, 0)) + slack)


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by id."""
    if len(scores) > 4 * k:
        enough = np.partition(scores, -k)[-k]
        kept = np.flatnonzero(scores >= enough)
        return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def best_same_label(anchors: Block, others: Block, k: int) -> Iterator[tuple]:
    """The ``k`` best others of each anchor's own label within a block."""
    members = {label: np.flatnonzero(others.labels == label) for label in set(anchors.labels)}
    for i, own in enumerate(anchors.rows):
        same = members[anchors.labels[i]]
        same = same[others.rows[same] != own]
        if not len(same):
            continue
        _, upper = score_bounds(anchors.norms[i], anchors.angles[i], others)
        first = same[np.argsort(-upper[same], kind="stable")[:8 * k]]
        sure = np.sort(others.vectors[first] @ anchors.vectors[i])[-k:].min() if len(same) > k else -np.inf
        asked = same[upper[same] >= sure]
        scores = others.vectors[asked] @ anchors.vectors[i]
        for at in best_of(others.ids[asked], scores, k):
            yield own, 0, others.rows[asked[at]], others.ids[asked[at]], scores[at]


def best_in_windows(anchors: Block, others: Block, k: int) -> Iterator[tuple]:
    """For each anchor and score window, the ``k`` best others of another label within a block."""
    windows = anchors.table["windows"].to_pylist()
    members = {label: others.labels != label for label in set(anchors.labels)}
    for i, own in enumerate(anchors.rows):
        lower, upper = score_bounds(anchors.norms[i], anchors.angles[i], others)
        least, most = min(w["least"] for w in windows[i]), max(w["most"] for w in windows[i])
        asked = np.flatnonzero((upper >= least) & (lower <= most) & members[anchors.labels[i]])
        scores = others.vectors[asked] @ anchors.vectors[i]
        for window in windows[i]:
            inside = np.flatnonzero((scores >= window["least"]) & (scores <= window["most"]))
            for at in inside[best_of(others.ids[asked[inside]], scores[inside], k)]:
                yield own, window["slot"], others.rows[asked[at]], others.ids[asked[at]], scores[at]


def search_blocks(anchors: DataFrame, rows: DataFrame, search: Callable[..., Iterator[tuple]], k: int,
                  block_rows: int) -> DataFrame:
    """The ``k`` best of what ``search`` finds for each anchor and slot, over all pairs of blocks, ranked from 1."""
    blocks = lambda table: max(1, -(-table.count() // block_rows))
    a, b = blocks(anchors), blocks(rows)
    own = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["size", "a", "b"]
    renewed = anchors.select(*[F.col(name).alias(name) for name in anchors.columns])  # both sides stem from one table
    left = renewed.withColumn("a", own(a)).withColumn("b", every(b)).groupBy(*keys)
    right = rows.drop("is_anchor").withColumn("b", own(b)).withColumn("a", every(a)).groupBy(*keys)

    def search_pair(first: pa.Table, second: pa.Table) -> pa.Table:
        found = list(search(Block(first), Block(second), k)) if first.num_rows and second.num_rows else []
        columns = zip(*found, strict=True) if found else ([],) * 5
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                        names=["anchor", "slot", "row", "vec_id", "score"])

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id", "row")
    return (left.cogroup(right).applyInArrow(search_pair, FOUND)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", directions: int = 8,
                   block_rows: int = 8192) -> DataFrame:
    """Hard negatives for each row that ``is_anchor`` picks and each of its positives.

    A score is the inner product of two vectors, each component taken as floor(scale * x).  An anchor's
    positives are the ``positives`` other rows of its label with the highest scores.  For each of them the
    ``negatives`` best rows of other labels are returned whose scores are between ``low`` and ``high`` per
    cent of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Equal scores are ranked by ``vec_id``.

    A positive without such rows gives none; so does one with a negative score.  Rows with a NULL id, label,
    vector or component, or one that is not finite, take no part, and vectors of different length are not
    compared.  Rows that repeat an id are rows of their own.  Other columns are not read, whatever their
    names.  An empty table gives no rows.
    """
    shared_dir(vectors.sparkSession)
    rows = labelled_vectors(vectors, is_anchor, scale, id_col, vector_col, label_col).checkpoint()
    longest, largest = rows.agg(
        F.max("size"), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    if longest and longest * largest ** 2 >= 2 ** 63:
        raise ValueError("scores of these vectors do not fit 64 bits; use a smaller scale")
    if longest and largest < 2 ** 15:
        rows = rows.withColumn("vector", F.col("vector").cast("array<smallint>"))
    rows = with_angles(rows, reference_directions(rows, directions)).checkpoint()
    anchors = rows.where("is_anchor").drop("is_anchor")
    best = search_blocks(anchors, rows, best_same_label, positives, block_rows).select(
        "anchor", F.col("rank").alias("slot"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        F.expr(f"(score * {low} + 99) div 100").alias("least"),
        F.expr(f"score * {high} div 100").alias("most")).checkpoint()
    windows = best.where("positive_score >= 0 and least <= most").groupBy("anchor").agg(
        F.collect_list(F.struct("slot", "least", "most")).alias("windows"))
    asked = anchors.join(windows.withColumnRenamed("anchor", "row"), "row")
    found = search_blocks(asked, rows, best_in_windows, negatives, block_rows)
    names = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return (found.join(best, ["anchor", "slot"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score")))

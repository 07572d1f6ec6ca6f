"""Similarity join of documents on word shingles by chosen paths.

Every text is a set of five-word shingles.  A set is split over the buckets of a few shingles chosen
by a hash that is the same for all sets, so similar sets tend to choose shingles they share.  A
bucket that draws too many sets is split again on further shingles.  The sets of a small bucket are
compared with each other in full.  One run finds a similar pair only with some probability; as many
runs are made as the wanted recall takes.

Which buckets need splitting is handed to the tasks as maps of fixed size (see
:mod:`strata.llm.buckets`), so the texts are read where they lie and only sets that share a bucket
with another set are shuffled.  Buckets that stay crowded after the last split, as those of thousands
of near copies do, are dealt in blocks over many tasks.

Similar sets are of similar size.  So sets are told apart by bands of sizes, and one goes to a bucket only if
another of its own band or a near one goes there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.buckets import Crowds, cells, measure_crowds, overlaps, similar, whole_groups
from strata.llm.shingles import mix, named_sets
from strata.operators.graph import link_components
from strata.session import shared_dir

CHOSEN = 2.0  # shingles that a set chooses on average each time it is split
LEVELS = 2  # splits at most
KEY_BITS = 27  # of the map that tells shared buckets from lone ones
BUCKET_ROWS = 512  # sets compared with each other in one task
NEAR_BANDS = 4  # similar sets are at most so many bands of sizes apart
BAND_STEP = 0x9E3779B1  # tells the same key apart in different bands


def runs_needed(recall: float, threshold: float) -> int:
    """Runs after which a pair at the threshold is found with probability ``recall``.

    Such a pair chooses a common shingle ``CHOSEN * threshold`` times on average at every level; the
    worst case is that its buckets are split ``LEVELS`` times.
    """
    found = 1.0
    for _ in range(LEVELS):
        found = 1 - math.exp(-CHOSEN * threshold * found)
    return math.ceil(math.log(1 - recall) / math.log(1 - found))


def split(shingles: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """The paths by which a set goes on from each of ``paths``: one for each shingle chosen there."""
    if not len(shingles) or not len(paths):
        return np.empty(0, dtype=np.uint64)
    drawn = mix(mix(shingles.astype(np.uint64))[None, :] ^ paths[:, None])
    return np.unique(drawn[drawn < np.uint64(min(CHOSEN / len(shingles), 1.0) * (2 ** 64 - 2 ** 12))])


def size_band(shingles: np.ndarray, threshold: float) -> int:
    """The band of a set's size: those of two similar sets differ by ``NEAR_BANDS`` at most."""
    return int(math.log(len(shingles)) * NEAR_BANDS / (-math.log(threshold) * 1.001))


def measure_level(drawn: DataFrame) -> Crowds:
    """How crowded the buckets are that sets have drawn (``name``, ``band``, ``key``), and which bands meet there."""
    buckets = (drawn.distinct().groupBy("key", "band").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("key").agg(F.sum("n").alias("size"), F.collect_list(F.struct("band", "n")).alias("bands"))
               .where("size > 1").checkpoint())
    near = lambda band: F.aggregate(
        "bands", F.lit(0).cast("long"),
        lambda n, other: n + F.when(F.abs(other["band"] - band["band"]) <= NEAR_BANDS, other["n"]).otherwise(0))
    met = buckets.select("key", F.explode(F.filter("bands", lambda band: near(band) > 1)).alias("met")).select(
        F.col("key").bitwiseXOR(F.col("met.band").cast("long") * F.lit(BAND_STEP)).alias("key"), F.lit(2).alias("size"))
    return measure_crowds(buckets, BUCKET_ROWS, KEY_BITS, met)


def crowds_of(level: Crowds, paths: np.ndarray, band: int) -> np.ndarray:
    return level.of(paths, paths ^ np.uint64(band * BAND_STEP))


def walk(shingles: np.ndarray, band: int, runs: int, levels: list[Crowds]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow a set through the levels whose bucket sizes are known.

    Returns the buckets where it stays, their crowds, and the buckets that are to be split further.
    """
    paths = mix(np.arange(1, runs + 1, dtype=np.uint64))
    stays = []
    for level in levels:
        paths = split(shingles, paths)
        crowd = crowds_of(level, paths, band)
        stays.append(paths[crowd == 1])
        paths = paths[crowd > 1]
    settled = np.concatenate([*stays, np.empty(0, dtype=np.uint64)])
    return settled, np.ones(len(settled), dtype=np.uint8), paths


def may_match(shingles: np.ndarray, threshold: float) -> bool:
    """Whether any other set can be similar; to a very small one only an equal set is, which its name tells."""
    return len(shingles) >= threshold * (len(shingles) + 1) - 1e-9


def similar_documents(docs: DataFrame, threshold: float = 0.8, recall: float = 0.99, words: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of similar texts that each row of ``docs`` belongs to.

    Two texts are linked if the Jaccard similarity of their shingles is ``threshold`` or more; linked
    texts, directly or through others, form a class.  Returns ``doc_id``, ``class_id`` (smallest id of
    the class), ``links`` (other texts it is linked to, copies of one text counted once) and ``copies``
    (rows with the same shingles).  A similar pair is found with probability ``recall`` or more; a
    reported link is always checked on the full sets.

    Texts without words, NULL ones included, are classes of their own.  Other columns are not read.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    runs = runs_needed(recall, threshold)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = mix(np.arange(1, runs + 1, dtype=np.uint64))
        for batch in batches:
            names, bands, keys = [], [], []
            for name, shingles in named_sets(batch.column(1).to_pylist(), words):
                meets = may_match(shingles, threshold)
                names.append(name)
                bands.append(size_band(shingles, threshold) if meets else None)
                keys.append(split(shingles, roots if meets else roots[:0]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.int64()), pa.array(bands, pa.int32()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "name", "band", "keys"])

    named = texts.mapInArrow(start, f"doc_id {kind}, name long, band int, keys array<long>").checkpoint()
    drawn = named.where("name is not null").select("name", "band", F.explode("keys").alias("key"))
    levels: list[Crowds] = []
    while True:
        levels.append(measure_level(drawn))
        if len(levels) == LEVELS or not levels[-1].sizes.any():
            break
        drawn = _next_level(texts, threshold, words, runs, levels)
    met = (_meetings(texts, threshold, words, runs, levels).repartition("key", "cell").sortWithinPartitions("key", "cell")
           .mapInArrow(lambda batches: compare_all(batches, threshold), "name long, root long, links long")
           .checkpoint())

    classes = link_components(met, "name", "root")
    groups = named.where("name is not null").groupBy("name").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    linked = (groups.join(met.groupBy("name").agg(F.sum("links").alias("links")), "name", "left")
              .join(classes.withColumnRenamed("node", "name"), "name", "left")
              .withColumn("component", F.coalesce("component", "name")))
    firsts = linked.groupBy("component").agg(F.min("first").alias("class_id"))
    verdicts = linked.join(firsts, "component").select(
        "name", "class_id", F.coalesce("links", F.lit(0)).alias("links"), "copies")
    alone = named.where("name is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links"),
        F.lit(1).cast("long").alias("copies"))
    return named.where("name is not null").select("doc_id", "name").join(verdicts, "name").drop("name").union(alone)


def _next_level(texts: DataFrame, threshold: float, words: int, runs: int, levels: list[Crowds]) -> DataFrame:
    """``name``, ``band`` and ``key`` of the sets in buckets that are split once more."""
    known = texts.sparkSession.sparkContext.broadcast(levels)

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for name, shingles in named_sets(batch.column(0).to_pylist(), words):
                if may_match(shingles, threshold):
                    band = size_band(shingles, threshold)
                    *_, crowded = walk(shingles, band, runs, known.value)
                    rows.update((name, band, key) for key in split(shingles, crowded).view(np.int64).tolist())
            names, bands, keys = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(bands, pa.int32()),
                                              pa.array(keys, pa.int64())], names=["name", "band", "key"])

    return texts.select("text").mapInArrow(descend, "name long, band int, key long")


def _meetings(texts: DataFrame, threshold: float, words: int, runs: int, levels: list[Crowds]) -> DataFrame:
    """One row for every set and cell in which it meets others, with the set and all its buckets."""
    known = texts.sparkSession.sparkContext.broadcast(levels)
    fields = {"key": pa.int64(), "cell": pa.int64(), "block": pa.int64(), "name": pa.int64(),
              "shingles": pa.binary(), "buckets": pa.binary()}

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            rows = []
            for name, shingles in named_sets(batch.column(0).to_pylist(), words):
                if name in sent or not may_match(shingles, threshold):
                    continue
                band = size_band(shingles, threshold)
                settled, crowd, crowded = walk(shingles, band, runs, known.value)
                buckets = np.concatenate([settled, crowded])
                if not len(buckets):
                    continue
                sent.add(name)
                crowd = np.concatenate([crowd, crowds_of(known.value[-1], crowded, band)]).tolist()
                held = shingles.tobytes(), np.sort(buckets).tobytes()
                for key, blocks in zip(buckets.view(np.int64).tolist(), crowd, strict=True):
                    rows += [(*cell, name, *held) for cell in cells(key, blocks, name)]
            columns = zip(*rows, strict=True) if rows else [()] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, fields.values(), strict=True)], names=list(fields))

    return texts.select("text").mapInArrow(
        meet, "key long, cell long, block long, name long, shingles binary, buckets binary")


def compare_all(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the sets of each cell; the rows come sorted by bucket and cell."""
    for table, cuts in whole_groups(batches, ["key", "cell"]):
        rows = table.to_pylist()
        found = [link for start, end in zip(cuts.tolist(), cuts[1:].tolist(), strict=False)
                 for link in compare(rows[start:end], threshold)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([link[k] for link in found], pa.int64()) for k in range(3)],
            names=["name", "root", "links"])


def compare(cell: list[dict], threshold: float) -> list[tuple[int, int, int]]:
    """Links among the sets of one cell: each linked set, its root among them, and its links.

    A pair that meets in several buckets is counted in the one with the smallest key.
    """
    rows = {row["name"]: row for row in cell}  # copies may come from several tasks
    if len(rows) < 2:
        return []
    names = sorted(rows)
    sets = [np.frombuffer(rows[n]["shingles"], dtype=np.uint32) for n in names]
    close = similar(sets, np.array([rows[n]["block"] for n in names]), threshold)
    found = np.flatnonzero(close.any(axis=1))
    if not len(found):
        return []
    roots = np.arange(len(names))
    while True:
        nearest = np.minimum(roots, np.where(close, roots[None, :], len(names)).min(axis=1))
        if (nearest == roots).all():
            break
        roots = nearest
    here = np.int64(cell[0]["key"]).view(np.uint64)
    buckets = [np.frombuffer(rows[n]["buckets"], dtype=np.uint64) for n in names]
    links = (close & (overlaps([b[b < here] for b in buckets]) == 0)).sum(axis=1)
    return [(names[i], names[roots[i]], int(links[i])) for i in found]


def keep_one_of_each_class(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each class of similar texts."""
    others = (similar_documents(docs, threshold, id_col=id_col, text_col=text_col)
              .where("doc_id != class_id").select(F.col("doc_id").alias("__dropped")).distinct())
    return docs.join(others, docs[id_col] == others["__dropped"], "left_anti")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-duplicate documents, with each document's number of similar texts."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))

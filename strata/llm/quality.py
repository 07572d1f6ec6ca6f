"""A quality classifier: regularised quadratic discriminant analysis over text statistics.

Every document is reduced to a dozen numbers that say how its text is built: symbols, capitals,
repetition, word length.  Each class gets a mean and a covariance, the covariance shrunk towards the
one that both classes share and towards its own diagonal.  A score compares the Gaussian log
densities, whose Mahalanobis distances come from the Cholesky factors kept with the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import shared_dir

FEATURES = ("words", "word_length", "letters", "capitals", "digits", "stops", "symbols", "spaces",
            "distinct_words", "repeated_neighbours", "distinct_lines", "entropy")

LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
STOPS = [ord(c) for c in ".,;:?!'\"()-"]
SYMBOLS = [b for b in range(33, 127) if not LETTERS[b] and not 48 <= b < 58 and b not in STOPS]


def statistics(text: str | None) -> list[float]:
    """The numbers of ``FEATURES`` for one whole text, transformed to be roughly Gaussian.

    Shares enter as square roots, counts and ratios as logarithms.  Empty texts give zeros but for
    the smoothing terms, so they too get a score.
    """
    text = text or ""
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    size = max(len(raw), 1)
    words = text.split()
    n = max(len(words), 1)
    lines = [line for line in text.split("\n") if line]
    letters = int(counts[LETTERS].sum())
    filled = counts[counts > 0] / size
    repeats = sum(map(str.__eq__, words, words[1:]))
    return [
        np.log1p(len(words)), np.log1p(len(text) / n),
        np.sqrt(letters / size), np.sqrt(counts[65:91].sum() / max(letters, 1)),
        np.sqrt(counts[48:58].sum() / size), np.sqrt(counts[STOPS].sum() / size),
        np.sqrt(counts[SYMBOLS].sum() / size), np.sqrt((counts[32] + counts[9:14].sum()) / size),
        np.log1p(len(set(words))) / np.log1p(n), np.sqrt(repeats / n),
        np.sqrt(len(set(lines)) / max(len(lines), 1)), float(-(filled * np.log2(filled)).sum()),
    ]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and one double column for each of ``FEATURES``, for every row of ``docs``."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([statistics(t.as_py()) for t in batch.column(1)], dtype=float)
            values = values.reshape(batch.num_rows, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(v) for v in values.T.copy()]],
                                             names=["doc_id", *FEATURES])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"doc_id {kind}, " + ", ".join(f"{f} double" for f in FEATURES))


@dataclass
class Discriminant:
    """Means and Cholesky factors of the two classes, with their log prior odds."""

    means: np.ndarray
    factors: np.ndarray
    log_odds: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``values``."""
        density = []
        for mean, factor in zip(self.means, self.factors, strict=True):
            away = np.linalg.solve(factor, (values - mean).T)
            density.append(-0.5 * (away ** 2).sum(axis=0) - np.log(np.diag(factor)).sum())
        odds = density[1] - density[0] + self.log_odds
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit(labelled: DataFrame, label: str = "label", shrink: float = 0.1) -> Discriminant | None:
    """Fit the discriminant on rows with the columns ``FEATURES`` and a 0/1 ``label``.

    Only the sums and products of the features are gathered, one row for each class, so all labelled
    rows are used.  ``shrink`` is the weight of the pooled covariance, and again of the diagonal.
    Returns None if a class has no rows.
    """
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
    rows = {r["label"]: r for r in labelled.where(F.col(label).isin(0, 1)).groupBy(
        F.col(label).cast("int").alias("label")).agg(
            F.count(F.lit(1)).alias("n"), F.array(*[F.avg(f) for f in FEATURES]).alias("mean"),
            F.array(*[F.avg(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in pairs]).alias("products")).collect()}
    if len(rows) < 2:
        return None
    counts = np.array([rows[c]["n"] for c in (0, 1)], dtype=float)
    means = np.array([rows[c]["mean"] for c in (0, 1)])
    own = np.zeros((2, len(FEATURES), len(FEATURES)))
    for c in (0, 1):
        for (i, j), value in zip(pairs, rows[c]["products"], strict=True):
            own[c, i, j] = own[c, j, i] = value - means[c, i] * means[c, j]
    pooled = np.tensordot(counts / counts.sum(), own, axes=1)
    mixed = (1 - shrink) * own + shrink * pooled
    diagonal = np.array([np.diag(np.diag(m)) for m in mixed])
    covariance = (1 - shrink) * mixed + shrink * diagonal + 1e-6 * np.eye(len(FEATURES))
    return Discriminant(means, np.linalg.cholesky(covariance), float(np.log(counts[1] / counts[0])))


def _measured(docs: DataFrame, id_col: str, text_col: str, held_out_fifth: int) -> DataFrame:
    """The statistics of every row, and whether it is held out."""
    return document_statistics(docs, id_col, text_col).withColumn("held_out", F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == held_out_fifth, F.lit(False)))


def _learn(measured: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> Discriminant | None:
    """The discriminant of all labelled rows that are not held out."""
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")).distinct()
    return fit(measured.where("not held_out").join(known, "doc_id"))


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality", held_out_fifth: int = 0, threshold: float = 0.3) -> DataFrame:
    """Score every document for quality, learning from all labelled rows outside the held-out fold.

    A row is held out if the CRC-32 of its id, written as text, leaves ``held_out_fifth`` modulo 5.
    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from
    ``threshold`` on).  Only the text enters a score.  NULL texts count as empty; labels other than
    0 and 1, and labels without a document, are ignored; if either class has no rows, every score is
    0.5.
    """
    shared_dir(docs.sparkSession)
    measured = _measured(docs, id_col, text_col, held_out_fifth).checkpoint()
    model = _learn(measured, labels, id_col, label_col)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch.column(f).to_numpy() for f in FEATURES])
            score = model.score(values) if model else np.full(len(values), 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(score),
                 pa.array((score >= threshold).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"])

    kind = measured.schema["doc_id"].dataType.simpleString()
    return measured.mapInArrow(judge, f"doc_id {kind}, held_out boolean, score double, predicted int")


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", held_out_fifth: int = 0, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` for which :func:`score_documents` predicts 1, with all their columns.

    Each row is judged where it is read, by its text, so ids may repeat or be NULL.
    """
    model = _learn(_measured(docs, id_col, text_col, held_out_fifth), labels, id_col, label_col)

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        values = np.array([statistics(t.as_py()) for t in texts], dtype=float).reshape(len(texts), len(FEATURES))
        score = model.score(values) if model else np.full(len(values), 0.5)
        return pa.array(score >= threshold)

    return docs.where(good(F.col(text_col).cast("string")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"),
                           spark.read.parquet(f"{root}/labels.parquet"))

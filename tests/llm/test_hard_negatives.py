"""Hard negatives against scoring every pair, over made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, row string, score int, size int"


def expected_negatives(rows: list[tuple], scale: int) -> list[tuple]:
    found = []
    for a, (anchor, vector, label) in enumerate(rows):
        if anchor % 5:
            continue
        scores = [(-sum(math.floor(scale * x) * math.floor(scale * y) for x, y in zip(vector, v, strict=True)), i, lab)
                  for b, (i, v, lab) in enumerate(rows) if b != a]
        for positive, positive_id, _ in sorted(s for s in scores if s[2] == label)[:5]:
            fit = sorted(s for s in scores if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive)
            found += [(anchor, positive_id, rank, i, -positive, -s) for rank, (s, i, _) in enumerate(fit[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [8192, 20])
def test_negatives_equal_scoring_all_pairs(spark, block_rows):
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(5)] for _ in range(4)]
    rows = [(i, [c + rng.choice([0, 0.25, -0.5]) for c in rng.choice(centres)], rng.choice([1, 1, 1, 2, 3])) for i in range(150)]
    rows += [(150, [0.0] * 5, 1), (151, [0.0] * 5, 2), (155, rows[0][1], 9), (160, rows[3][1], 1), (161, rows[3][1], 1)]
    odd = [(5, None, 1), (10, [1.0] * 5, None), (15, [None] * 5, 1), (20, [float("nan")] * 5, 1), (25, [float("inf")] * 5, 2),
           (30, [], 1), (None, [1.0] * 5, 1)]
    vectors = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows + odd], VECTORS)
    as_stored = {r["vec_id"]: r["embedding"] for r in vectors.limit(len(rows)).collect()}
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0, block_rows=block_rows)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = expected_negatives([(i, as_stored[i], label) for i, _, label in rows], 256)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_repeated_ids_are_rows_of_their_own(spark):
    rows = [(5, [1.0], 1), (5, [1.0], 1), (6, [0.75], 2), (6, [0.75], 2)]
    vectors = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], VECTORS)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") == 5, scale=4)
    assert sorted(map(tuple, found.collect())) == [(5, 5, rank, 6, 16, 12) for rank in (1, 1, 2, 2)]


def test_no_vectors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).collect() == []


def test_bounds_rule_out_most_vectors():
    """Vectors pointing well away from an anchor are known to miss a window without their scores."""
    import numpy as np
    import pyarrow as pa
    rng = np.random.default_rng(4)
    angle = rng.uniform(0, np.pi, 500)
    vectors = np.floor(256 * np.stack([np.cos(angle), np.sin(angle)], axis=1))
    norms = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(np.clip(vectors[:, :1] / norms[:, None], -1, 1))
    block = hard_negatives.Block(pa.table({
        "row": range(500), "vec_id": range(500), "label": ["a"] * 500, "norm": norms,
        "vector": vectors.astype(int).tolist(), "angles": angles.tolist()}))
    lower, upper = hard_negatives.score_bounds(norms[0], angles[0], block)
    scores = block.vectors @ block.vectors[0]
    assert (lower <= scores).all() and (scores <= upper).all()
    assert (upper >= 0.9 * norms[0] ** 2).mean() < 0.5

"""The corpus pipeline over made-up documents whose ids repeat or are missing."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_rows_are_told_apart_without_ids(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(50)) for _ in range(6)]
    # Rows 0 and 1 are the same, 2 and 3 share an id only, 4 to 6 have none, and 7 copies the text of 5.
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[4]),
            (None, texts[4]), (3, texts[4]), (2, texts[0]), (4, texts[5])]
    spark.createDataFrame([(i, t, "en", "src1", len(t)) for i, t in rows], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    once = sorted([(1, texts[0]), (2, texts[1]), (2, texts[2]), (3, texts[4]), (4, texts[5]), (0, texts[3])])

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append(sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()))
    good, no_copies, no_near_copies, mixed = kept
    assert good == sorted((i or 0, t) for i, t in rows)
    assert no_copies == no_near_copies == once
    # 0.8 of 300 words: four of the six texts of 50 words fit whole.
    assert len(mixed) == len(set(mixed)) == 4 and set(mixed) <= set(once)

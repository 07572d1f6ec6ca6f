"""Packing: every token in one place, little padding, and the ids that the tokenizer gives."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import packing

DOCS = "doc_id long, text string, ids string, start int, sequence_id string"


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_BPE))
    found.encode_special_tokens = True
    return found


def odd_texts() -> list[str | None]:
    rng = random.Random(9)
    texts = [None, "", " ", "A  b\n c ", "don't 漢字 \x00é" * 9, "x" * 5000, "<|endoftext|> <|startoftext|>", " ́á ΑΣ ΑΣ.", "İI"]
    texts += ["".join(rng.choice(" \n\ta1'.sé\x1c　\x85漢́ΣA") for _ in range(rng.randint(1, 60))) for _ in range(300)]
    return [*texts, texts[3], "word " * 700]


def check_windows(pieces: list, size: int, expected: dict[int, list[int]], ids_of) -> None:
    """Pieces put together again give the documents; windows are gapless and full or a power of two."""
    documents: dict[int, list] = {}
    windows: dict[int, list] = {}
    for piece in pieces:
        documents.setdefault(piece["doc_id"], []).append(piece)
        windows.setdefault(piece["sequence_id"], []).append((piece["offset"], len(ids_of(piece))))
    assert documents.keys() == expected.keys()
    for doc, parts in documents.items():
        ids = []
        for part in sorted(parts, key=lambda p: p["start"]):
            assert part["start"] == len(ids) and part["doc_tokens"] == len(expected[doc])
            ids += ids_of(part)
        assert ids == expected[doc]
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end == size or end < size and end & (end - 1) == 0


def test_documents_come_back_whole(spark, tokenizer):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "clash", 1, None) for i, t in enumerate(texts)], DOCS)
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    pieces = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_BPE), size=64).collect()
    check_windows(pieces, 64, expected, lambda p: np.frombuffer(p["ids"], dtype="<u4").tolist())


def test_rows_without_ids_and_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_BPE)
    docs = spark.createDataFrame([(None, "a", "", 1, ""), (None, None, "", 1, ""), (7, "a", "", 1, ""), (7, "a", "", 1, "")], DOCS)
    found = packing.pack_documents(docs, path).collect()
    assert sorted((p["doc_id"] or 0, p["doc_tokens"]) for p in found) == [(0, 1), (0, 2), (7, 2), (7, 2)]
    assert packing.pack_documents(docs.limit(0), path).collect() == []


def test_documents_go_where_the_squares_grow_least():
    def squares(counts: np.ndarray) -> int:
        return int((counts[1:-1] ** 2).sum())

    rng = random.Random(2)
    packer, filled = packing.Packer(10), 0
    for _ in range(2000):
        length = rng.randint(1, 9)
        counts = packer.counts.copy()
        choices = {}
        for level in [0, *np.flatnonzero(counts[1:10 - length + 1]) + 1]:
            after = counts.copy()
            after[level] -= level > 0
            after[level + length] += 1
            choices[int(level)] = squares(after)
        assert choices[packer.level_for(length)] == min(choices.values())
        filled += len(list(packer.add(packing.Piece(0, 0, bytes(4 * length), length))))
    assert packer.open < filled / 10  # later documents fill most windows exactly


def test_ids_of_whole_corpus_equal_the_tokenizer(spark, medium_root, tokenizer):
    texts = [r["text"] or "" for r in spark.read.parquet(f"{medium_root}/documents.parquet").select("text").collect()]
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_BPE))
    whole = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert all(np.frombuffer(words.encode(t), dtype="<u4").tolist() == w.ids for t, w in zip(texts, whole, strict=True))

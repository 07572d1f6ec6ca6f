"""Spelling variants against a comparison of all pairs of words, over made-up misspelt texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from strata.llm import spelling

DOCS = "doc_id long, text string, word string, n int, form string"


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_forms(texts: list[str | None], min_length: int, min_count: int) -> set[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: sorted((o for o in counts if one_edit(w, o)), key=lambda o: (-counts[o], o)) for w in counts}
    form = {w: o[0] if o and counts[o[0]] >= 5 * counts[w] else None for w, o in near.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("block_rows", [1024, 3])
def test_forms_equal_comparison_of_all_pairs(spark, block_rows):
    rng = random.Random(3)
    words = ["".join(rng.choices("abÉé", k=rng.randint(3, 7))) for _ in range(150)]
    words += ["aaaaaa", "aaaaa", "aaaaaaa", "x" * 300, "x" * 299 + "y", "x" * 299]
    texts = [" ".join([w] * rng.choice([1, 2, 9, 40, 250])) + rng.choice([" ", "1", "×", "\n"]) for w in words]
    texts += [None, "", " ", texts[0], texts[0], "漢字" * 50, "cccc " * 3, "cccd " * 20, "ccdd " * 120]
    docs = spark.createDataFrame([(i % 9, t, "clash", 1, None) for i, t in enumerate(texts)], DOCS)
    found = spelling.spelling_forms(docs, min_length=4, min_count=2, block_rows=block_rows)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    expected = expected_forms(texts, 4, 2)
    assert len(rows) == len(expected) and set(rows) == expected
    assert any(root != form for _, form, root, *_ in expected if form)


def test_no_documents(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], DOCS)).collect() == []

"""Deduplication and similarity joins against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import exact_dedup, jaccard_join, line_dedup, repeated_spans
from strata.llm.buckets import SLOTS, Crowds
from strata.llm.shingles import shingle_sets
from strata.llm.suffix_array import suffix_array
from strata.session import shared_dir

DOCS = "doc_id long, text string, keep_id string, `key` int"


def made_up_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, odd characters, NULLs and empty ones."""
    rng = random.Random(5)
    passage = " ".join(made_up_words(rng, 70))
    texts: list[str | None] = [None, "", " ", "a", "é\x00 x", passage, passage.replace(" ", "\t \n"), "ab" * 400]
    for _ in range(12):
        words = made_up_words(rng, 120)
        texts += [" ".join(words), " ".join(words[:118] + ["other", "end"]), "\n".join(map(" ".join, (words[:60], words[60:])))]
        texts.append(" ".join(made_up_words(rng, 40)) + " " + passage + " " + " ".join(made_up_words(rng, 40)))
    return [(i * 3, t, "clash", 1) for i, t in enumerate(texts + texts[5:9])]


def test_copies_share_the_smallest_id(spark, rows):
    groups: dict[str, list[int]] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    expected = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    docs = spark.createDataFrame(rows, DOCS)
    assert {tuple(r) for r in exact_dedup.copy_groups(docs, digest_all=True).collect()} == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {min(ids) for ids in groups.values()}


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for _ in range(300):
        text = [rng.randint(1, 3) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("group_rows", [2048, 2])
def test_repeated_strings_are_removed(spark, rows, monkeypatch, group_rows):
    monkeypatch.setattr(repeated_spans, "GROUP_ROWS", group_rows)
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    seen: dict[bytes, int] = {}
    for text in texts.values():
        for at in range(len(text) - 199):
            seen[text[at:at + 200]] = seen.get(text[at:at + 200], 0) + 1
    found = repeated_spans.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row["doc_id"]]
        covered = [any(seen[text[s:s + 200]] > 1 for s in range(max(0, i - 199), min(i, len(text) - 200) + 1))
                   for i in range(len(text))]
        assert bytes(row["kept"]) == bytes(b for b, gone in zip(text, covered, strict=True) if not gone)
        assert (row["n_bytes"], row["n_removed"]) == (len(text), sum(covered))
        assert row["n_spans"] == sum(now and not before for before, now in zip([False, *covered], covered, strict=False))


@pytest.mark.parametrize("bucket_rows", [512, 3])
def test_similar_documents_are_classes(spark, rows, monkeypatch, bucket_rows):
    monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", bucket_rows)
    sets = {i: frozenset(s.tolist()) for (i, *_), s in zip(rows, shingle_sets([t for _, t, *_ in rows]), strict=True)}
    close = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    labels = {i: i for i in sets}
    for _ in sets:
        labels = {i: min([labels[i], *(labels[j] for j in close[i])]) for i in sets}
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, DOCS), recall=0.99999).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == labels
    assert {r["doc_id"]: r["links"] for r in found} == {i: len({sets[j] for j in close[i]} - {sets[i]}) for i in sets}


def words_of(line: str) -> frozenset[tuple[str, int]]:
    """The words of a line, repeats numbered."""
    words = re.findall(r"[^\x20\x09-\x0D]+", line.lower())
    return frozenset((w, words[:i].count(w)) for i, w in enumerate(words))


def repeating_lines(texts: dict[int, str | None]) -> set[tuple[int, int]]:
    lines = [((i, at), words_of(line)) for i, text in sorted(texts.items()) if text is not None
             for at, line in enumerate(text.split("\n"))]
    return {place for n, (place, own) in enumerate(lines) if own and any(
        len(own & other) >= 0.8 * len(own | other) for _, other in lines[:n])}


@pytest.mark.parametrize("block_rows", [2048, 3])
def test_later_similar_lines_are_found(spark, rows, monkeypatch, block_rows):
    monkeypatch.setattr(line_dedup, "BLOCK_ROWS", block_rows)
    expected = repeating_lines({i: text for i, text, *_ in rows})
    docs = spark.createDataFrame(rows, DOCS)
    assert {(r["doc_id"], r["line"]) for r in line_dedup.similar_lines(docs).collect()} == expected
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.drop_similar_lines(docs).collect()}
    assert cleaned == {i: text if text is None else "\n".join(
        line for at, line in enumerate(text.split("\n")) if (i, at) not in expected) for i, text, *_ in rows}


@pytest.mark.parametrize("block_rows", [2048, 8])
def test_lines_just_below_and_above_the_threshold(spark, monkeypatch, block_rows):
    """Short lines that differ in a few words, so that many pairs lie close to the threshold on either side."""
    monkeypatch.setattr(line_dedup, "BLOCK_ROWS", block_rows)
    rng = random.Random(12)
    vocabulary, texts = made_up_words(rng, 60), {}
    for i in range(40):
        base = rng.sample(vocabulary, rng.choice([6, 12, 30]))
        lines = [" ".join(base)]
        for _ in range(4):
            changed = list(base)
            for at in rng.sample(range(len(base)), rng.choice([1, 1, 2, 3])):
                changed[at] = rng.choice(vocabulary)
            lines.append(" ".join(changed).title())
        texts[rng.randrange(10_000)] = "\n".join(lines)
    expected = repeating_lines(texts)
    found = line_dedup.similar_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["line"]) for r in found} == expected
    assert 40 < len(expected) < 160


def test_one_changed_word_in_twelve_is_found(spark):
    line = "the quick brown fox jumps over a lazy dog near our river"
    docs = spark.createDataFrame([(1, line), (2, line.replace("lazy", "sleepy")), (3, "another line of twelve words "
                                  "that has nothing to do with it")], "doc_id long, text string")
    assert [tuple(r) for r in line_dedup.similar_lines(docs).collect()] == [(2, 0, False)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for found in (exact_dedup.drop_copies(none), repeated_spans.remove_repeats(none), jaccard_join.similar_documents(none),
                  line_dedup.similar_lines(none)):
        assert found.select(F.count(F.lit(1))).first()[0] == 0


def test_buckets_where_only_other_sizes_meet_are_left_out(spark):
    sets = {name: np.arange(size, dtype=np.uint32) for name, size in enumerate([100, 80, 30])}
    bands = {name: jaccard_join.size_band(shingles, 0.8) for name, shingles in sets.items()}
    key = {"all": 11, "far": 12, "alone": 13}
    drawn = [(0, "all"), (1, "all"), (2, "all"), (0, "far"), (2, "far"), (1, "alone"), (1, "alone")]
    shared_dir(spark)
    level = jaccard_join.measure_level(spark.createDataFrame(
        [(name, bands[name], key[k]) for name, k in drawn], "name long, band int, key long"))
    crowds = {name: jaccard_join.crowds_of(level, np.array([11, 12, 13], dtype=np.uint64), band).tolist()
              for name, band in bands.items()}
    assert crowds == {0: [1, 0, 0], 1: [1, 0, 0], 2: [0, 0, 0]}


def test_bands_of_similar_sizes_are_near():
    for size in range(5, 3000):
        few = np.zeros(-(-size * 4 // 5), dtype=np.uint32)
        apart = jaccard_join.size_band(np.zeros(size), 0.8) - jaccard_join.size_band(few, 0.8)
        assert 0 <= apart <= jaccard_join.NEAR_BANDS


def keys_of_lines(lines: list[str]) -> list[set[int]]:
    words, lengths, starts = line_dedup.line_words(lines)
    keys, owner = line_dedup.part_keys(words, lengths, starts, 0.8)
    return [set(keys[owner == line].tolist()) for line in range(len(lines))]


def test_similar_lines_share_a_part_and_others_seldom_do():
    """Made-up lines of all lengths, each with one that just reaches the threshold."""
    rng = random.Random(5)
    vocabulary = made_up_words(rng, 3000)
    lines = []
    for size in [*range(1, 130), 400, 1000]:
        base = rng.sample(vocabulary, size)
        missing, others = rng.choice([(0, size // 4), (size // 5, 0), (size // 9, size // 9)])
        lines += [" ".join(base), " ".join([*base[missing:], *rng.sample(vocabulary, others)])]
    keys = keys_of_lines(lines)
    for one, other in zip(range(0, len(lines), 2), range(1, len(lines), 2), strict=True):
        a, b = words_of(lines[one]), words_of(lines[other])
        assert len(a & b) < 0.8 * len(a | b) or keys[one] & keys[other]
    unrelated = [" ".join(["the", "of", "and", *rng.sample(vocabulary, 40)]) for _ in range(100)]
    drawn = keys_of_lines(unrelated)
    met = sum(1 for at, own in enumerate(drawn) for other in drawn[:at] if own & other)
    assert met < 100 * 99 / 2 / 100  # less than one pair in a hundred; by single words nearly all have one in common


def lines_sent(spark, lines: list[str]) -> set[str]:
    shared_dir(spark)
    texts = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    marked = line_dedup.lines_to_compare(texts, 0.8)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(lines))), "text": lines})
    return {lines[doc] for sent in line_dedup.lines_to_send(iter([batch]), marked, 0.8) for doc in sent["doc_id"].to_pylist()}


def test_unrelated_lines_with_a_common_part_are_not_looked_at_again(spark):
    rng = random.Random(8)
    vocabulary = made_up_words(rng, 300)
    unrelated = [" ".join(["the", "of", "and", *rng.sample(vocabulary, 40)]) for _ in range(200)]
    drawn = keys_of_lines(unrelated)
    assert sum(any(own & other for other in drawn[:at]) for at, own in enumerate(drawn)) > 20
    similar = [unrelated[0] + " end", unrelated[1]]
    sent = lines_sent(spark, unrelated + similar)
    assert {unrelated[0], unrelated[1], similar[0]} <= sent
    assert len(sent) < 8


def test_similar_lines_with_the_same_sketch_are_found(spark):
    rng = random.Random(3)
    base, by_sketch = made_up_words(rng, 12), {}
    for word in made_up_words(rng, 200):
        line = " ".join([*base, word])
        words, _, starts = line_dedup.line_words([line])
        units = line_dedup.units_of(np.array([5]), 0.8)
        by_sketch.setdefault(line_dedup.long_sketches(words, starts, np.array([0]), units).tobytes(), set()).add(line)
    same = sorted(max(by_sketch.values(), key=len))[:2]
    assert len(same) == 2
    found = line_dedup.similar_lines(spark.createDataFrame(list(enumerate(same)), "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, 0, False)]


def test_only_texts_with_repeats_are_marked_to_meet_their_spans(spark):
    rows = spark.createDataFrame([(i, i * 7919) for i in range(200)], "doc_id long, row_key long")
    marked = repeated_spans.mark_repeating(rows, rows.where("doc_id % 10 = 0").select("row_key")).where("repeats")
    assert sorted(r["doc_id"] for r in marked.collect()) == list(range(0, 200, 10))


def test_only_texts_with_crowded_anchors_are_measured_again():
    rng = random.Random(4)
    texts = [" ".join(made_up_words(rng, 120)) for _ in range(10)]
    keys = np.arange(10) * 7919
    batch = pa.RecordBatch.from_pydict({"row_key": keys, "text": texts})
    everything = Crowds(np.full(1 << 10, 255, dtype=np.uint8), np.ones(SLOTS, dtype=np.uint8))
    crowded = np.zeros(1 << 14, dtype=np.uint8)
    crowded[keys[3] >> 3] = 1 << (keys[3] & 7)
    for known, expected in ((None, keys.tolist()), (crowded, [keys[3]])):
        found = repeated_spans._measure(SimpleNamespace(value=([everything], known)))(iter([batch]))
        assert sorted({key for measured in found for key in measured["row_key"].to_pylist()}) == expected

"""Vector search, shards, url rules, mixing, quality scores and BPE over small made-up rows."""

from __future__ import annotations

import base64
import math
import os
import random

import tiktoken
from pyspark.sql import functions as F

from strata.llm import byte_bpe, mixing, quality, sharding, url_filter, vector_search


def test_vector_search_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.25, rng.random()]) for _ in range(6)]) for i in range(60)]
    odd = [(60, None), (61, [None] * 6), (62, [float("nan")] * 6), (63, [1.0]), (64, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = {r["vec_id"]: [math.floor(1024 * x) for x in r["embedding"]] for r in vectors.limit(60).collect()}
    expected = set()
    for query in range(0, 60, 7):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)
        expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    found = vector_search.top_k(vectors, F.col("vec_id") % 7 == 0, 5, query_rows=3, vector_rows=17)
    assert {tuple(r) for r in found.collect()} == expected


def test_shards_are_contiguous_and_even(spark):
    rows = [(i, "x" * (i % 9) if i % 5 else None) for i in range(400)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7).orderBy("doc_id").collect()
    shards = [r["shard"] for r in placed]
    assert shards == sorted(shards) and set(shards) == set(range(7))
    sizes = [sum(r["size"] for r in placed if r["shard"] == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * 24
    for s in range(7):
        assert [r["slot"] for r in placed if r["shard"] == s] == list(range(shards.count(s)))


def test_url_rules_and_terms(spark):
    urls = {"https://A.Example.org/es/1": ("example.org/es/", "block"), "http://example.org/en/19": ("example.org/en/1", "block"),
            "http://x.org/a": ("org/", "allow"), "http://x.org": (None, "allow"), "http://b.com/de/?q=/fr/": ("com/de/", "block"),
            "http://x.net/xxx-y": (None, "block"), "http://xxxy.net/": (None, "allow"), "http://x.net/free-casino": (None, "block"),
            "http://x.net/free-casino/bonus": (None, "block"), "no url": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))


def test_two_soft_terms_or_one_site_term_reject(spark):
    unwanted = ["http://casino-win.net/de/1", "http://m.free-bets.net/", "http://x.net/cheap/pills", "http://adult-a.net/", "http://b.spam-c.net/",
                "http://ads-d.net/1.html"]
    ordinary = ["http://x.net/free-software?ref=x", "http://x.net/loans/student-loan", "http://x.net/young-adult-books", "http://x.net/stop-spam",
                "http://news.net/casino-royale", "http://windows.net/freedom/alphabets", "http://shop.ad/en/12?utm_source=feed"]
    pages = spark.createDataFrame(list(enumerate(unwanted + ordinary)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages).collect()}
    assert found == dict(enumerate(["block"] * len(unwanted) + ["allow"] * len(ordinary)))


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "z", 100)], "top string, leaf string, capacity long")
    shared = mixing.share_budget(leaves, ["top", "leaf"], 100.0, {"a": 1.0, "b": 1.0})
    assert {r[1]: round(r["granted"], 6) for r in shared.select("top", "leaf", "granted").collect()} == {"x": 10, "y": 40, "z": 50}


def test_bpe_equals_tiktoken_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = [None, "", " ", "a  b\n c ", "don't 漢字 \x00é" * 9, "x" * 5000]
    texts += ["".join(rng.choice(" \n\ta1'.sé\x1c　\x85漢") for _ in range(12)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = byte_bpe.encode_documents(docs, path)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {i: plain.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in byte_bpe.decode_documents(encoded, path).collect()} == {
        i: t or "" for i, t in enumerate(texts)}


def test_quality_of_held_out_documents(spark, medium_root):
    labels = spark.read.parquet(f"{medium_root}/labels.parquet")
    scored = quality.document_quality(spark, medium_root)
    judged = scored.where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    right = {q: [r["predicted"] == q for r in judged if r["quality"] == q] for q in (0, 1)}
    assert all(sum(r) >= 0.9 * len(r) for r in right.values())
    unlabelled = quality.score_documents(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), labels.limit(0))
    assert {(r["score"], r["predicted"]) for r in unlabelled.collect()} == {(0.5, 1)}

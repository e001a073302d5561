"""Shards, source mixtures and vector search against plain Python."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyspark.llm.sharding import numbered_shards
from tallyspark.llm.source_mix import mix_sources, mixing_weights
from tallyspark.llm.vector_search import nearest_vectors


def test_shards(spark):
    docs = spark.createDataFrame([(n, "é" * (n % 3) if n % 7 else None) for n in range(800)], "doc_id long, text string")
    rows = numbered_shards(docs, shards=8).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == 800 and min(sizes.values()) > 60 and set(sizes) == set(range(8))
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, n) for s in range(8) for n in range(sizes[s])]
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    assert all(r["size"] == 1 + (2 * (r["doc_id"] % 3) if r["doc_id"] % 7 else 0) for r in rows)


def _sources(spark):
    return spark.createDataFrame([(n, "one two three", "big" if n < 900 else "small" if n < 990 else None)
                                  for n in range(1000)], "doc_id long, text string, source string")


def test_mixture_keeps_the_budget(spark):
    rows = mix_sources(_sources(spark), evenness=0.9).collect()
    used = Counter()
    for row in rows:
        used[row.source] += row.tokens
    shares = np.array(list(used.values())) / 4000
    assert 3980 <= sum(used.values()) <= 4000
    assert abs(-(shares * np.log(shares)).sum() / np.log(3) - 0.9) < 0.01
    passes = Counter(row.document.doc_id for row in rows if row.source == "small")
    assert max(passes.values()) - min(passes.values()) <= 1 and len(passes) == 90


def test_mixture_limits_repeats(spark):
    times = Counter(row.document.doc_id for row in mix_sources(_sources(spark), evenness=None, repeats=2.0).collect())
    assert max(times.values()) == 2
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(empty).count() == 0


def test_tiny_source_does_not_displace_others(spark):
    # Three sources of nearly the same size are even enough as they come.
    assert mixing_weights(np.array([1, 30_000, 40_000]), np.array([1, 2, 1]), 100_001, 0.95, 4.0)[0] == 1.0
    tokens, sources = np.array([10, 35_087, 333_333]), np.array([1, 19, 1])
    exponent, factor = mixing_weights(tokens, sources, 1_000_000, 0.95, 4.0)
    due = np.minimum(factor * (tokens / tokens[-1]) ** exponent, 4 * tokens)
    alone = mixing_weights(tokens[1:], sources[1:], 1_000_000, 0.95, None)[1]
    assert due[0] == 40 and abs((due * sources).sum() - 1_000_000) < 1 and abs(due[2] / alone - 1) < 0.001
    times = Counter(row.document.doc_id for row in mix_sources(_sources(spark), evenness=0.9, repeats=3.0).collect())
    assert max(times.values()) == 3 and sum(times.values()) > 990


def test_mixture_passes_over_documents_that_do_not_fit(spark):
    rows = [(None if source == 0 else 100 * source + n, f"{source} {n} three" if n else "word " * 199, str(source))
            for source in range(8) for n in range(51)]
    used = Counter()
    for row in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), budget=800).collect():
        used[row.source] += row.tokens
    assert used == {str(source): 100 for source in range(8)}


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(0, 0.3, (700, 6)).round(1)
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(700, None), (701, [None] * 6), (702, [float("nan")] * 6), (750, [1.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole = np.floor(vectors * 256).astype(int)
    want = set()
    for query in range(0, 700, 50):
        scores = whole @ whole[query]
        best = [n for n in np.lexsort((np.arange(700), -scores)) if n != query][:5]
        want |= {(query, rank, int(n), int(scores[n])) for rank, n in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_scores_of_large_components_are_exact(spark):
    rows = [(n, [3_000_001.0 + n, -2_999_999.0, 1.0 + n]) for n in range(9)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=8)
    whole = [[int(256 * x) for x in vector] for _, vector in rows]
    want = [(0, rank, n, sum(a * b for a, b in zip(whole[0], whole[n]))) for rank, n in enumerate(range(8, 0, -1), 1)]
    assert sorted(map(tuple, found.collect())) == want

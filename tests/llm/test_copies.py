"""Exact and near duplicates against plain Python over rows that the tests build."""

from __future__ import annotations

import hashlib
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tallyspark.llm import near_dedup
from tallyspark.llm.exact_dedup import drop_exact_copies, exact_copies
from tallyspark.llm.near_dedup import _block_links, drop_near_duplicates, least_matches, near_duplicate_groups
from tallyspark.operators.graphs import connected_components

SCHEMA = "doc_id long, text string, digest string, id long, copies string"


def _docs(spark, texts):
    return spark.createDataFrame([(n, text, "d", -n, "c") for n, text in enumerate(texts)], SCHEMA)


def _words(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


TEXTS = (["the same text"] * 40 + [None, "", "", " ", "The same text", "x" * 50_000]
         + [_words(0, 60), _words(1, 60), _words(2, 60), _words(500, 60), _words(503, 60), _words(0, 2), "a b c"]
         + [_words(900, 80) + f" own{n} " + _words(2000 + 40 * n, 40) for n in range(12)])


@pytest.mark.parametrize("counters", [2, 1024])
def test_exact_copies(spark, counters):
    texts = [text or "" for text in TEXTS]
    last = {text: n for n, text in enumerate(texts)}
    sizes = Counter(texts)
    want = {(n, last[t], sizes[t], last[t] == n, hashlib.sha256(t.encode()).hexdigest()) for n, t in enumerate(texts)}
    assert {tuple(r) for r in exact_copies(_docs(spark, TEXTS), counters=counters).collect()} == want
    left = drop_exact_copies(_docs(spark, TEXTS), counters=counters)
    assert left.columns == ["doc_id", "text", "digest", "id", "copies"]
    assert sorted(r.doc_id for r in left.collect()) == sorted(last.values())


def test_repeated_rows_leave_one(spark):
    docs = _docs(spark, ["a", "b"])
    assert drop_exact_copies(docs.unionByName(docs)).count() == 2


def _groups(texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[n:n + width]) for n in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {(n, len(sets[n]), group[n], group[n] == n) for n in range(len(texts))}


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicate_groups(spark, width, percent):
    found = near_duplicate_groups(_docs(spark, TEXTS), shingle_words=width, similarity=percent / 100)
    assert {tuple(r) for r in found.collect()} == _groups(TEXTS, width, percent)


def test_pages_that_share_a_template(spark, monkeypatch):
    """Some pages are similar, most only share 40 to 90 of their 100 words; larger postings than a block are posted again."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 8)
    pages = [f"{_words(0, 40 + n % 51)} {_words(1000 + 100 * (n // 3 if n % 7 < 2 else n), 60 - n % 51)}" for n in range(150)]
    pages += [page.replace("w7 ", "other ") for page in pages[::5]] + ["", _words(0, 90)]
    found = near_duplicate_groups(_docs(spark, pages))
    want = _groups(pages, 5, 80)
    assert {tuple(r) for r in found.collect()} == want and 10 < sum(kept for *_, kept in want) < 170


def test_texts_that_share_an_id_are_dropped_one_by_one(spark):
    rows = [(1, _words(0, 60)), (5, _words(0, 60)), (5, _words(700, 60)), (None, _words(0, 60))]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert left.columns == ["doc_id", "text"] and {tuple(r) for r in left.collect()} == {rows[0], rows[2], rows[3]}


def test_postings_of_repeated_rows_are_all_compared(spark):
    ids = [1, 2, 3, 4, 5, 6]
    postings = spark.createDataFrame([((n - 1) // 3, 0, n, 58) for n in ids * 2], "slot int, value long, id long, n_shingles long")
    texts = spark.createDataFrame([(n, _words(1000 * ((n - 1) // 3) + n, 60).encode()) for n in ids], "id long, text binary")
    alone = spark.createDataFrame([], "id long, component long")
    links = connected_components(_block_links(postings, alone, texts, 3, Fraction("0.85")), "a", "b")
    assert {tuple(r) for r in links.collect()} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_copies(empty).count() == near_duplicate_groups(empty).count() == 0
    assert drop_near_duplicates(empty).columns == empty.columns


def test_matches_asked_for():
    assert least_matches(10, 1.0) == 10
    assert 1 <= least_matches(48, 0.8) < least_matches(48, 0.9) < 48

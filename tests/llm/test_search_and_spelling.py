"""Ranked search and spelling variants against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from tallyspark.llm import lexical_search
from tallyspark.llm.lexical_search import BallTree, ranked_search
from tallyspark.llm.spelling import spelling_variants, word_counts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _ranked(docs, items, k=10):
    counts = {n: Counter(TERM.findall(_lower(text))) for n, text in docs}
    counts = {n: c for n, c in counts.items() if c}
    total, words = len(counts), sum(c.total() for c in counts.values())
    df = Counter(term for c in counts.values() for term in c)
    rows = set()
    for item, text in set(items):
        scored = []
        for n, c in counts.items():
            m = 10 + (90 * c.total() * total) // words
            score = sum(floor(1000 * log((2 * total + 2) / (2 * df[term] + 1))) * ((10**9 * c[term]) // (1000 * c[term] + 8 * m))
                        for term in set(TERM.findall(_lower(text))) if c[term])
            if score > 0:
                scored.append((-score, n))
        rows |= {(item, rank, n, -score) for rank, (score, n) in enumerate(sorted(scored)[:k], 1)}
    return rows


@pytest.mark.parametrize("leaf", [2, 64])
def test_ranked_search(spark, leaf, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    draw = random.Random(2)
    vocabulary = [f"{a}{b}" for a in ["Re", "do", "ñí", "x1", "日"] for b in ["ta", "Mo", "é", "9", "lu", "k"]]
    docs = [(n, " ".join(draw.choices(vocabulary, range(30, 0, -1), k=draw.randint(1, 60)))) for n in range(300)]
    docs += [(300 + n, docs[7][1]) for n in range(20)] + [(400, None), (401, ""), (402, "!?"), (403, "re-ta " * 20_000)]
    items = [(n, " ".join(draw.choices(vocabulary, k=9))) for n in range(12)] + [(50, None), (51, "absent"), (52, "RETA"), (52, "RETA")]
    found = ranked_search(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS score"),
                          spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(_ranked(docs, items))


def test_bounds_hold_and_exclude():
    draw = np.random.default_rng(3)
    values = (draw.random((500, 90)) < 0.1) * draw.integers(1, 10**6, (500, 90)).astype(np.float32)
    weights = ((draw.random((20, 90)) < 0.1) * draw.integers(1, 17_000, (20, 90))).astype(np.float32)
    tree = BallTree(values)
    bounds, scores = tree.bounds(weights), weights.astype(np.int64) @ values.T.astype(np.int64)
    for node, rows in enumerate(tree.rows):
        assert (bounds[:, node] >= scores[:, rows].max(axis=1)).all()
    assert sorted(np.concatenate([rows for rows, inner in zip(tree.rows, tree.children) if not inner])) == list(range(500))


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search(docs.limit(0), items).count() == ranked_search(docs, items.limit(0)).count() == 0


def _apart(one, other):
    """Whether exactly one letter is added, missing or changed."""
    if abs(len(one) - len(other)) > 1 or one == other:
        return False
    same = next((n for n, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))
    return one[same + (len(one) >= len(other)):] == other[same + (len(other) >= len(one)):]


def test_spelling_variants(spark):
    draw = random.Random(4)
    words = ["garden", "gardens", "garde", "warden", "wardens", "garñen", "étoile", "Étoile", "etoile", "aaaaaa", "aaaaaaa", "aaaaab"]
    words += ["".join(draw.choices("abcé", k=draw.randint(5, 8))) for _ in range(150)]
    times = {word: draw.choice([1, 4, 5, 6, 25, 30, 125, 700]) for word in words}
    texts = [" ".join([word] * n) for word, n in times.items()] + [None, "", "12 日本GARDEN日-Garden_", "garden" * 10_000]
    docs = spark.createDataFrame([(text, "w", 1) for text in texts], "text string, word string, n int")
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", _lower(text)))
    assert dict(map(tuple, word_counts(docs).collect())) == counts

    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: sorted((-counts[other], other) for other in counts if _apart(word, other)) for word in counts}
    form = {word: found[0][1] if found and -found[0][0] >= 5 * counts[word] else None for word, found in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    want = {(word, form[word], root(word), counts[word], len(near[word]), counts.get(form[word])) for word in counts}
    assert {tuple(r) for r in spelling_variants(docs).collect()} == want
    assert any(form[word] and root(word) != form[word] for word in counts)
    assert spelling_variants(docs.limit(0)).count() == 0

"""Toxicity from subword embeddings averaged into a linear softmax.

A text is the average over its words of the vectors of their character
n-grams, and a linear softmax turns that average into two class scores.  The
vectors and the softmax are trained together.  A misspelt or inflected word
that training never met still shares n-grams with its relatives.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, filterfalse
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.samples import held_out, training_counts
from tallyspark.llm.words import WordMemo, slices

LENGTHS = (3, 4, 5)
NGRAMS = 4096
DIMENSIONS = 8
STEPS = 150
PER_WORDS = 100


def ngrams(word: str) -> list[str]:
    """Character n-grams of a word between its boundary marks."""
    marked = f"<{word}>"
    return [marked[at:at + n] for n in LENGTHS for at in range(len(marked) - n + 1)]


def words_of(text: str) -> list[str]:
    """Lower-cased words of a text."""
    return text.lower().split()


class ToxicityModel:
    """Weight of each n-gram in the difference of the two class scores, and the bias."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def train(cls, rows: list[tuple[str | dict[str, int], int]], toxic_share: float) -> ToxicityModel:
        """Fit to (text or its word counts, 0 or 1) rows; ``toxic_share`` is the share among all labelled rows.

        The n-grams are those whose document counts differ most between the
        classes.  Classes weigh alike in training, and the bias is then moved
        to the true share.
        """
        texts = [(text, int(label)) for text, label in rows if text]
        labels = np.array([label for _, label in texts], np.int64)
        sizes = np.bincount(labels, minlength=2)
        if sizes.min() == 0:
            share = min(max(toxic_share, 1e-3), 1 - 1e-3)
            return cls({}, float(np.log(share / (1 - share))))
        # Words and n-grams are numbered, so that a sample of many rare words stays small.
        numbers: dict[str, int] = {}
        words, grams = {}, []
        counted = []
        for text, _ in texts:
            times = Counter(words_of(text)) if isinstance(text, str) else text
            for word in filterfalse(words.__contains__, times):
                words[word] = len(grams)
                grams.append(np.array([numbers.setdefault(g, len(numbers)) for g in ngrams(word)], np.int32))
            counted.append((np.array([words[word] for word in times], np.int32),
                            np.array(list(times.values()), np.float32)))
        seen = np.zeros((2, len(numbers)), np.int64)
        for (held, _), label in zip(counted, labels):
            if len(held):
                seen[label, np.unique(np.concatenate([grams[word] for word in held]))] += 1
        clean, toxic = (seen + 0.5) / (sizes[:, None] + 1)
        worth = np.abs(toxic - clean) * np.abs(np.log(toxic / clean))
        frequent = seen.max(axis=0) > 3
        chosen = sorted((-worth[at], g) for g, at in numbers.items() if frequent[at])[:NGRAMS]
        column = np.full(len(numbers), -1)
        column[[numbers[g] for _, g in chosen]] = np.arange(len(chosen))
        places = [at[at >= 0] for at in (column[held] for held in grams)]
        bags = np.zeros((len(counted), len(chosen)), np.float32)
        for bag, (held, times) in zip(bags, counted):
            if len(held):
                found = [places[word] for word in held]
                shares = np.repeat(times * (PER_WORDS / times.sum()), [len(at) for at in found])
                bag[:] = np.bincount(np.concatenate(found), shares, len(chosen))
        difference, bias = _fit(bags, labels, len(labels) / (2 * sizes[labels]))
        prior = np.log(max(toxic_share, 1e-3) / max(1 - toxic_share, 1e-3))
        return cls({g: float(weight) for (_, g), weight in zip(chosen, difference)}, float(bias + prior))

    def word_weights(self, words: list[str]) -> list[float]:
        get = self.weights.get
        return [PER_WORDS * sum([get(g, 0.0) for g in ngrams(word)]) for word in words]

    def scores(self, texts: list[str | None], memo: WordMemo) -> list[float]:
        """Probability that each whole text is toxic; a text without words has that of the bias."""
        split = [words_of(text or "") for text in texts]
        known = memo.load(chain.from_iterable(split))
        sums = [self.bias + sum(map(known.__getitem__, words)) / max(1, len(words)) for words in split]
        return [1 / (1 + exp(-min(max(value, -30.0), 30.0))) for value in sums]


def _fit(bags: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Train vectors and softmax together (Adam, whole sample a step); their product per n-gram.

    ``bags`` is scaled in place.
    """
    draw = np.random.default_rng(7)
    spread = 1 / np.sqrt(1 + np.einsum("ij,ij->j", bags, bags) / len(bags))
    bags *= spread
    values = [draw.normal(0, 0.1, (bags.shape[1], DIMENSIONS)).astype(np.float32),
              draw.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    target = np.eye(2, dtype=np.float32)[labels]
    for step in range(1, STEPS + 1):
        vectors, layer, bias = values
        hidden = bags @ vectors
        logits = hidden @ layer + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = ((chance - target) * weights[:, None] / len(labels)).astype(np.float32)
        slopes = [bags.T @ (error @ layer.T) + 1e-5 * vectors, hidden.T @ error + 1e-5 * layer, error.sum(axis=0)]
        for value, slope, (first, second) in zip(values, slopes, moments):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            value -= 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    vectors, layer, bias = values
    return (vectors @ (layer[:, 1] - layer[:, 0])) * spread, float(bias[1] - bias[0])


def train_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", rows_per_class: int = 2_000, max_bytes: int = 16_000_000) -> ToxicityModel:
    """Model of the labelled documents that are not held out, on a bounded sample of them.

    The sample holds up to ``rows_per_class`` whole documents of each class and
    about ``max_bytes`` of text in all.  Labels other than 0 and 1 are passed
    over, and without documents of both classes every score is the toxic share.
    """
    rows = training_counts(docs, labels, label_col, [0, 1], id_col, text_col, rows_per_class, max_bytes, words_of)
    share = labels.where(~held_out(id_col) & F.col(label_col).isin(0, 1)).agg(F.avg(label_col)).first()[0]
    return ToxicityModel.train(rows, share or 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1) of every row's whole text.

    Null and empty texts get the score of a text without evidence, repeated
    rows are scored each, and an empty table gives an empty result.
    """
    schema = T.StructType([docs.schema[id_col], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo(model.word_weights)
        for part in (part for batch in batches for part in slices(batch, "_text")):
            scores = model.scores(part.column("_text").to_pylist(), memo)
            yield pa.RecordBatch.from_arrays([part.column(id_col), pa.array(scores, pa.float64())], schema.names)

    return docs.select(id_col, F.col(text_col).alias("_text")).mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, all columns as they are.

    Null and empty texts have the score of a text without evidence, repeated rows
    stay or go together, and an empty table gives an empty result.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = WordMemo(model.word_weights)
        for texts in batches:
            parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
            yield pa.array([one for part in parts for one in model.scores(part.column("text").to_pylist(), memo)],
                           pa.float64())

    return docs.where(score(F.col(text_col)) < threshold)

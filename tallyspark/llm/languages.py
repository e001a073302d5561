"""Language of a text, word by word, with character n-grams for unseen words.

A known word scores by its log frequency in each language.  An unseen word
backs off to its longest character n-grams that training has met, and from
there to shorter ones.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.samples import held_out, training_counts
from tallyspark.llm.words import WordMemo, slices

WORDS = re.compile(r"[^\W\d_]+")
LONGEST = 4
UNKNOWN = "und"


def words_of(text: str) -> list[str]:
    """Lower-cased words of a text, each with a letter: signs such as ² and ½ alone are none."""
    return [word for word in WORDS.findall(text.lower()) if word.isalpha() or any(map(str.isalpha, word))]


class LanguageModel:
    """Log frequencies per language of words and of n-grams by length, longest first."""

    def __init__(self, languages: list[str], words: dict[str, tuple], grams: list[dict[str, tuple]]):
        self.languages, self.words, self.grams = languages, words, grams

    @classmethod
    def train(cls, rows: list[tuple[str | dict[str, int], str]], languages: list[str],
              max_entries: int = 20_000) -> LanguageModel:
        """Fit to (text or its word counts, language) rows, keeping the commonest ``max_entries`` of each table."""
        texts = {one: Counter() for one in languages}
        for text, language in rows:
            texts[language].update(text if isinstance(text, dict) else words_of(text or ""))

        def table(counts: list[Counter], least: int) -> dict[str, tuple]:
            total = Counter()
            for one in counts:
                total.update(one)
            kept = [entry for entry, seen in total.most_common(max_entries) if seen >= least]
            sizes = np.array([one.total() + len(kept) + 1 for one in counts], float)
            return {entry: tuple(np.log((np.array([one[entry] for one in counts]) + 0.5) / sizes).tolist())
                    for entry in kept}

        grams = []
        for length in range(LONGEST, 0, -1):
            counts = []
            for one in languages:
                counts.append(Counter())
                for word, times in texts[one].items():
                    marked = f"<{word}>"
                    for at in range(len(marked) - length + 1):
                        counts[-1][marked[at:at + length]] += times
            grams.append(table(counts, 1))
        return cls(languages, table(list(texts.values()), 2), grams)

    def word_scores(self, words: list[str]) -> Iterator[bytes]:
        """Per word its score in each language relative to their mean, as float32 bytes."""
        nothing = (0.0,) * len(self.languages)
        for word in words:
            found = self.words.get(word)
            if found is None:
                marked = f"<{word}>"
                for length, table in zip(range(LONGEST, 0, -1), self.grams):
                    hits = [table[g] for at in range(len(marked) - length + 1) if (g := marked[at:at + length]) in table]
                    if hits:
                        found = [total / len(hits) for total in map(sum, zip(*hits))]
                        break
            scores = found or nothing
            mean = sum(scores) / max(1, len(scores))
            yield array("f", [score - mean for score in scores]).tobytes()

    def predict(self, texts: list[str | None], memo: WordMemo) -> list[tuple[str, float]]:
        """Language and its probability for each whole text; ``und`` and 0 without a letter."""
        split = [words_of(text or "") for text in texts]
        known = memo.load(chain.from_iterable(split))
        found = []
        for words in split:
            if not words or not self.languages:
                found.append((UNKNOWN, 0.0))
                continue
            scores = np.frombuffer(b"".join(map(known.__getitem__, words)), np.float32)
            total = scores.reshape(len(words), -1).sum(axis=0, dtype=np.float64)
            best = int(total.argmax())
            found.append((self.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())))
        return found


def train_languages(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                    rows_per_class: int = 1_000, max_bytes: int = 32_000_000, max_languages: int = 200) -> LanguageModel:
    """Model of the documents with a language that are not held out, on a bounded sample of each.

    The sample holds up to ``rows_per_class`` whole documents of each of the
    ``max_languages`` commonest languages, and about ``max_bytes`` of text in all.
    """
    known = docs.where(F.col(lang_col).isNotNull() & ~held_out(id_col)).groupBy(lang_col).count()
    languages = sorted(row[0] for row in known.orderBy(F.desc("count"), lang_col).limit(max_languages).collect())
    rows = training_counts(docs, docs, lang_col, languages, id_col, text_col, rows_per_class, max_bytes, words_of)
    return LanguageModel.train(rows, languages)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``lang_pred`` and ``score`` (0 to 1) of every row's whole text.

    Null texts and texts without a letter are ``und`` with score 0, repeated
    rows are predicted each, and an empty table gives an empty result.
    """
    schema = T.StructType([docs.schema[id_col], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo(model.word_scores)
        for part in (part for batch in batches for part in slices(batch, "_text")):
            found = model.predict(part.column("_text").to_pylist(), memo)
            yield pa.RecordBatch.from_arrays(
                [part.column(id_col), pa.array([one for one, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], schema.names)

    return docs.select(id_col, F.col(text_col).alias("_text")).mapInArrow(predict, schema)

"""Licence notices and identifier tags in texts.

An Aho-Corasick automaton finds notice phrases as runs of whole words, and the
tag ``SPDX-License-Identifier``.  The expression after a tag is evaluated with
a shunting-yard parser: of alternatives the least obligation counts, of
licences that hold together the greatest, and an exception softens one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Notice phrases and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices, which are labelled but not counted among the places of the phrases above.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: How much a licence asks of those who pass the text on, from 0 to 1.
OBLIGATIONS = {"public-domain": 0.1, "mit": 0.3, "bsd": 0.3, "apache": 0.4, "cc-by": 0.4, "mpl": 0.6, "lgpl": 0.7,
               "gpl": 0.9, "all-rights-reserved": 1.0}
#: Beginnings of licence identifiers and their labels.
IDENTIFIERS = {"apache": "apache", "mit": "mit", "gpl": "gpl", "agpl": "gpl", "lgpl": "lgpl", "cc-by": "cc-by",
               "cc0": "public-domain", "unlicense": "public-domain", "bsd": "bsd", "mpl": "mpl"}
OTHER = 0.8
STRENGTH = {"or": 1, "and": 2, "with": 3}

#: Bytes of words: digits, letters and all that is not ASCII; the rest separates them.
_LETTERS = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
                 for b in range(256))
_EXPRESSION = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TERMS = re.compile(r"\(|\)|[A-Za-z0-9.+-]+")


def evaluate(expression: str) -> tuple[float, set[str]] | None:
    """Obligation and labels of a licence expression; None where it is not well formed."""
    values: list[tuple[float, set[str]]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, (right, more), (left, labels) = waiting.pop(), values.pop(), values.pop()
        values.append((min(left, right) if operator == "or" else max(left, right) if operator == "and"
                       else left * 2 / 3, labels | more))

    operand_due = True
    for term in _TERMS.findall(expression):
        word = term.lower()
        if operand_due == (word in STRENGTH or word == ")"):
            break
        if word == "(":
            waiting.append(word)
        elif word == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                break
            waiting.pop()
        elif word in STRENGTH:
            while waiting and STRENGTH.get(waiting[-1], 0) >= STRENGTH[word]:
                apply()
            waiting.append(word)
            operand_due = True
        else:
            name = next((label for start, label in IDENTIFIERS.items() if word.startswith(start)), None)
            exception = bool(waiting) and waiting[-1] == "with"
            values.append((0.0, set()) if exception else (OBLIGATIONS.get(name, OTHER), {name} if name else set()))
            operand_due = False
    if operand_due or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (PHRASES | NOTICES | {TAG: ""}).items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan(text: bytes | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, places of phrases, first and last of their starts, labels of phrases, all labels, obligation."""
    words = (text or b"").translate(_LETTERS).split()
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    places, base, labels, score = [], set(), set(), 0.0
    tagged, before, counted = False, 0, 0  # words that start before place ``counted`` of the line
    for end, (phrase, label) in _automaton().iter(line):
        if phrase == TAG:
            tagged = True
            continue
        if phrase in PHRASES:
            before, counted = before + line.count(" ", counted, end), end
            places.append(before - phrase.count(" ") - 1)
            base.add(label)
        labels.add(label)
        score = max(score, OBLIGATIONS[label])
    if tagged:
        for tag in _EXPRESSION.finditer(text):
            if held := evaluate(tag[1].decode("utf-8", "replace")):
                score = max(score, held[0])
                labels |= held[1]
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every row's whole text.

    Returns the id, ``n_words``, ``n_base`` (places of the notice phrases),
    ``first_word`` and ``last_word`` (least and greatest start, null without
    one), ``base_labels``, ``labels`` (also from other notices and tags) and
    ``score`` (greatest obligation, 0 without a notice).  A null text counts as
    empty, repeated rows are scanned each, and a tag whose expression is not
    well formed adds nothing.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [T.LongType()] * 4 + [T.StringType()] * 2 + [T.DoubleType()]
    schema = T.StructType([docs.schema[id_col], *map(T.StructField, names, kinds)])
    arrow = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = zip(*(scan(text.as_py()) for text in batch.column("_text")))
                yield pa.RecordBatch.from_arrays([batch.column(id_col), *map(pa.array, columns, arrow)], schema.names)

    return docs.select(id_col, F.col(text_col).cast("binary").alias("_text")).mapInArrow(scanned, schema)

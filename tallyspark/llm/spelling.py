"""Spelling variants: words one letter apart, and the form that each stands for.

A changed letter alters the multiset of a word's letters in two places at most,
an added or missing one in one place.  The multisets are binary vectors with a
place for each (letter, copy), and the places are dealt into parts.  Words that
differ in at most ``k`` places agree in all parts but ``k``, so each word gets a
signature for every choice of parts that may be left out, and only words that
share one are compared.  A signature also names the length and one half of the
word, since a single change leaves the other half as it is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from math import ceil, log, log2

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.tables import stored
from tallyspark.llm.words import slices

#: Latin-1 with A-Z in lower case; a space for all that is neither a-z nor from À to ÿ.
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20 for b in range(256))
DISTINCT_WORDS = 300_000
#: Parts of the letter places: for a changed letter (two are left out) and for an added one (one is left out).
CHANGED, ADDED = 4, 2


def word_counts(docs: DataFrame, least_letters: int = 1, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` (occurrences) of all runs of A-Z, a-z and À-ÿ in whole texts.

    Only A-Z are lower-cased.  Null texts have no words.
    """
    schema = "word string, n long"

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([word.decode("latin-1") for word in counts], pa.string()),
                                           pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in (part for batch in batches for part in slices(batch, "_text")):
            # Characters beyond Latin-1 become question marks, which end a word as they would themselves.
            line = "\n".join(text for text in part.column("_text").to_pylist() if text)
            words = line.encode("latin-1", "replace").translate(_LETTERS).split()
            counts.update(word for word in words if len(word) >= least_letters)
            if len(counts) > DISTINCT_WORDS:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    found = docs.select(F.col(text_col).alias("_text")).mapInArrow(count, schema)
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str) -> Iterator[tuple[int, bool, bool]]:
    """(signature, may be the shorter word, may be the longer word) of a word.

    Words of one length carry both marks.
    """
    copies: Counter = Counter()
    places = []
    for letter in sorted(word):
        copies[letter] += 1
        places.append((ord(letter) + 7 * copies[letter], letter))
    for parts, left_out, lengths in ((CHANGED, 2, [(len(word), True, True)]),
                                     (ADDED, 1, [(len(word), True, False), (len(word) - 1, False, True)])):
        held = [""] * parts
        for place, letter in places:
            held[place % parts] += letter
        for kept in combinations(range(parts), parts - left_out):
            letters = "|".join([held[part] for part in kept])
            for length, shorter, longer in lengths:
                head = length // 2
                for half in (f"<{word[:head]}", f">{word[len(word) - length + head:]}"):
                    key = f"{left_out} {length} {kept} {letters} {half}"
                    yield xxhash.xxh3_64_intdigest(key) - 2**63, shorter, longer


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``, ``near_n``) of words one added, missing or changed letter apart, both ways round.

    ``words`` has one row for each ``word`` with its count ``n``.
    """
    schema = "signature long, shorter boolean, longer boolean, word string, n long"

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, 2_000) for batch in batches for at in range(0, batch.num_rows, 2_000)):
            found = [(at, *one) for at, word in enumerate(batch.column(0).to_pylist()) for one in signatures(word)]
            if found:
                places, keys, shorter, longer = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(shorter), pa.array(longer),
                     *(batch.column(column).take(pa.array(places)) for column in (0, 1))],
                    ["signature", "shorter", "longer", "word", "n"])

    marked = stored(words.select("word", "n").mapInArrow(signed, schema), "spelling")
    one = marked.where("shorter").select("signature", "word", "n")
    other = marked.where("longer").select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    sizes = F.char_length("near") - F.char_length("word")
    pairs = (one.join(other, "signature")
             .where(((sizes == 1) | ((sizes == 0) & (F.col("word") < F.col("near"))))
                    & (F.levenshtein("word", "near", 1) == 1))
             .select("word", "n", "near", "near_n").distinct())
    ends = F.array(F.struct("word", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ends))


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5,
                      text_col: str = "text") -> DataFrame:
    """Every word of the texts with its near words and the commoner form it stands for.

    Words are those of ``word_counts`` with ``least_letters`` letters and
    ``least_count`` occurrences at least.  A word's ``form`` is its near word
    with the most occurrences (the first in code-point order among equals), if
    these are ``ratio`` times its own at least, and ``root`` is where following
    the forms ends.  Returns ``word``, ``form``, ``root``, ``n``, ``n_near``
    and ``form_n``.  Null and empty texts have no words, repeated rows count
    each, and a table without such words gives an empty result.
    """
    words = stored(word_counts(docs, least_letters, text_col).where(F.col("n") >= least_count), "spelling")
    best = (near_words(words).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    chosen = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best.near"))
    known = stored(words.join(best, "word", "left")
                   .select("word", chosen.alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(chosen.isNotNull(), -F.col("best.less")).alias("form_n")), "spelling")
    # Counts grow by the ratio with each step, which bounds the chain, and every round doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or 1
    steps = max(1.0, log(most / least_count, ratio)) if ratio > 1 and most > least_count else 1.0
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps)) + 1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                       "spelling")
    return (known.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

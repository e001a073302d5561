"""Exact ranked search for passages, with ball trees over sparse term vectors.

A document's vector holds a whole number for each term, and its score for a
passage is the inner product with the weights of the passage's terms.  Only
terms that some passage holds can add to a score, so vectors are cut down to
these.  Every chunk of documents is a ball tree: a node has a centre, and for
each block of terms the greatest distance of its documents from that centre.
By Cauchy and Schwarz

    score <= passage . centre + sum over blocks |passage in block| * radius in block

which is rounded up.  A passage visits the nodes with the highest bounds first,
scores documents at the leaves in whole numbers, and ends where a bound falls
below its k-th score.  Terms are numbered by the passage that brings them, so a
passage's own terms share a block, and documents without them have no radius there.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.tables import stored
from tallyspark.llm.words import slices

PASSAGES = 1_024
LEAF = 64
CELLS = 12_000_000
BLOCK_TERMS = 32
#: Bounds are computed in single precision; every summand is positive, so this share covers its rounding.
ROUNDING = 1.001

#: Bytes of terms: digits, letters (A-Z in lower case) and all that is not ASCII; the rest separates them.
_TERMS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
               for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(_TERMS).split()


def _term_table(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with terms its id, length, and the number and count of each term in ``numbers``."""
    schema = T.StructType([docs.schema["id"], T.StructField("length", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("counts", T.ArrayType(T.LongType()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            lengths, held, counts = [], [], []
            for text in part.column("text").to_pylist():
                found = terms(text)
                known = Counter(filter(numbers.__contains__, found))
                lengths.append(len(found))
                held.append([numbers[term] for term in known])
                counts.append(list(known.values()))
            table = pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], schema.names)
            yield table.filter(pa.array([length > 0 for length in lengths], pa.bool_()))

    return docs.mapInArrow(count, schema)


class BallTree:
    """Nested balls over the rows of a matrix of term values, and their bounds for weighted passages."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.starts = np.arange(0, values.shape[1], BLOCK_TERMS)
        self.rows, self.children, centres, radii = [np.arange(len(values))], [None], [], []
        at = 0
        while at < len(self.rows):
            rows = self.rows[at]
            part = values[rows]
            centre = part.mean(axis=0)
            apart = part - centre
            apart *= apart
            blocks = np.add.reduceat(apart, self.starts, axis=1)
            centres.append(centre)
            radii.append(np.sqrt(blocks.max(axis=0)))
            if len(rows) > LEAF:
                near = self._halves(part, blocks.sum(axis=1))
                self.children[at] = (len(self.rows), len(self.rows) + 1)
                self.rows += [rows[near], rows[~near]]
                self.children += [None, None]
            at += 1
        self.centres, self.radii = np.array(centres), np.array(radii)

    @staticmethod
    def _halves(part: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Which half of the rows lies nearer to the outermost row than to the row furthest from that."""
        squares = np.einsum("ij,ij->i", part, part)
        one = part[distances.argmax()]
        other = part[(squares - 2 * (part @ one)).argmax()]
        near = np.zeros(len(part), bool)
        near[np.argsort(part @ (other - one), kind="stable")[:len(part) // 2]] = True
        return near

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """Upper bound of every node's scores for every row of ``weights``."""
        norms = np.sqrt(np.add.reduceat(weights * weights, self.starts, axis=1))
        return (weights @ self.centres.T + norms @ self.radii.T) * ROUNDING


class Passages:
    """Weighted passages that collect their k best documents."""

    def __init__(self, held: list[np.ndarray], weights: np.ndarray, k: int):
        self.held, self.weights, self.k = held, weights, k
        self.matrix = np.zeros((len(held), len(weights)), np.float32)
        for row, numbers in zip(self.matrix, held):
            row[numbers] = weights[numbers]
        self.best: list[list[tuple[int, int]]] = [[] for _ in held]  # (-score, id)

    def search(self, tree: BallTree, ids: np.ndarray) -> None:
        """Take in the documents of a tree whose scores are above 0."""
        bounds = tree.bounds(self.matrix)
        for at, (held, best) in enumerate(zip(self.held, self.best)):
            weights = self.weights[held]
            agenda = [(-float(bounds[at, 0]), 0)]
            while agenda:
                bound, node = heapq.heappop(agenda)
                least = -best[-1][0] if len(best) == self.k else 1
                if -bound < least:
                    break
                if tree.children[node]:
                    for child in tree.children[node]:
                        heapq.heappush(agenda, (-float(bounds[at, child]), child))
                    continue
                rows = tree.rows[node]
                scores = tree.values[np.ix_(rows, held)].astype(np.int64) @ weights
                reached = scores >= least
                if reached.any():
                    best += zip((-scores[reached]).tolist(), ids[rows[reached]].tolist())
                    best.sort()
                    del best[self.k:]


def _search_block(docs: DataFrame, passages: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """``passage``, ``id`` and ``score`` of the k best documents of each passage in every task."""
    numbers: dict[bytes, int] = {}
    held = [np.array(sorted({numbers.setdefault(term, len(numbers)) for term in found}), np.int64) for _, found in passages]
    index = stored(_term_table(docs, numbers), "lexical-search")
    total, words = index.agg(F.count(F.lit(1)), F.sum("length")).first()
    holding = np.zeros(len(numbers), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row[0]] = row[1]
    weights = np.array([int(1000 * log((2 * total + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    places = [place for place, _ in passages]
    chunk = max(LEAF, CELLS // max(1, len(numbers)))
    schema = "passage long, id long, score long"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking = Passages(held, weights, k)
        for batch in (batch.slice(at, chunk) for batch in batches for at in range(0, batch.num_rows, chunk)):
            length = batch.column("length").to_numpy()
            of = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
            counts = batch.column("counts").flatten().to_numpy()
            usual = 10 + 90 * length * total // words
            values = np.zeros((batch.num_rows, len(weights)), np.float32)  # whole numbers up to a million fit
            values[of, batch.column("terms").flatten().to_numpy()] = 10**9 * counts // (1000 * counts + 8 * usual[of])
            asking.search(BallTree(values), batch.column("id").to_numpy())
        found = [(place, id_, -score) for place, best in zip(places, asking.best) for score, id_ in best]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)] if found
                                         else [pa.array([], pa.int64())] * 3, ["passage", "id", "score"])

    return index.mapInArrow(search, schema)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The k documents of highest score for each item, ranked from 1; equal scores by ascending id.

    With N documents that have terms, L terms in all of them and n in one, a
    term that df documents hold weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``
    and counts ``10^9 tf div (1000 tf + 8 m)`` where it occurs tf times and
    ``m = 10 + 90 n N div L``.  Returns the item's id, ``rank``, the document's
    id and ``score``; scores of 0 are left out.

    Null and empty texts match nothing, and neither do documents without an id.
    Repeated item rows are one item, and repeated documents are ranked each.
    An empty table gives an empty result.  Items are read in blocks of 1,024,
    each a pass over the documents, so that a block's terms fit in every task.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    wanted = stored(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
                    .withColumn("passage", F.monotonically_increasing_id()), "lexical-search")
    spark = docs.sparkSession
    found = spark.createDataFrame([], "passage long, id long, score long")
    block: list[tuple[int, list[bytes]]] = []
    for row in wanted.toLocalIterator():
        block.append((row.passage, terms(row.text)))
        if len(block) == PASSAGES:
            found, block = found.unionByName(_search_block(rows, block, k)), []
    if any(held for _, held in block):
        found = found.unionByName(_search_block(rows, block, k))
    order = Window.partitionBy("passage").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(wanted.select("passage", "item"), "passage")
            .select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"))

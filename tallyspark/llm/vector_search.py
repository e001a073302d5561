"""Exact nearest vectors by inner product, pruned block by block.

Candidates lie in blocks by ranges of their ids.  A block's greatest and least
value in each dimension bound the score that any of its vectors can reach for a
query.  Each query visits the blocks in the order of these bounds, scores whole
blocks through their matrix, and ends where a bound falls below its k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.tables import stored

BLOCK = 256
CHUNK = 8_192
QUERIES = 1_024
#: Score of no vector, below all others.
NOTHING = -(2**63 - 1)


def best_in_blocks(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                   k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors for each query, ``NOTHING`` where there are fewer.

    Components are whole numbers, and scores are exact.  ``ids`` ascend; equal
    scores go to the smaller id, and a query never finds its own.
    """
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64  # doubles are faster and exact up to there
    whole_queries, whole_vectors = queries.astype(kind), vectors.astype(kind)
    starts = np.arange(0, len(vectors), BLOCK)
    most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    bounds += 1e-12 * (np.abs(queries) @ np.maximum(np.abs(most), np.abs(least)).T)  # rounding
    order = np.argsort(-bounds, axis=1, kind="stable")
    top = np.full((len(queries), k), NOTHING)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    for step in range(len(starts)):
        turn = order[:, step]
        open_ones = bounds[np.arange(len(queries)), turn] >= top[:, -1]
        if not open_ones.any():
            break
        for block in np.unique(turn[open_ones]):
            asking = np.flatnonzero(open_ones & (turn == block))
            part = slice(starts[block], starts[block] + BLOCK)
            scores = (whole_queries[asking] @ whole_vectors[part].T).astype(np.int64)
            scores[query_ids[asking, None] == ids[None, part]] = NOTHING
            scores = np.hstack([top[asking], scores])
            named = np.hstack([found[asking], np.broadcast_to(ids[part], (len(asking), len(ids[part])))])
            best = np.lexsort((named, -scores), axis=1)[:, :k]
            top[asking] = np.take_along_axis(scores, best, 1)
            found[asking] = np.take_along_axis(named, best, 1)
    return found, top


def nearest_vectors(vectors: DataFrame, queries: F.Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The k rows of highest integer inner product for each row that ``queries`` selects.

    Components count as ``floor(scale * x)``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id.  Rows without
    an id, and vectors that are null or hold null or non-finite components,
    take no part, and vectors meet only those of their own length.  Rows that
    repeat a query's id are one query; other repeated rows are found each.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("length"), whole.alias("vector"),
                    F.coalesce(queries, F.lit(False)).alias("asks")))
    chunks = rows.count() // CHUNK + 1
    rows = stored(rows.repartitionByRange(chunks, "id").withColumn("chunk", F.spark_partition_id()), "vector-search")
    asking = rows.where("asks").dropDuplicates(["id"])
    groups = asking.count() // QUERIES + 1
    held = rows.select("length", "chunk").distinct()
    left = (asking.select("length", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"), "id", "vector")
            .join(held, "length"))
    right = rows.select("length", "chunk", "id", "vector",
                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))
    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                           T.StructField("score", T.LongType())])

    def matrix(table: pa.Table) -> np.ndarray:
        values = table.column("vector").combine_chunks().flatten().to_numpy()
        return values.reshape(table.num_rows, -1)

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        if not asked.num_rows or not given.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, schema.names)
        given = given.sort_by("id")
        query_ids = asked.column("id").to_numpy()
        found, scores = best_in_blocks(matrix(asked), query_ids, matrix(given), given.column("id").to_numpy(), k)
        real = scores > NOTHING
        return pa.table([np.repeat(query_ids, real.sum(axis=1)), found[real], scores[real]],
                        schema.names)

    keys = ["length", "group", "chunk"]
    right = right.toDF(*right.columns)  # own columns, as both sides come from one table
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

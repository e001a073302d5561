"""Exact duplicates, with frequent texts settled before the shuffle.

A Misra-Gries summary of the text digests names every text that could hold
more than a ``2 / counters`` share of the rows.  Those candidates are counted
exactly and their winners, at most ``counters`` rows, are broadcast, so copies
of a frequent text are removed where they are read.  All other digests meet in
an ordinary shuffle, where none of them is large.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored

COUNTERS = 1024


def text_digest(text: str | F.Column) -> F.Column:
    """SHA-256 of the UTF-8 text as 32 bytes; null counts as the empty text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.coalesce(column.cast("string"), F.lit("")), 256))


def frequent(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, with all that occur in over ``2 / counters`` of the rows.

    Each task keeps ``counters`` counts: beyond that, the largest count that
    does not fit is taken from all and those at zero go (Misra and Gries 1982,
    with batches added at once).  A count is too small by at most a
    ``1 / counters`` share of the task's rows, so the sums over tasks keep
    every frequent digest above that share of all rows.
    """
    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column("digest").to_pylist())
            if len(counts) > counters:
                excess = sorted(counts.values(), reverse=True)[counters]
                counts = Counter({k: n - excess for k, n in counts.items() if n > excess})
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
            ["digest", "seen"])

    rows = digests.count()
    return (digests.select("digest").mapInArrow(summary, "digest binary, seen long")
            .groupBy("digest").agg(F.sum("seen").alias("seen"))
            .where((F.col("seen") > 1) & (F.col("seen") * counters >= rows)).select("digest"))


def _winners(digests: DataFrame, counters: int) -> DataFrame:
    """Exact size and largest id of each frequent digest."""
    return stored(digests.join(F.broadcast(frequent(digests, counters)), "digest")
                  .groupBy("digest").agg(F.max("id").alias("winner"), F.count(F.lit(1)).alias("copies")),
                  "exact-dedup")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 counters: int = COUNTERS) -> DataFrame:
    """For every row the row of the same text that stays: the one with the largest id.

    Returns the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (lowercase hex).  Texts are equal when identical; null counts as empty.
    Rows that repeat an id with the same text carry the same decision.  A row
    without an id stays only where no copy has one.  An empty table gives an
    empty result; other columns are not read.
    """
    digests = stored(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")),
                     "exact-dedup")
    winners = _winners(digests, counters)
    same = Window.partitionBy("digest")
    common = digests.join(F.broadcast(winners), "digest")
    others = (digests.join(F.broadcast(winners), "digest", "left_anti")
              .withColumns({"winner": F.max("id").over(same), "copies": F.count(F.lit(1)).over(same)}))
    return common.unionByName(others).select(
        F.col("id").alias(id_col), F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("winner")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      counters: int = COUNTERS) -> DataFrame:
    """One row of ``docs`` for each text: that with the largest id, all columns as they are.

    Of rows that repeat both id and text, one stays.
    """
    digests = stored(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")),
                     "exact-dedup")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_digest(text_col).alias("digest"))
    left = (rows.join(F.broadcast(_winners(digests, counters)), "digest", "left")
            .where(F.col("copies").isNull() | F.col("id").eqNullSafe(F.col("winner"))))
    latest = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())
    return (left.withColumn("place", F.row_number().over(latest)).where("place = 1").select("row.*"))

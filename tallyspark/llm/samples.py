"""Training rows: held-out documents are left out, and the sample is bounded."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from sys import intern

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HELD_OUT = 2


def held_out(id_col: str) -> F.Column:
    """Whether the CRC-32 of the id, written as text, leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def training_counts(docs: DataFrame, labels: DataFrame, label: str, classes: list, id_col: str, text_col: str,
                    rows_per_class: int, max_bytes: int, words: Callable[[str], list[str]]) -> list[tuple[dict, object]]:
    """({word: times}, label) of whole documents of each class, none held out.

    A class gives its first ``rows_per_class`` documents in an order that
    depends on the ids' hashes alone, and fewer if their texts pass its share
    of ``max_bytes`` before; the one that passes it is still taken.  So
    documents of every length take part.  Words are counted on the executors.
    """
    if not classes:
        return []
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    known = (labels.where(~held_out(id_col) & F.col(label).isin(classes))
             .select(F.col(id_col).alias("id"), F.col(label).alias("label")))
    # Of a large class only ids with low hashes can be among the first, so a task gets a few times the rows it keeps.
    low = F.lit(False)
    for one, rows in known.groupBy("label").count().collect():
        share = min(1.0, 4 * rows_per_class / rows)
        low |= (F.col("label") == F.lit(one)) & (F.xxhash64("id") <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63)))
    chosen = known.where(low).withColumn("row", F.row_number().over(order)).where(F.col("row") <= rows_per_class)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sizes = texts.join(F.broadcast(chosen.dropDuplicates(["id"])), "id").select("id", "label", F.octet_length("text").alias("size"))
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1))
    kept = (sizes.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") <= max_bytes // len(classes))
            .select("id", "label").dropDuplicates(["id"]))
    rows = texts.join(F.broadcast(kept), "id").select("label", "text")
    schema = T.StructType([rows.schema["label"], T.StructField("words", T.ArrayType(T.StringType())),
                           T.StructField("times", T.ArrayType(T.IntegerType()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(words(text or "")) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([list(one) for one in counts], pa.list_(pa.string())),
                 pa.array([list(one.values()) for one in counts], pa.list_(pa.int32()))], schema.names)

    found = rows.mapInArrow(count, schema).toArrow()
    # Documents share one copy of each word, which keeps the sample small.
    return [(dict(zip(map(intern, held.as_py()), times.as_py())), one.as_py()) for one, held, times in zip(*found.columns)]

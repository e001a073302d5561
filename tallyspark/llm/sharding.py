"""Shards by jump consistent hashing of a stable key.

The shard follows from the key and the number of shards alone, without a ring
table, and one more shard takes rows only into itself: a ``1 / shards`` share.
The method is that of Lamping and Veach, "A Fast, Minimal Memory, Consistent
Hash Algorithm" (2014).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored

BLOCK_ROWS = 50_000


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard, from 0, of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving, target = moving[target < shards], target[target < shards]
        shard[moving] = target
    return shard.astype(np.int32)


def shard_of(key: F.Column, shards: int) -> F.Column:
    """Shard of a key column; equal keys share one, and so do all null keys."""
    @F.arrow_udf("int")
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_shards(hashes.to_numpy(zero_copy_only=False), shards))

    return jump(F.xxhash64(key.cast("string")))


def numbered_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shards: int = 8) -> DataFrame:
    """Every row with its shard, its place there and its shard if one more were added.

    Returns the id, ``size`` (UTF-8 bytes of the text, none for null, plus 1),
    ``text_crc32`` (unsigned), ``law`` ("key"), ``shard``, ``slot`` (from 0
    without gaps) and ``grown_shard``.  Rows that repeat an id share a shard
    but not a slot.  An empty table gives an empty result; other columns are
    not read.  Places are counted in blocks of about 50,000 rows, whose sizes
    are summed, so that no task numbers a whole shard.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(F.col(id_col), shards).alias("shard"),
        shard_of(F.col(id_col), shards + 1).alias("grown_shard")), "sharding")
    blocks = rows.count() // (shards * BLOCK_ROWS) + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
              .select("shard", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "block").orderBy("id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(within)).join(starts, ["shard", "block"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard"))

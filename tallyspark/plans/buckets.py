"""Claim tables stored in buckets, which a batch replaces one by one.

A claim's bucket is the hash of its id, and the number of buckets follows from
the size of the table when it is first stored.  A batch writes the buckets it
touches under a version of its own and then adds one row to the log, which names
the version and its buckets.  Readers take each bucket from the last version in
the log, so a batch that was stopped anywhere leaves the table as it was and is
simply run again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tallyspark.sources.paths import exists

BUCKET = "claim_bucket"
WRITTEN = "written_as"
BUCKET_ROWS = 50_000
LEAST_BUCKETS, MOST_BUCKETS = 8, 10_000


def buckets_for(rows: int) -> int:
    """Number of buckets for a table of so many rows."""
    return min(MOST_BUCKETS, max(LEAST_BUCKETS, rows // BUCKET_ROWS))


def bucket_of(claim_id: F.Column, buckets: int) -> F.Column:
    """Stable hash bucket of a claim key (NULL keys share one bucket)."""
    return F.pmod(F.xxhash64(claim_id), F.lit(buckets)).cast("int")


def touched_by(batch: DataFrame, buckets: int) -> list[int]:
    """Buckets of a batch's claims, no more than there are buckets."""
    return [row[0] for row in batch.select(bucket_of(F.col("claim_id"), buckets)).distinct().collect()]


def write_bucketed(rows: DataFrame, path: str, buckets: int) -> None:
    """Write rows in one folder for each bucket, replacing what a stopped run may have left there."""
    (rows.withColumn(BUCKET, bucket_of(F.col("claim_id"), buckets)).repartition(F.col(BUCKET))
     .write.mode("overwrite").partitionBy(BUCKET).parquet(path))


def rows_at(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows stored at ``path``; none if nothing was stored there yet."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


class BucketStore:
    """Tables under one folder that share their buckets and their log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        log = rows_at(spark, f"{folder}/log", "version string, seq bigint, buckets int, touched array<int>")
        self.buckets, self.first, self.seq = log.agg(F.max("buckets"), F.min_by("version", "seq"), F.max("seq")).first()
        latest = log.select("version", "seq", F.explode("touched").alias("bucket")).groupBy("bucket").agg(F.max_by("version", "seq"))
        self.latest = dict(map(tuple, latest.collect()))  # a row for each bucket

    def begin(self, base: DataFrame, batch: DataFrame) -> tuple[DataFrame, list[int]]:
        """The buckets that ``batch`` touches, and the rows of ``base`` that they were first stored with.

        The first batch stores ``base`` and touches every bucket.
        """
        self.version = uuid.uuid4().hex
        if self.buckets is None:
            self.buckets, self.first = buckets_for(base.count()), self.version
            touched = list(range(self.buckets))
            return self.write("base", base), touched
        touched = touched_by(batch, self.buckets)
        return self._at("base", base.schema, {self.first: touched}), touched

    def _at(self, name: str, schema: StructType, versions: dict[str, list[int]]) -> DataFrame:
        stored = StructType([*schema, StructField(WRITTEN, StringType()), StructField(BUCKET, IntegerType())])
        wanted = [(F.col(WRITTEN) == version) & F.col(BUCKET).isin(held) for version, held in versions.items()]
        rows = rows_at(self.spark, f"{self.folder}/{name}", stored)
        return rows.where(reduce(F.Column.__or__, wanted, F.lit(False))).select(schema.names)

    def read(self, name: str, schema: StructType, touched: list[int] | None = None) -> DataFrame:
        """Committed rows of a table, of the ``touched`` buckets alone if these are given."""
        versions: dict[str, list[int]] = {}
        for bucket, version in self.latest.items():
            if touched is None or bucket in touched:
                versions.setdefault(version, []).append(bucket)
        return self._at(name, schema, versions)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table's touched buckets under the batch's version and return them."""
        path = f"{self.folder}/{name}/{WRITTEN}={self.version}"
        write_bucketed(rows, path, self.buckets)
        return rows_at(self.spark, path, StructType([*rows.schema, StructField(BUCKET, IntegerType())])).drop(BUCKET)

    def commit(self, touched: list[int]) -> None:
        """Make the written buckets the current ones."""
        self.seq = (self.seq or 0) + 1
        self.latest |= dict.fromkeys(touched, self.version)
        (self.spark.createDataFrame([(self.version, self.seq, self.buckets, touched)],
                                    "version string, seq bigint, buckets int, touched array<int>")
         .coalesce(1).write.mode("append").parquet(f"{self.folder}/log"))

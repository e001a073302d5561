"""Streaming reconciliation, daily receipts and the re-adjudication merge.

All keep their progress and aggregation state in a checkpoint folder and
write through ``foreachBatch``.  Each batch writes only its own partition
(keyed by batch id) with dynamic partition overwrite, and what it writes
is absolute (a claim's current total, a day's current count), so a batch
replayed after a stop rewrites the same rows instead of adding to them.
"""

from __future__ import annotations


import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.reconcile import classify, zero
from tallyspark.plans import versions as vs
from tallyspark.plans.buckets import BucketStore, rows_at, touched_by, write_bucketed
from tallyspark.plans.history import merge_updates
from tallyspark.sources.schemas import CLAIM_COLUMNS, CLAIM_UPDATES, CLAIMS, TOTAL

BATCH = "batch_id"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep aggregation state in RocksDB unless the session chose a provider.

    The state of these jobs is one entry per claim (or per day); RocksDB keeps
    it on local disk with changelog checkpoints instead of in executor heap.
    A query keeps the provider recorded in its checkpoint, so this only
    affects new checkpoints.
    """
    if spark.conf.get(STATE_STORE_KEY, "") == "":
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def reconcile_stream(spark: SparkSession, claims: DataFrame, invoice_stream: DataFrame,
                     out_dir: str, trigger_once: bool = True):
    """Keep per-claim reconciliation current from a stream of invoices.

    Streaming state holds the running total of each claim key; every batch
    emits the touched keys' new totals, which are joined to their claims rows
    (keys matching no claim drop out here), classified and written as that
    batch's versions.  Each batch reads the claims once; adaptive execution
    broadcasts the batch's touched totals when they are small.
    """
    use_rocksdb_state(spark)
    claims = claims.select(*CLAIM_COLUMNS)
    if vs.buckets(spark, out_dir) is None:
        vs.write_base(classify(claims.withColumn("total_transaction_value", zero())), out_dir)
    buckets = vs.buckets(spark, out_dir)
    # Unknown keys are dropped by the per-batch join with the claims, so the
    # stream needs no per-batch scan of the claim keys.
    totals = (invoice_stream.where(F.col("claim_id").isNotNull())
              .groupBy("claim_id")
              .agg(F.coalesce(F.sum("transaction_value"), zero()).cast(TOTAL)
                   .alias("total_transaction_value")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # The touched buckets (at most the bucket count) prune the claims read.
        claim_rows = vs.base_rows(spark, out_dir, touched_by(batch, buckets)).select(*CLAIM_COLUMNS)
        rows = classify(claim_rows.join(batch, on="claim_id", how="inner"))
        vs.write_versions(rows.withColumn(BATCH, F.lit(batch_id)), out_dir, BATCH, batch_id)
        batch.unpersist()

    return _run(totals.writeStream.outputMode("update").foreachBatch(upsert),
                f"{out_dir}/checkpoint", trigger_once)


def _stream_compaction(spark: SparkSession, out_dir: str):
    return (rows_at(spark, f"{out_dir}/compactions", "run string, through bigint")
            .orderBy(F.col("through").desc()).first())


def current_reconciliation(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored reconciliation: the latest compaction plus later batches."""
    comp = _stream_compaction(spark, out_dir)
    if comp is None:
        return vs.current(spark, out_dir, BATCH)
    return vs.current(spark, out_dir, BATCH, base_path=f"{out_dir}/compacted/{comp['run']}",
                      after=comp["through"])


def compact_reconciliation(spark: SparkSession, out_dir: str) -> None:
    """Write the current table as the new starting point (run between stream runs).

    Later reads start from it and only read batches written after it; the
    per-batch claim reads keep using the bucketed original base, whose claim
    columns never change.
    """
    through = rows_at(spark, f"{out_dir}/versions", f"{BATCH} bigint").agg(F.max(BATCH)).first()[0]
    if through is None:
        return
    run = uuid.uuid4().hex
    write_bucketed(current_reconciliation(spark, out_dir), f"{out_dir}/compacted/{run}", vs.buckets(spark, out_dir))
    (spark.createDataFrame([(run, int(through))], "run string, through bigint")
     .write.mode("append").parquet(f"{out_dir}/compactions"))


def daily_receipts_stream(invoice_stream: DataFrame, out_dir: str, trigger_once: bool = True):
    """Count invoices per received day; no row is dropped for arriving late.

    No watermark: the state is one row per day, and every batch rewrites the
    complete day table.
    """
    use_rocksdb_state(invoice_stream.sparkSession)
    daily = (invoice_stream.groupBy(F.window("received_at", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("invoices"),
                  F.coalesce(F.sum("transaction_value"), zero()).cast(TOTAL)
                  .alias("total_value"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "invoices", "total_value"))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/receipts")

    return _run(daily.writeStream.outputMode("complete").foreachBatch(replace),
                f"{out_dir}/checkpoint", trigger_once)


def watermarked_totals_stream(invoice_stream: DataFrame, out_dir: str,
                              lateness: str = "30 days", trigger_once: bool = True):
    """Daily totals by invoice date, each day closed once the watermark passes it.

    The event time is the start of the invoice date.  Once the latest seen
    date minus the lateness allowance passes a day, the day is closed and
    emitted once; rows that arrive for a day closed before the previous
    micro-batch are discarded (Spark judges lateness against the previous
    batch's watermark).
    """
    use_rocksdb_state(invoice_stream.sparkSession)
    events = (invoice_stream.where(F.col("invoice_date").isNotNull())
              .withColumn("event_time", F.to_timestamp("invoice_date"))
              .withWatermark("event_time", lateness))
    daily = (events.groupBy(F.window("event_time", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("invoices"),
                  F.coalesce(F.sum("transaction_value"), zero()).cast(TOTAL)
                  .alias("total_value"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "invoices", "total_value"))

    def append(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH)
         .parquet(f"{out_dir}/closed_days"))

    return _run(daily.writeStream.outputMode("append").foreachBatch(append),
                f"{out_dir}/checkpoint", trigger_once)


def update_merge_stream(spark: SparkSession, claims: DataFrame, update_stream: DataFrame,
                        out_dir: str, trigger_once: bool = True):
    """Merge a stream of claim updates into the stored claims table, in any arrival order.

    Every batch is merged by ``history.merge_updates``, which replaces the
    buckets of the claims it names.  A late, older update cannot override a
    newer one, and a batch that is replayed after a stop changes nothing.
    """
    if BucketStore(spark, out_dir).buckets is None:
        merge_updates(spark, claims, spark.createDataFrame([], CLAIM_UPDATES), out_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_updates(spark, claims, batch, out_dir)

    return _run(update_stream.writeStream.outputMode("append").foreachBatch(merge),
                f"{out_dir}/checkpoint", trigger_once)


def merged_claims(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored claims table with every update merged so far."""
    return BucketStore(spark, out_dir).read("claims", CLAIMS)

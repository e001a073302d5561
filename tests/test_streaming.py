"""Streaming jobs: multi-batch, restarted and out-of-order feeds end where batch jobs do."""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.operators.history import apply_claim_updates
from tallyspark.operators.reconcile import reconcile
from tallyspark.plans import streams
from tallyspark.sources.schemas import CLAIM_UPDATES, INVOICES
from tallyspark.sources.tables import Tables
from tallyspark.streaming import jobs
from tallyspark.streaming.feeds import read_stream
from tests.conftest import data_dir, rows_of_spark


def _split(df, folder, parts, order_col, descending=False):
    """Write ``df`` as ``parts`` files, file k holding one slice of the ordering."""
    order = F.col(order_col).desc() if descending else F.col(order_col)
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order)))
    for k in range(1, parts + 1):
        ranked.where(F.col("_slice") == k).drop("_slice").coalesce(1).write.parquet(
            f"{folder}/part{k:03d}")


def test_streaming_reconciliation_survives_restart(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    feed = str(tmp_path / "feed")
    # Arrival order is by invoice_id, unrelated to dates or claims.
    _split(t.invoices, feed, 6, "invoice_id")
    out = str(tmp_path / "out")
    first = read_stream(spark, f"{feed}/part00[1-3]", INVOICES, max_files_per_trigger=1)
    jobs.reconcile_stream(spark, t.claims, first, out)
    partial = t.invoices.where(F.col("invoice_id") <= F.lit(
        spark.read.parquet(f"{feed}/part003").agg(F.max("invoice_id")).collect()[0][0]))
    assert Counter(rows_of_spark(jobs.current_reconciliation(spark, out))) == Counter(
        rows_of_spark(reconcile(t.claims, partial)))
    jobs.compact_reconciliation(spark, out)
    assert Counter(rows_of_spark(jobs.current_reconciliation(spark, out))) == Counter(
        rows_of_spark(reconcile(t.claims, partial)))
    rest = read_stream(spark, f"{feed}/part00[1-6]", INVOICES, max_files_per_trigger=2)
    jobs.reconcile_stream(spark, t.claims, rest, out)
    assert Counter(rows_of_spark(jobs.current_reconciliation(spark, out))) == Counter(
        rows_of_spark(reconcile(t.claims, t.invoices)))


def test_registered_streaming_reconciliation(spark):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    assert Counter(rows_of_spark(streams.streaming_reconciliation(spark, folder))) == Counter(
        rows_of_spark(reconcile(t.claims, t.invoices)))


def test_daily_receipts(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    feed = str(tmp_path / "feed")
    _split(t.invoices, feed, 4, "received_at", descending=True)
    out = str(tmp_path / "out")
    jobs.daily_receipts_stream(
        read_stream(spark, f"{feed}/part00*", INVOICES, max_files_per_trigger=1), out)
    got = Counter(rows_of_spark(spark.read.parquet(f"{out}/receipts")))
    want = (t.invoices.groupBy(F.date_trunc("day", "received_at").alias("s"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.coalesce(F.sum("transaction_value"), F.lit(0)).cast("decimal(28,2)")
                 .alias("v"))
            .select("s", (F.col("s") + F.expr("INTERVAL 1 DAY")).alias("e"), "n", "v"))
    assert got == Counter(rows_of_spark(want))


def test_update_merge_out_of_order_and_redelivered(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    feed = str(tmp_path / "feed")
    # Newest updates arrive first; the first slice is delivered a second time.
    _split(t.claim_updates, feed, 5, "changed_at", descending=True)
    spark.read.parquet(f"{feed}/part001").write.parquet(f"{feed}/part006")
    out = str(tmp_path / "out")
    jobs.update_merge_stream(
        spark, t.claims,
        read_stream(spark, f"{feed}/part00*", CLAIM_UPDATES, max_files_per_trigger=1), out)
    got = Counter(rows_of_spark(jobs.merged_claims(spark, out)))
    assert got == Counter(rows_of_spark(apply_claim_updates(t.claims, t.claim_updates)))


def test_watermarked_totals_emit_only_closed_days(spark, tmp_path):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    got = rows_of_spark(streams.streaming_watermarked_totals(spark, folder))
    full = {r[0]: r for r in rows_of_spark(
        t.invoices.where(F.col("invoice_date").isNotNull())
        .groupBy(F.to_timestamp("invoice_date").alias("s"))
        .agg(F.count(F.lit(1)), F.coalesce(F.sum("transaction_value"), F.lit(0))))}
    latest = max(full)
    for start, end, n, v in got:
        assert (start, n, v) == (full[start][0], full[start][1], full[start][2])
        assert (latest - start).days >= 29


def test_watermark_discards_rows_behind_closed_days(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    inv = t.invoices.where(F.col("invoice_date").isNotNull())
    feed = str(tmp_path / "feed")
    recent = inv.where(F.col("invoice_date") >= F.lit("2025-01-01"))
    old = inv.where(F.col("invoice_date") < F.lit("2024-06-01"))
    # Files are taken in modification-time order: recent days, a second batch
    # that advances the late-row cut-off, then rows for long-closed days.
    recent.coalesce(1).write.parquet(f"{feed}/part001")
    time.sleep(1.5)
    recent.limit(5).coalesce(1).write.parquet(f"{feed}/part002")
    time.sleep(1.5)
    old.coalesce(1).write.parquet(f"{feed}/part003")
    out = str(tmp_path / "out")
    jobs.watermarked_totals_stream(
        read_stream(spark, f"{feed}/part00*", INVOICES, max_files_per_trigger=1), out)
    got = {r[0]: r for r in rows_of_spark(spark.read.parquet(f"{out}/closed_days")
                                          .drop(jobs.BATCH))}
    assert got, "closed days are emitted"
    # Nothing from the late file is counted: its days were behind the watermark.
    assert all(start.year >= 2025 for start in got)
    twice = recent.unionByName(recent.limit(5))
    full = {r[0]: r[1] for r in rows_of_spark(
        twice.groupBy(F.to_timestamp("invoice_date").alias("s")).agg(F.count(F.lit(1))))}
    for start, row in got.items():
        assert row[2] == full[start]

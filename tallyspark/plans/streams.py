"""Streaming jobs run to completion over the tables in a folder.

Each job streams its feed from the table (all files available now), keeps
its checkpoint in a run folder and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans.storage import output_folder
from tallyspark.plans.versions import exists
from tallyspark.sources.schemas import CLAIM_UPDATES, INVOICES
from tallyspark.sources.tables import Tables, table_path
from tallyspark.streaming import jobs
from tallyspark.streaming.feeds import read_stream


def streaming_reconciliation(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, "streaming_reconciliation", out_dir)
    stream = read_stream(spark, table_path(data_dir, "invoices", spark), INVOICES)
    jobs.reconcile_stream(spark, Tables(spark, data_dir).claims, stream, out)
    return jobs.current_reconciliation(spark, out)


def streaming_daily_receipts(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, "streaming_daily_receipts", out_dir)
    stream = read_stream(spark, table_path(data_dir, "invoices", spark), INVOICES)
    jobs.daily_receipts_stream(stream, out)
    return spark.read.parquet(f"{out}/receipts")


def streaming_watermarked_totals(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, "streaming_watermarked_totals", out_dir)
    stream = read_stream(spark, table_path(data_dir, "invoices", spark), INVOICES)
    jobs.watermarked_totals_stream(stream, out)
    path = f"{out}/closed_days"
    if not exists(spark, path):
        return spark.createDataFrame(
            [], "window_start timestamp, window_end timestamp, invoices bigint, "
                "total_value decimal(28,2)")
    return spark.read.parquet(path).drop(jobs.BATCH)


def streaming_update_merge(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, "streaming_update_merge", out_dir)
    stream = read_stream(spark, table_path(data_dir, "claim_updates", spark), CLAIM_UPDATES)
    jobs.update_merge_stream(spark, Tables(spark, data_dir).claims, stream, out)
    return jobs.merged_claims(spark, out)



DAILY_RECEIPTS_SQL = """
SELECT date_trunc('day', received_at) AS window_start,
       date_trunc('day', received_at) + INTERVAL 1 DAY AS window_end,
       CAST(COUNT(*) AS BIGINT) AS invoices,
       CAST(COALESCE(SUM(transaction_value), 0) AS DECIMAL(28,2)) AS total_value
FROM invoices GROUP BY 1, 2
"""

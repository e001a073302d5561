"""Stored tables survive a stop at any write, read only touched buckets, and start from empty tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyspark.operators.history import apply_claim_updates, claim_history_versions
from tallyspark.operators.reconcile import reconcile
from tallyspark.plans import buckets, history, incremental
from tallyspark.sources.schemas import CLAIM_UPDATES, CLAIMS, INVOICES
from tallyspark.sources.tables import Tables
from tallyspark.streaming import jobs
from tallyspark.streaming.feeds import read_stream
from tests.conftest import data_dir, rows_of_spark


class Stopped(Exception):
    """A stop that the test brings about."""


def _stop_at(monkeypatch, write: int):
    """Let the given write leave an unfinished folder behind and fail."""
    done, parquet = [0], DataFrameWriter.parquet

    def stopping(self, path, *args, **options):
        done[0] += 1
        if done[0] == write:
            spark = self._spark
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_temporary/0")
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
            raise Stopped
        parquet(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)


def _jobs(spark):
    t = Tables(spark, data_dir("sf0.001"))

    def incrementally(state):
        incremental.process(spark, t.claims, t.invoices, state)
        return incremental.current(spark, state)

    return {
        "incremental": (incrementally, reconcile(t.claims, t.invoices)),
        "merge": (lambda store: history.merge_updates(spark, t.claims, t.claim_updates, store),
                  apply_claim_updates(t.claims, t.claim_updates)),
        "history": (lambda store: history.append_history(spark, t.claims, t.claim_updates, store),
                    claim_history_versions(t.claims, t.claim_updates)),
    }


@pytest.mark.parametrize("name", ["incremental", "merge", "history"])
def test_a_stop_at_any_write_is_harmless(spark, tmp_path, monkeypatch, name):
    job, want = _jobs(spark)[name]
    want = Counter(rows_of_spark(want))
    for write in range(1, 5):
        store = f"{tmp_path}/{write}"
        with monkeypatch.context() as patch:
            _stop_at(patch, write)
            with pytest.raises(Stopped):
                job(store)
        assert Counter(rows_of_spark(job(store))) == want, write
        assert Counter(rows_of_spark(job(store))) == want


def _pruned(df):
    """Whether every scan of stored rows is limited to some buckets."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "benefit_amount" in line]
    return bool(scans) and all(f"{buckets.BUCKET}#" in line.split("PartitionFilters")[1] for line in scans)


def test_only_touched_buckets_are_read_and_written(spark, tmp_path):
    t, store = Tables(spark, data_dir("sf0.01")), str(tmp_path / "claims")
    history.merge_updates(spark, t.claims, t.claim_updates.limit(0), store)
    one = t.claim_updates.where(F.col("update_id") == t.claim_updates.agg(F.min("update_id")).first()[0])
    touched = buckets.touched_by(one, buckets.LEAST_BUCKETS)
    before = buckets.BucketStore(spark, store)
    merged = history.merge_updates(spark, t.claims, one, store)
    after = buckets.BucketStore(spark, store)
    assert len(touched) == 1 and {b for b, v in after.latest.items() if v != before.latest[b]} == set(touched)
    assert _pruned(after.read("claims", CLAIMS, touched))
    assert Counter(rows_of_spark(merged)) == Counter(rows_of_spark(apply_claim_updates(t.claims, one)))

    state = str(tmp_path / "state")
    incremental.process(spark, t.claims, t.invoices, state)
    pruned = incremental.current(spark, state, touched=touched)
    assert _pruned(pruned) and not _pruned(incremental.current(spark, state))
    ids = pruned.select(buckets.bucket_of(F.col("claim_id"), buckets.LEAST_BUCKETS)).distinct().collect()
    assert [row[0] for row in ids] == touched


def test_empty_tables_give_empty_results(spark, tmp_path):
    claims, invoices, updates = (spark.createDataFrame([], schema) for schema in (CLAIMS, INVOICES, CLAIM_UPDATES))
    incremental.process(spark, claims, invoices, f"{tmp_path}/a")
    assert incremental.current(spark, f"{tmp_path}/a").count() == 0
    assert history.merge_updates(spark, claims, updates, f"{tmp_path}/b").count() == 0
    assert history.append_history(spark, claims, updates, f"{tmp_path}/c").count() == 0
    invoices.write.parquet(f"{tmp_path}/invoices")
    updates.write.parquet(f"{tmp_path}/updates")
    jobs.reconcile_stream(spark, claims, read_stream(spark, f"{tmp_path}/invoices", INVOICES), f"{tmp_path}/d")
    assert jobs.current_reconciliation(spark, f"{tmp_path}/d").count() == 0
    jobs.update_merge_stream(spark, claims, read_stream(spark, f"{tmp_path}/updates", CLAIM_UPDATES), f"{tmp_path}/e")
    assert jobs.merged_claims(spark, f"{tmp_path}/e").count() == 0

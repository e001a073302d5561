"""A claim that holds most transactions is not gathered in one task."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import hot_keys, quality, reconcile
from tallyspark.sources.schemas import CLAIMS, INVOICES


@pytest.fixture
def tables(spark, tmp_path):
    # Made-up transactions: 800 of one claim, 40 of others, 40 without a claim; none has a valid bill type.
    keys = ["C000001"] * 800 + [f"C{i:06d}" for i in range(2, 42)] + [None] * 40
    rows = [(f"I{i:07d}", key, "other", Decimal("1.00"), dt.date(2024, 1, 5), "Paid", "ACH", dt.datetime(2024, 1, 6))
            for i, key in enumerate(keys)]
    spark.createDataFrame(rows, INVOICES).repartition(8).write.parquet(f"{tmp_path}/invoices")
    claims = spark.createDataFrame([(f"C{i:06d}", "P0001", dt.date(2024, 1, 1), Decimal("5.00"), Decimal("4.00"),
                                     "Approved", "Clinic A", "Ins") for i in range(1, 22)], CLAIMS)
    before = {name: spark.conf.get(name) for name in
              ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.files.openCostInBytes", "spark.sql.files.maxPartitionBytes")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    spark.conf.set("spark.sql.files.openCostInBytes", "16k")
    yield claims, spark.read.parquet(f"{tmp_path}/invoices")
    for name, value in before.items():
        spark.conf.set(name, value)


def _most_in_one_task(found):
    tasks = Counter(r.task for r in found.where("claim_id = 'C000001'").select(F.spark_partition_id().alias("task")).collect())
    assert tasks.total() == 800
    return max(tasks.values())


@pytest.mark.parametrize("frequent", [1, 1000])
def test_validation_spreads_a_frequent_claim(tables, monkeypatch, frequent):
    monkeypatch.setattr(hot_keys, "FREQUENT_KEYS", frequent)
    claims, invoices = tables
    found = quality.invoice_validation(invoices, claims)
    issues = Counter(issue for row in found.collect() for issue in row.issues)
    assert issues == {"bad_bill_type": 880, "null_claim_id": 40, "unknown_claim": 20}
    assert _most_in_one_task(found) < 400


@pytest.mark.parametrize("frequent", [1, 1000])
def test_unknown_frequent_claim_is_spread(tables, monkeypatch, frequent):
    monkeypatch.setattr(hot_keys, "FREQUENT_KEYS", frequent)
    claims, invoices = tables
    found = reconcile.orphan_invoices(claims.where("claim_id <> 'C000001'"), invoices)
    assert Counter(r.reason for r in found.collect()) == {"unknown_claim": 820, "null_claim_id": 40}
    assert _most_in_one_task(found) < 400

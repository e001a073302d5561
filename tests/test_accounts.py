"""Offsets, corrected variances, waits and de-identified extracts, against reference SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import bridge, deidentify, offsets
from tallyspark.plans import accounts
from tallyspark.sources.schemas import CLAIM_UPDATES, CLAIMS, INVOICES, PATIENTS
from tallyspark.sources.tables import Tables
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["recoupment_offsets", "variance_bridge", "days_until_paid"])
def test_against_sql(spark, job, folder):
    folder = data_dir(folder)
    assert_same_rows(getattr(accounts, job)(spark, folder), duck(folder), getattr(accounts, f"{job.upper()}_SQL"))


@pytest.mark.parametrize("partitions", [1, 7])
def test_offsets_settle_the_oldest_first(spark, partitions):
    """One pair holds nearly all rows; amounts are made up for the test and often end at the same point."""
    rows = [("P" if n % 20 else "Q", "I", f"C{n:03}", None if n % 9 == 0 else dt.date(2025, 1, 1 + n * 7 % 28), n % 3 == 0,
             Decimal(1 + n * 5 % 4)) for n in range(200)]
    amounts = spark.createDataFrame(rows, "provider_name string, insurance_company string, claim_id string, "
                                          "date_of_service date, owes boolean, amount decimal(29,2)")
    settled = offsets.offsets(amounts, partitions)
    want, left = set(), {row[2]: row[5] for row in rows}
    for provider in "PQ":
        queue = sorted((row for row in rows if row[0] == provider), key=lambda row: (row[3] or dt.date.max, row[2]))
        for owing in (row[2] for row in queue if row[4]):
            for owed in (row[2] for row in queue if not row[4]):
                amount = min(left[owing], left[owed])
                if amount:
                    want.add((provider, "I", owing, owed, amount))
                    left[owing] -= amount
                    left[owed] -= amount
    found = [tuple(row) for row in settled.collect()]
    assert len(found) == len(want) and set(found) == want
    assert {row.claim_id: row.remaining for row in offsets.left_open(amounts, settled).collect()} == left


def test_repeats_change_only_their_own_effect(spark):
    t = Tables(spark, data_dir("sf0.001"))

    def figures(claims, invoices):
        steps = bridge.correction_steps(claims, invoices, t.claim_updates)
        return {row[0]: row for row in bridge.variance_bridge(steps).collect()}

    before = figures(t.claims, t.invoices)
    after = figures(t.claims.unionByName(t.claims.limit(50)), t.invoices.unionByName(t.invoices))
    assert before.keys() == after.keys() and any(before[k][1] != after[k][1] for k in before)
    for name, row in after.items():
        assert row[3:] == before[name][3:] and sum(row[1:5]) == row.corrected_variance


def test_corrected_reconciliation_is_written(spark, scratch):
    total = accounts.variance_bridge(spark, data_dir("sf0.001"), f"{scratch}/bridge").agg(F.sum("corrected_variance")).first()[0]
    assert spark.read.parquet(f"{scratch}/bridge/reconciliation").agg(F.sum("variance")).first()[0] == total


def test_keyed_hash_is_hmac(spark):
    rows = spark.createDataFrame([("C1",), ("é",), (None,)], "id string")
    found = [row[0] for row in rows.select(deidentify.keyed_hash(F.col("id"), b"made-up secret")).collect()]
    assert found == [hmac.new(b"made-up secret", text.encode(), hashlib.sha256).hexdigest() for text in ("C1", "é")] + [None]


def test_extract_keeps_distances_and_hides_small_groups(spark):
    """Patients are made up for the test: 11 in one group, 10 in another, and one with two ages."""
    day = dt.date(2025, 6, 1)
    patients = [(f"A{n}", None, 90 + n, None, None) for n in range(11)] + [(f"B{n}", None, 39, "CA", None) for n in range(10)]
    patients += [("A0", None, 90, None, None), ("X", None, 30, "CA", None), ("X", None, 39, "CA", None), ("B10", None, 30, "CA", None)]
    served = [*dict.fromkeys(p[0] for p in patients if p[0] != "B10"), None, "unknown"]
    claims = [(f"C{p}{n}", p, day + dt.timedelta(n), None, Decimal(1), None, "same", None) for p in served for n in (0, 40)]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((claims, CLAIMS), ([], INVOICES), (patients, PATIENTS))]
    rows = deidentify.deidentified(*tables, b"made-up secret").collect()
    assert len(rows) == len(claims) and len({row.claim_key for row in rows}) == len(claims)
    assert len({row.provider_key for row in rows}) == 1
    assert sum(row.age_band == "90+" for row in rows) == 22 and {row.age_band for row in rows} == {"90+", None}
    assert not any(row.state for row in rows)
    dates = defaultdict(list)
    for row in rows:
        dates[row.patient_key].append(row.service_date)
    assert dates.pop(None) == [None, None] and len(dates) == len(served) - 1
    assert all(abs((b - a).days) == 40 and abs((min(a, b) - day).days) <= 182 for a, b in dates.values())
    assert len({min(pair) for pair in dates.values()}) > 10


def test_empty_tables(spark):
    claims, invoices, updates, patients = (spark.createDataFrame([], s) for s in (CLAIMS, INVOICES, CLAIM_UPDATES, PATIENTS))
    assert bridge.variance_bridge(bridge.correction_steps(claims, invoices, updates)).count() == 0
    assert deidentify.deidentified(claims, invoices, patients, b"made-up secret").count() == 0

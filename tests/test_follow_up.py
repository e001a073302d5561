"""Jobs that follow a reconciliation, against reference SQL and plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck
from tallyspark.operators import history, outstanding, positions, recovery
from tallyspark.operators import reconcile as rc
from tallyspark.operators import report as rp
from tallyspark.plans import follow_up, report
from tallyspark.sources.schemas import CLAIM_UPDATES, CLAIMS, INVOICES
from tallyspark.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["payer_recovery_queue", "variance_causes", "audit_case_file"])
def test_against_sql(spark, job, folder):
    folder = data_dir(folder)
    assert_same_rows(getattr(follow_up, job)(spark, folder), duck(folder), getattr(follow_up, f"{job.upper()}_SQL"))


def test_queue_without_a_cause(spark):
    """A negative benefit can be overpaid without any transaction; the rows are made up for the test."""
    day, at = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1)
    claims = [("A", None, day, None, Decimal(benefit), None, None, None) for benefit in (-5, 10, 10)]
    claims.append((None, None, day, None, Decimal(-1), None, None, None))
    invoices = [(f"I{n}", "A", None, Decimal(value) if value is not None else None, day, None, None, at)
                for n, value in enumerate([8, 9, None, -9, 4])]
    invoices = spark.createDataFrame(invoices, INVOICES)
    entries = recovery.ranked_entries(rc.reconcile(spark.createDataFrame(claims, CLAIMS), invoices), 3)
    queue = recovery.recovery_queue(entries, recovery.overpaying_transactions(entries, invoices))
    found = Counter((r.queue_rank, r.claim_id, int(r.benefit_amount), r.invoice_id) for r in queue.collect())
    assert found == Counter({(1, "A", -5, "I0"): 1, (1, "A", -5, "I1"): 1, (1, "A", -5, "I4"): 1,
                             (2, "A", 10, "I4"): 2, (4, None, -1, None): 1})


def test_queue_reads_a_long_claim_once(spark):
    """A frame that ends at the last row costs the square of a claim's transactions."""
    t = Tables(spark, data_dir("sf0.001"))
    entries = recovery.ranked_entries(rc.reconcile(t.claims, t.invoices), 3)
    plan = recovery.overpaying_transactions(entries, t.invoices)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_month_ends_equal_reconciliations_as_of(spark, folder):
    t = Tables(spark, data_dir(folder))
    rows = positions.month_end_positions(t.claims, t.claim_updates, t.invoices).orderBy("month").collect()
    first = t.claims.agg(F.min("date_of_service")).first()[0]
    months = [r.month for r in rows]
    assert months[0] == first.replace(day=1)
    assert all((b.year - a.year) * 12 + b.month - a.month == 1 for a, b in zip(months, months[1:]))
    for row in [rows[0], rows[7], rows[len(rows) // 2], rows[-1]]:
        following = dt.datetime(row.month.year + row.month.month // 12, row.month.month % 12 + 1, 1)
        rec = history.reconcile_as_of(t.claims, t.claim_updates, t.invoices, following - dt.timedelta(microseconds=1))
        served = F.col("date_of_service").isNull() | (F.col("date_of_service") < F.lit(following.date()))
        by_status = {r[0]: r for r in rec.where(served).groupBy("reconciliation_status")
                     .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("variance"), F.lit(0)).alias("v")).collect()}
        counts = [by_status[s].n if s in by_status else 0 for s in rc.STATUSES]
        amounts = [abs(by_status[s].v) if s in by_status else 0 for s in (rc.OVERPAID, rc.UNDERPAID)]
        assert list(row)[1:] == [sum(counts), *counts, *amounts], row.month


def test_no_months_without_services(spark):
    claims, updates, invoices = (spark.createDataFrame([], s) for s in (CLAIMS, CLAIM_UPDATES, INVOICES))
    assert positions.month_end_positions(claims, updates, invoices).count() == 0


def test_outstanding_estimate_is_close(spark):
    t, as_of = Tables(spark, data_dir("sf0.01")), dt.date(2025, 10, 1)
    estimate = outstanding.outstanding_payments(t.claims, t.invoices, as_of).collect()
    keys = ["insurance_company", F.trunc("date_of_service", "month").alias("service_month")]
    given = t.claims.where(F.col("date_of_service") < F.lit(as_of))
    later = F.col("received_at") >= F.lit("2025-10-01").cast("timestamp")
    amounts = (given.join(t.invoices, "claim_id", "left").groupBy(*keys)
               .agg(F.sum(F.when(later, F.col("transaction_value"))).alias("later"),
                    F.sum(F.when(~later, F.col("transaction_value"))).alias("before")).collect())
    actual = {(r[0], r[1]): (float(r.later or 0), r.before or Decimal(0)) for r in amounts}
    assert {(r[0], r[1]) for r in estimate} == set(actual) and sum(r.claims for r in estimate) == given.count()
    assert all(r.paid_so_far == actual[r[0], r[1]][1] for r in estimate)
    apart = sum(abs(r.expected_outstanding - actual[r[0], r[1]][0]) for r in estimate)
    share = apart / sum(abs(later) for later, _ in actual.values())
    print("share", share)
    assert share <= 0.6
    past = t.invoices.where(F.col("received_at") < F.lit("2025-10-01").cast("timestamp"))
    assert {tuple(r)[:4] for r in outstanding.outstanding_payments(t.claims, past, as_of).collect()} == {tuple(r)[:4] for r in estimate}


def test_further_claim_columns_pass_through(spark):
    claims = (spark.createDataFrame([("A", None, None, None, Decimal(5), None, None, None)], CLAIMS)
              .withColumn("a.b", F.lit(3)).withColumn("invoice_id", F.lit("own")).withColumn("variance", F.lit("old")))
    invoices = spark.createDataFrame([("I", "A", None, Decimal(5), None, None, None, dt.datetime(2025, 1, 1))], INVOICES)
    rec = rc.reconcile(claims, invoices)
    assert rec.columns[8:] == ["a.b", "invoice_id", "total_transaction_value", "variance", "reconciliation_status"]
    assert tuple(rec.first())[8:] == (3, "own", Decimal(5), Decimal(0), "BALANCED")


def test_insight_rows(spark):
    """Names and amounts are made up for the test."""
    stats = spark.createDataFrame(
        [([("A & <B>", 12345, Decimal("-1234.56")), (None, 1, Decimal("0.00"))],
          [("Own", 2, Decimal("-0.01"), -0.004), ("Tie", 8, Decimal("1.00"), 0.125), (None, 1, Decimal("0.00"), None)])],
        "top_providers array<struct<provider_name string, count bigint, total_variance decimal(38,2)>>, insurance_stats "
        "array<struct<insurance_company string, count bigint, total_variance decimal(38,2), avg_variance double>>")
    rows = [tuple(r) for r in rp.insight_rows(stats).orderBy(F.desc("section"), "position").collect()]
    assert rows[0] == ("providers", 1, "A & <B>", "12,345", "$-1,234.56", None,
                       "<tr><td>A &amp; &lt;B&gt;</td><td>12,345</td><td>$-1,234.56</td></tr>")
    assert rows[1][2:] == ("", "1", "$0.00", None, "<tr><td></td><td>1</td><td>$0.00</td></tr>")
    assert [r[5] for r in rows[2:]] == ["$-0.00", "$0.12", ""]
    assert rows[4][6] == "<tr><td></td><td>1</td><td>$0.00</td><td></td></tr>"


def test_detail_is_written_in_order(spark, scratch):
    found = report.report_detail(spark, data_dir("sf0.001"), f"{scratch}/detail")
    files = sorted(r[0] for r in found.select(F.input_file_name()).distinct().collect())
    ids = [r[0] for file in files for r in spark.read.parquet(file).select("claim_id").collect()]
    known = [one for one in ids if one]
    assert known == sorted(known) and not any(ids[len(known):])


def test_moment_does_not_depend_on_the_session_zone(spark):
    t = Tables(spark, data_dir("sf0.001"))
    def outcome():
        rec = history.reconcile_as_of(t.claims, t.claim_updates, t.invoices)
        return rec.agg(F.sum("variance"), F.first(F.col("as_of").cast("string"))).first()
    want = outcome()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert outcome() == want and want[1] == "2026-01-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

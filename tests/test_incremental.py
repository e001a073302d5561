"""Day-by-day reconciliation equals a full reconciliation at every step."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tallyspark.operators.reconcile import reconcile
from tallyspark.plans import incremental as inc
from tallyspark.sources.tables import Tables
from tests.conftest import data_dir, rows_of_spark


def test_state_matches_full_reconciliation_each_step(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    state = str(tmp_path / "state")
    claims, invoices = t.claims, t.invoices
    for through in (dt.date(2024, 6, 30), dt.date(2025, 3, 1), None):
        inc.process(spark, claims, invoices, state, through)
        cutoff = invoices if through is None else invoices.where(
            F.to_date("received_at") <= F.lit(through))
        got = Counter(rows_of_spark(inc.current(spark, state)))
        assert got == Counter(rows_of_spark(reconcile(claims, cutoff))), through
    # Rerunning after the last batch changes nothing.
    inc.process(spark, claims, invoices, state)
    got = Counter(rows_of_spark(inc.current(spark, state)))
    assert got == Counter(rows_of_spark(reconcile(claims, invoices)))


def test_earlier_day_state_is_readable(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    state = str(tmp_path / "state")
    inc.process(spark, t.claims, t.invoices, state)
    day = dt.date(2025, 1, 15)
    cutoff = t.invoices.where(F.to_date("received_at") <= F.lit(day))
    got = Counter(rows_of_spark(inc.current(spark, state, upto=day)))
    assert got == Counter(rows_of_spark(reconcile(t.claims, cutoff)))


def test_stopped_run_is_ignored(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    state = str(tmp_path / "state")
    inc.process(spark, t.claims, t.invoices, state, dt.date(2024, 12, 31))
    # A run that wrote versions but stopped before recording its days.
    from tallyspark.operators.reconcile import classify
    from tallyspark.plans import versions as vs
    bogus = classify(t.claims.withColumn("total_transaction_value", F.lit(999).cast(
        "decimal(28,2)"))).withColumn(inc.KEY, F.lit(dt.date(2025, 6, 1)))
    vs.write_versions(bogus, state, inc.KEY, "stopped")
    inc.process(spark, t.claims, t.invoices, state)
    got = Counter(rows_of_spark(inc.current(spark, state)))
    assert got == Counter(rows_of_spark(reconcile(t.claims, t.invoices)))


def test_compaction_keeps_every_day_readable(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    state = str(tmp_path / "state")
    mid = dt.date(2025, 1, 15)
    inc.process(spark, t.claims, t.invoices, state, mid)
    inc.compact(spark, state)
    inc.process(spark, t.claims, t.invoices, state)
    assert Counter(rows_of_spark(inc.current(spark, state))) == Counter(
        rows_of_spark(reconcile(t.claims, t.invoices)))
    for day in (dt.date(2024, 9, 1), mid):
        cutoff = t.invoices.where(F.to_date("received_at") <= F.lit(day))
        assert Counter(rows_of_spark(inc.current(spark, state, upto=day))) == Counter(
            rows_of_spark(reconcile(t.claims, cutoff))), day


def test_invoices_arriving_later_the_same_day_count(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    state = str(tmp_path / "state")
    day = t.invoices.groupBy(F.to_date("received_at")).count().orderBy(F.desc("count")).first()[0]
    cuts = [dt.datetime.combine(day, dt.time(hour)) for hour in (9, 12, 18)]
    for cut in [*cuts, None]:
        arrived = t.invoices if cut is None else t.invoices.where(F.col("received_at") < F.lit(cut))
        inc.process(spark, t.claims, arrived, state)
        want = Counter(rows_of_spark(reconcile(t.claims, arrived)))
        assert Counter(rows_of_spark(inc.current(spark, state))) == want, cut
        if cut == cuts[1]:
            inc.compact(spark, state)
            assert Counter(rows_of_spark(inc.current(spark, state))) == want

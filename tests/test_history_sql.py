"""Re-adjudication jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tallyspark.plans import history as hp
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark

NAMES = ["apply_claim_updates", "reconcile_after_updates", "reconcile_as_of",
         "status_transitions", "claim_history_versions", "reconciliation_diff",
         "claim_running_balance", "first_overpayment_date"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, sf):
    folder = data_dir(sf)
    df = getattr(hp, name)(spark, folder)
    assert_same_rows(df, duck(folder), getattr(hp, name.upper() + "_SQL"))


def test_as_of_after_everything_equals_after_updates(spark):
    folder = data_dir("odd")
    late = hp.reconcile_as_of(spark, folder, dt.datetime(2100, 1, 1)).drop("as_of")
    assert Counter(rows_of_spark(late)) == Counter(
        rows_of_spark(hp.reconcile_after_updates(spark, folder)))


def test_update_order_does_not_matter(spark):
    from tallyspark.operators import history as hs
    from tallyspark.sources.tables import Tables
    t = Tables(spark, data_dir("odd"))
    shuffled = t.claim_updates.repartition(7).unionByName(t.claim_updates.limit(50))
    a = rows_of_spark(hs.apply_claim_updates(t.claims, shuffled))
    b = rows_of_spark(hs.apply_claim_updates(t.claims, t.claim_updates))
    assert Counter(a) == Counter(b)


def test_merge_in_batches_any_order(spark, tmp_path):
    from pyspark.sql import functions as F
    from tallyspark.operators import history as hs
    from tallyspark.sources.tables import Tables
    t = Tables(spark, data_dir("odd"))
    store = str(tmp_path / "store")
    cut = t.claim_updates.agg(F.percentile_approx("update_id", 0.5)).collect()[0][0]
    newer = t.claim_updates.where(F.col("update_id") > cut)
    older = t.claim_updates.where(F.col("update_id") <= cut)
    hp.merge_updates(spark, t.claims, newer, store)
    hp.merge_updates(spark, t.claims, older, store)
    again = hp.merge_updates(spark, t.claims, older, store)
    want = hs.apply_claim_updates(t.claims, t.claim_updates)
    assert Counter(rows_of_spark(again)) == Counter(rows_of_spark(want))


def test_history_appends_batches_in_any_order(spark, tmp_path):
    from pyspark.sql import functions as F
    from tallyspark.operators import history as hs
    from tallyspark.sources.tables import Tables
    t = Tables(spark, data_dir("odd"))
    store = str(tmp_path / "hist")
    cut = t.claim_updates.agg(F.percentile_approx("changed_at", 0.5)).collect()[0][0]
    later = t.claim_updates.where(F.col("changed_at") > cut)
    earlier = t.claim_updates.where(F.col("changed_at") <= cut)
    hp.append_history(spark, t.claims, later, store)
    hp.append_history(spark, t.claims, earlier, store)
    got = hp.append_history(spark, t.claims, earlier.limit(20), store)
    want = hs.claim_history_versions(t.claims, t.claim_updates)
    assert Counter(rows_of_spark(got)) == Counter(rows_of_spark(want))

def test_history_reads_each_claim_once(spark):
    """Claims joined with themselves and copied into each window take many times the memory."""
    from tallyspark.operators import history as hs
    from tallyspark.sources.tables import Tables
    t = Tables(spark, data_dir("sf0.001"))
    plan = hs.claim_history_versions(t.claims, t.claim_updates)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "provider_name" in line for line in plan.splitlines()) == 1

"""Breakdown jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tallyspark.plans import breakdowns as bp
from tests.conftest import assert_same_rows, data_dir, duck

NAMES = ["patient_reconciliation", "state_plan_variance", "provider_insurer_rollup",
         "claim_status_crosstab", "monthly_variance_trend", "payment_method_mix",
         "bill_type_breakdown", "invoice_lag_stats", "daily_claim_calendar",
         "top_overpaid_claims", "fanout_histogram", "variance_histogram", "column_profile",
         "late_invoices", "invoice_aging", "audit_findings_by_provider",
         "audit_finding_agreement", "settled_reconciliation", "provider_overpayment_trend"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, sf):
    folder = data_dir(sf)
    df = getattr(bp, name)(spark, folder)
    assert_same_rows(df, duck(folder), getattr(bp, name.upper() + "_SQL"))

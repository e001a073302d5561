"""Physical plans stay on the JVM and never pair rows without a join key."""

from __future__ import annotations

import pytest

from tallyspark.plans import breakdowns, core, history, insights, quality, report
from tests.conftest import data_dir

LAZY_JOBS = [
    (core, ["invoice_totals", "claims_with_totals", "overpaid_claims", "underpaid_claims",
            "claims_without_invoices", "orphan_invoices", "executive_summary", "status_counts",
            "claim_status_counts", "claim_status_summary", "provider_variance", "top_providers",
            "insurer_variance", "reconciliation_statistics", "dataset_profile"]),
    (breakdowns, ["patient_reconciliation", "state_plan_variance", "provider_insurer_rollup",
                  "claim_status_crosstab", "monthly_variance_trend", "payment_method_mix",
                  "bill_type_breakdown", "invoice_lag_stats", "daily_claim_calendar",
                  "top_overpaid_claims", "fanout_histogram", "variance_histogram",
                  "column_profile", "late_invoices", "invoice_aging",
                  "audit_findings_by_provider", "audit_finding_agreement",
                  "settled_reconciliation", "provider_overpayment_trend"]),
    (quality, ["duplicate_invoice_rows", "duplicate_claim_keys", "near_miss_claim_keys",
               "provider_name_variants", "reconcile_deduplicated"]),
    (history, ["reconcile_after_updates", "reconcile_as_of", "reconciliation_diff",
               "status_transitions", "claim_running_balance", "first_overpayment_date"]),
    (report, ["report_detail", "report_summary", "report_html_rows"]),
    (insights, ["approx_distinct_patients_per_provider", "approx_variance_quantiles",
                "approx_top_invoice_claims", "audit_sample", "patient_360"]),
]
CASES = [(m, n) for m, names in LAZY_JOBS for n in names]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_plan_is_jvm_only_and_keyed(spark, module, name):
    df = getattr(module, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def test_reconcile_reads_only_needed_invoice_columns(spark):
    df = core.reconciled(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<claim_id:string,transaction_value:decimal(18,2)>" in plan


@pytest.mark.parametrize("module,name", [(core, "reconciliation_statistics"), (breakdowns, "provider_insurer_rollup")])
def test_claims_meet_invoices_once_at_most(spark, module, name):
    plan = getattr(module, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") <= 1  # the statistics start from a checkpoint of the joined counts

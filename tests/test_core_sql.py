"""Reconciliation jobs against their reference SQL, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tallyspark.plans import core
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("reconcile_claims", core.RECONCILED_CLAIMS_SQL),
    ("invoice_totals", core.INVOICE_TOTALS_SQL),
    ("claims_with_totals", core.CLAIMS_WITH_TOTALS_SQL),
    ("overpaid_claims", core.OVERPAID_CLAIMS_SQL),
    ("underpaid_claims", core.UNDERPAID_CLAIMS_SQL),
    ("claims_without_invoices", core.CLAIMS_WITHOUT_INVOICES_SQL),
    ("orphan_invoices", core.ORPHAN_INVOICES_SQL),
    ("executive_summary", core.EXECUTIVE_SUMMARY_SQL),
    ("status_counts", core.STATUS_COUNTS_SQL),
    ("claim_status_counts", core.CLAIM_STATUS_COUNTS_SQL),
    ("claim_status_summary", core.CLAIM_STATUS_SUMMARY_SQL),
    ("provider_variance", core.PROVIDER_VARIANCE_SQL),
    ("top_providers", core.TOP_PROVIDERS_SQL),
    ("insurer_variance", core.INSURER_VARIANCE_SQL),
    ("dataset_profile", core.DATASET_PROFILE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, sf):
    folder = data_dir(sf)
    df = getattr(core, name)(spark, folder)
    assert_same_rows(df, duck(folder), sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_statistics_agree_with_parts(spark, sf):
    folder = data_dir(sf)
    row = core.reconciliation_statistics(spark, folder).collect()[0]
    con = duck(folder)
    summary = con.execute(core.EXECUTIVE_SUMMARY_SQL).fetchall()[0]
    assert tuple(row)[:9] == tuple(summary)
    status = dict(con.execute(core.CLAIM_STATUS_COUNTS_SQL).fetchall())
    status.pop(None, None)
    assert row.claim_status_counts == status
    tops = con.execute(core.TOP_PROVIDERS_SQL + " ORDER BY rank").fetchall()
    assert [tuple(p) for p in row.top_providers] == [t[1:] for t in tops]
    ins = con.execute(core.INSURER_VARIANCE_SQL + " ORDER BY rank").fetchall()
    got = [tuple(i) for i in row.insurance_stats]
    assert [g[:3] for g in got] == [i[1:4] for i in ins]
    for g, i in zip(got, ins):
        assert (g[3] is None and i[4] is None) or abs(g[3] - i[4]) < 1e-9

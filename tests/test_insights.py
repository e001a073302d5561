"""Approximate aggregates within their error bounds, sampling laws, nested records."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyspark.plans import core, insights
from tests.conftest import assert_same_rows, data_dir, duck


def _py(rows):
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_patients(spark, sf):
    folder = data_dir(sf)
    exact = defaultdict(set)
    for r in pq.read_table(f"{folder}/claims.parquet").to_pylist():
        exact[r["provider_name"]]
        if r["patient_id"] is not None:
            exact[r["provider_name"]].add(r["patient_id"])
    got = {r.provider_name: r.patients
           for r in insights.approx_distinct_patients_per_provider(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        n = len(v)
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), (k, got[k], n)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_variance_quantiles(spark, sf):
    folder = data_dir(sf)
    rows = duck(folder).execute(core.RECONCILED_CLAIMS_SQL).fetchall()
    groups = defaultdict(list)
    for r in rows:
        if r[9] is not None:
            groups[r[7]].append(float(r[9]))
    got = {r.insurance_company: (r.p50, r.p90, r.p99)
           for r in insights.approx_variance_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        for p, est in zip((0.5, 0.9, 0.99), got[k]):
            lo = min(max(math.floor((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert est in vals[lo - 1:hi], (k, p)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_top_invoice_claims(spark, sf):
    folder = data_dir(sf)
    assert_same_rows(insights.approx_top_invoice_claims(spark, folder), duck(folder),
                     insights.APPROX_TOP_INVOICE_CLAIMS_SQL)


def test_audit_sample_laws(spark):
    folder = data_dir("sf0.01")
    f = 0.05
    a = Counter(_py(insights.audit_sample(spark, folder, f, seed=11).collect()))
    b = Counter(_py(insights.audit_sample(spark, folder, f, seed=11).collect()))
    assert a == b
    full = Counter(_py(insights.reconciled(spark, folder).collect()))
    assert not (a - full)
    strata = Counter(r[7] for r in full.elements())
    kept = Counter(r[7] for r in a.elements())
    for k, n in strata.items():
        assert abs(kept[k] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1, k


def test_audit_sample_same_on_any_partitioning(spark):
    from tallyspark.operators import approx
    rec = insights.reconciled(spark, data_dir("odd"))
    a = Counter(_py(approx.audit_sample(rec, 0.2, 3).collect()))
    b = Counter(_py(approx.audit_sample(rec.repartition(13), 0.2, 3).collect()))
    assert a == b


def test_many_copies_use_binomial_count(spark):
    from tallyspark.operators import approx
    # One made-up row repeated far beyond the exact-draw limit.
    df = spark.range(20000).selectExpr("'same' AS v")
    kept = approx.bernoulli_sample(df, 0.1, 5).count()
    assert abs(kept - 2000) <= 4 * math.sqrt(20000 * 0.1 * 0.9) + 1


def _sort_key(t):
    return tuple((x is not None, x) for x in t)


@pytest.mark.parametrize("sf", ["odd"])
def test_patient_360(spark, sf):
    folder = data_dir(sf)
    rec = duck(folder).execute(core.RECONCILED_CLAIMS_SQL).fetchall()
    pats = pq.read_table(f"{folder}/patients.parquet").to_pylist()
    claims = defaultdict(list)
    for r in rec:
        if r[1] is not None:
            claims[r[1]].append((r[2], r[0], r[4], r[8], r[10]))
    regs = defaultdict(list)
    for p in pats:
        regs[p["patient_id"]].append((p["name"], p["age"], p["state"], p["insurance_plan"]))
    want = {k: (sorted(regs.get(k, []), key=_sort_key), sorted(v, key=_sort_key), len(v))
            for k, v in claims.items()}
    got = {r.patient_id: ([tuple(x) for x in r.registrations], [tuple(x) for x in r.claims],
                          r.claim_count)
           for r in insights.patient_360(spark, folder).collect()}
    assert got == want


def test_claims_nested_export(spark, tmp_path):
    folder = data_dir("odd")
    inv = pq.read_table(f"{folder}/invoices.parquet").to_pylist()
    by_claim = defaultdict(list)
    for i in inv:
        if i["claim_id"] is not None:
            by_claim[i["claim_id"]].append(tuple(i[c] for c in (
                "invoice_date", "received_at", "invoice_id", "type_of_bill",
                "transaction_value", "payment_status", "payment_method")))
    want = Counter()
    for c in pq.read_table(f"{folder}/claims.parquet").to_pylist():
        arr = tuple(sorted(by_claim.get(c["claim_id"], []), key=_sort_key))
        want[(c["claim_id"], c["benefit_amount"], arr)] += 1
    out = insights.claims_nested_export(spark, folder, out_dir=str(tmp_path / "x"))
    got = Counter((r.claim_id, r.benefit_amount, tuple(tuple(x) for x in r.invoices))
                  for r in out.collect())
    assert got == want

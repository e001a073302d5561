"""Laws of the reconciliation on generated inputs (made up by hypothesis)."""

from __future__ import annotations

import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.operators import reconcile as rc
from tallyspark.operators import summary as sm
from tallyspark.sources.schemas import CLAIMS

D = decimal.Decimal
KEYS = st.sampled_from(["K1", "K2", "K3", "k1", " K1", None])
MONEY = st.one_of(st.none(), st.integers(-50_000, 200_000).map(lambda c: D(c) / 100))


def _claims(spark, rows):
    return spark.createDataFrame(
        [(k, "P1", None, D("100.00"), b, "Approved", "A", "I") for k, b in rows], CLAIMS)


def _invoices(spark, rows):
    return spark.createDataFrame(rows, "claim_id string, transaction_value decimal(18,2)")


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(claims=st.lists(st.tuples(KEYS, MONEY), max_size=6),
       invoices=st.lists(st.tuples(KEYS, MONEY), max_size=10))
def test_laws(spark, claims, invoices):
    c, i = _claims(spark, claims), _invoices(spark, invoices)
    rec = rc.reconcile(c, i)
    rows = rec.collect()
    assert len(rows) == len(claims)
    s = sm.executive_summary(rec).collect()[0]
    assert s.balanced + s.overpaid + s.underpaid == s.total_claims == len(claims)
    net = sum((r.variance for r in rows if r.variance is not None), D(0))
    assert s.total_overpaid_amount - s.total_underpaid_amount == net
    # Splitting every transaction in two (cent-exact) changes nothing.
    halves = []
    for k, v in invoices:
        if v is None:
            halves.append((k, None))
        else:
            first = (v / 2).quantize(D("0.01"))
            halves += [(k, first), (k, v - first)]
    split = rc.reconcile(c, _invoices(spark, halves).repartition(3)).collect()
    assert sorted(map(tuple, split), key=repr) == sorted(map(tuple, rows), key=repr)

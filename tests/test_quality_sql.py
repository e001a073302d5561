"""Data-quality jobs against their reference SQL, and the spelling-variant rule."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyspark.operators import quality
from tallyspark.plans import quality as qp
from tests.conftest import assert_same_rows, data_dir, duck

NAMES = ["duplicate_invoice_rows", "duplicate_claim_keys", "claim_validation",
         "invoice_validation", "near_miss_claim_keys", "reconcile_deduplicated"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, sf):
    folder = data_dir(sf)
    df = getattr(qp, name)(spark, folder)
    assert_same_rows(df, duck(folder), getattr(qp, name.upper() + "_SQL"))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_provider_name_variants(spark, sf):
    folder = data_dir(sf)
    names = [r["provider_name"] for r in
             pq.read_table(f"{folder}/claims.parquet", columns=["provider_name"]).to_pylist()]
    rows = Counter(n for n in names if n is not None)
    forms = defaultdict(set)
    for n in rows:
        forms[n.strip().lower()].add(n)
    want = Counter((n, n.strip().lower(), rows[n]) for n in rows
                   if len(forms[n.strip().lower()]) >= 2)
    got = Counter(tuple(r) for r in qp.provider_name_variants(spark, folder).collect())
    assert got == want


def test_provider_names_are_lower_cased_by_character(spark):
    # Made-up names: a final capital sigma, a dotted capital I and a letter beyond 16 bits.
    names = ["ΟΔΟΣ", "οδοσ", "İzmir", "izmir", " \U00010400b", "\U00010428B", "οδος", ""]
    claims = spark.createDataFrame([(n,) for n in names], "provider_name string")
    found = {r.provider_name: r.normalised for r in quality.provider_name_variants(claims).collect()}
    assert found == {"ΟΔΟΣ": "οδοσ", "οδοσ": "οδοσ", "İzmir": "izmir", "izmir": "izmir",
                     " \U00010400b": "\U00010428b", "\U00010428B": "\U00010428b"}

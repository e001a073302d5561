"""Connected components against a plain union-find over the same links."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tallyspark.operators import graphs
from tallyspark.sources.tables import Tables
from tests.conftest import data_dir


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _claims(folder):
    return pq.read_table(f"{folder}/claims.parquet").to_pylist()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_duplicate_claim_groups(spark, sf):
    folder = data_dir(sf)
    uf = UnionFind()
    by_key = defaultdict(list)
    for r in _claims(folder):
        if None in (r["claim_id"], r["patient_id"], r["provider_name"], r["charges_amount"],
                    r["date_of_service"]):
            continue
        by_key[(r["patient_id"], r["provider_name"], r["charges_amount"])].append(
            (r["claim_id"], r["date_of_service"]))
    for rows in by_key.values():
        for (a, da), (b, db) in combinations(rows, 2):
            if a != b and abs((da - db).days) <= 3:
                uf.union(a, b)
    members = defaultdict(set)
    for node in list(uf.parent):
        members[uf.find(node)].add(node)
    want = Counter()
    for root, nodes in members.items():
        if len(nodes) >= 2:
            for n in nodes:
                want[(n, min(nodes), len(nodes))] += 1
    t = Tables(spark, folder)
    got = Counter(tuple(r) for r in graphs.duplicate_claim_groups(t.claims).collect())
    assert got == want


def test_claims_further_apart_than_a_week_are_linked(spark):
    days = {"a": 6, "b": 15, "c": 26, "d": 36}
    claims = spark.createDataFrame(
        [(claim, "p", "q", 1, dt.date(1970, 1, 1) + dt.timedelta(days=day)) for claim, day in days.items()],
        "claim_id string, patient_id string, provider_name string, charges_amount int, date_of_service date")
    found = {tuple(r) for r in graphs.duplicate_claim_groups(claims, max_days=10).collect()}
    assert found == {("a", "a", 2), ("b", "a", 2), ("c", "c", 2), ("d", "c", 2)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_provider_patient_components(spark, sf):
    folder = data_dir(sf)
    uf = UnionFind()
    providers = set()
    for r in _claims(folder):
        if r["provider_name"] is None:
            continue
        providers.add(r["provider_name"])
        uf.find(("0", r["provider_name"]))
        if r["patient_id"] is not None:
            uf.union(("0", r["provider_name"]), ("1", r["patient_id"]))
    members = defaultdict(set)
    for node in list(uf.parent):
        members[uf.find(node)].add(node)
    want = set()
    for nodes in members.values():
        provs = sorted(n[1] for n in nodes if n[0] == "0")
        pats = [n for n in nodes if n[0] == "1"]
        for p in provs:
            want.add((p, provs[0], len(provs), len(pats)))
    t = Tables(spark, folder)
    got = {tuple(r) for r in graphs.provider_patient_components(t.claims).collect()}
    assert got == want


def test_long_chain_converges(spark):
    # A path of 200 nodes needs many rounds of plain propagation.
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(200)],
                                  "src string, dst string")
    comps = {r.component for r in graphs.connected_components(edges).collect()}
    assert comps == {"n0000"}


def test_provider_without_patients_is_its_own_cluster(spark):
    # Made-up claims: one provider seen only without a patient.
    from tallyspark.sources.schemas import CLAIMS
    rows = [("C1", "P1", None, None, None, None, "Alpha", None),
            ("C2", None, None, None, None, None, "Beta", None),
            ("C3", "P1", None, None, None, None, "Gamma", None)]
    got = {tuple(r) for r in graphs.provider_patient_components(
        spark.createDataFrame(rows, CLAIMS)).collect()}
    assert got == {("Alpha", "Alpha", 2, 1), ("Gamma", "Alpha", 2, 1), ("Beta", "Beta", 1, 0)}


def test_hub_with_chains_behind_it(spark):
    # One hub with most of the edges, chains behind it, and separate pairs.
    pairs = [(0, i) for i in range(1, 400)] + [(i, i + 1000) for i in range(1, 50)]
    pairs += [(i + 1000, i + 2000) for i in range(1, 50)] + [(i, i + 1) for i in range(5000, 5100, 2)]
    uf = UnionFind()
    for a, b in pairs:
        uf.union(a, b)
    edges = spark.createDataFrame(pairs, "src int, dst int")
    got = {tuple(r) for r in graphs.connected_components(edges).collect()}
    assert got == {(node, uf.find(node)) for node in list(uf.parent)}

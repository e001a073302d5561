"""Report text, HTML rows, round trips and the hand-worked edge-case fixture."""

from __future__ import annotations

import decimal
import html
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyspark.operators import reconcile as rc
from tallyspark.operators import report as rp
from tallyspark.operators import summary as sm
from tallyspark.plans import core, report
from tallyspark.sources.csv import read_csv
from tallyspark.sources.schemas import CLAIMS, INVOICES
from tests.conftest import data_dir, duck

D = decimal.Decimal

# Made-up claims and invoices covering quoting, markup, sub-cent sums,
# NULL amounts and benefits, unknown statuses and an orphan invoice.
CLAIMS_CSV = '''claim_id,patient_id,date_of_service,charges_amount,benefit_amount,claim_status,provider_name,insurance_company
C000001,P0001,2024-01-05,200.00,150.00,Approved,Alder Clinic,North Mutual
C000002,P0001,2024-01-20,3000.00,1500.00,Approved,Birch Hospital,North Mutual
C000003,P0002,2024-02-29,500.00,400.00,Pending,Cedar Care,South Health
C000004,P0002,2024-03-10,1800.00,1200.00,Denied,"Dogwood ""East"", Inc.",South Health
C000005,P0003,2024-04-01,1.00,0.30,Approved,Alder Clinic,East Cover
C000006,P0003,2024-04-02,100.00,0.00,Denied,Elm & Oak <Lab>,East Cover
C000007,P0004,2024-05-15,300.00,200.00,Pending,Fir Surgery,North Mutual
C000008,P0004,2024-06-01,120.00,100.00,Approved,Gum's Practice,South Health
C000009,P0005,2024-07-04,250.00,150.00,Appealed,Hazel Center,East Cover
C000010,P0005,2024-08-09,90.00,,Pending,Fir Surgery,North Mutual
'''

INVOICES_CSV = '''invoice_id,claim_id,type_of_bill,transaction_value,invoice_date,payment_status,payment_method
I0000001,C000001,fee,100.00,2024-01-10,Paid,ACH
I0000002,C000001,procedure payment,50.00,2024-01-15,Overdue,Check
I0000003,C000002,procedure payment,2000.00,2024-02-01,Paid,ACH
I0000004,C000002,fee,734.56,2024-02-02,Pending,ACH
I0000005,C000003,fee,300.00,2024-03-01,Paid,Check
I0000006,C000003,fee,-50.00,2024-03-02,Paid,Check
I0000007,C000003,fee,0,2024-03-03,Paid,Check
I0000008,C000005,fee,0.10,2024-04-05,Paid,ACH
I0000009,C000005,fee,0.20,2024-04-06,Paid,ACH
I0000010,C000007,fee,-75.25,2024-05-20,Paid,ACH
I0000011,C000008,fee,,2024-06-02,Pending,ACH
I0000012,C000008,fee,100.01,2024-06-03,Paid,ACH
I0000013,C000009,fee,,2024-07-05,Pending,Check
I0000014,C000010,fee,40.00,2024-08-10,Paid,Check
I0000015,C999999,fee,999.00,2024-09-01,Paid,Check
'''

EXPECTED = {
    "C000001": (D("150.00"), D("0.00"), "BALANCED"),
    "C000002": (D("2734.56"), D("1234.56"), "OVERPAID"),
    "C000003": (D("250.00"), D("-150.00"), "UNDERPAID"),
    "C000004": (D("0.00"), D("-1200.00"), "UNDERPAID"),
    "C000005": (D("0.30"), D("0.00"), "BALANCED"),
    "C000006": (D("0.00"), D("0.00"), "BALANCED"),
    "C000007": (D("-75.25"), D("-275.25"), "UNDERPAID"),
    "C000008": (D("100.01"), D("0.01"), "OVERPAID"),
    "C000009": (D("0.00"), D("-150.00"), "UNDERPAID"),
    "C000010": (D("40.00"), None, "UNDERPAID"),
}


@pytest.fixture(scope="module")
def fixture_tables(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("fixture")
    # Columns deliberately reordered in the invoices header: binding is by name.
    lines = INVOICES_CSV.splitlines()
    cols = lines[0].split(",")
    order = [6, 0, 3, 1, 2, 5, 4]
    import csv
    import io
    rows = list(csv.reader(io.StringIO(INVOICES_CSV)))
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    for r in rows:
        w.writerow([r[i] for i in order])
    os.makedirs(base / "claims")
    os.makedirs(base / "invoices")
    (base / "claims" / "part.csv").write_text(CLAIMS_CSV)
    (base / "invoices" / "part.csv").write_text(buf.getvalue())
    claims = read_csv(spark, str(base / "claims"), CLAIMS)
    invoices = read_csv(spark, str(base / "invoices"), INVOICES)
    assert cols == INVOICES.fieldNames()[:7]
    return claims, invoices


def test_fixture_reconciliation(fixture_tables):
    claims, invoices = fixture_tables
    rec = rc.reconcile(claims, invoices).collect()
    got = {r.claim_id: (r.total_transaction_value, r.variance, r.reconciliation_status)
           for r in rec}
    assert got == EXPECTED
    assert [r for r in rec if r.claim_id == "C000004"][0].provider_name == 'Dogwood "East", Inc.'


def test_fixture_statistics(fixture_tables):
    claims, invoices = fixture_tables
    rec = rc.reconcile(claims, invoices)
    s = sm.statistics(rec).collect()[0]
    assert (s.total_claims, s.balanced, s.overpaid, s.underpaid) == (10, 3, 2, 5)
    assert (s.balanced_pct, s.overpaid_pct, s.underpaid_pct) == (30.0, 20.0, 50.0)
    assert s.total_overpaid_amount == D("1234.57")
    assert s.total_underpaid_amount == D("1775.25")
    assert s.claim_status_counts == {"Approved": 4, "Pending": 3, "Denied": 2, "Appealed": 1}
    assert [(p["provider_name"], p["count"], p["total_variance"]) for p in s.top_providers] == [
        ("Birch Hospital", 1, D("1234.56")), ("Gum's Practice", 1, D("0.01")),
        ("Alder Clinic", 2, D("0.00")), ("Elm & Oak <Lab>", 1, D("0.00")),
        ("Cedar Care", 1, D("-150.00"))]
    ins = [(i["insurance_company"], i["count"], i["total_variance"], round(i["avg_variance"], 6))
           for i in s.insurance_stats]
    assert ins == [("North Mutual", 4, D("959.31"), 319.77),
                   ("East Cover", 3, D("-150.00"), -50.0),
                   ("South Health", 3, D("-1349.99"), -449.996667)]


def test_empty_claims_give_zero_summary(spark, fixture_tables):
    claims, invoices = fixture_tables
    rec = rc.reconcile(claims.limit(0), invoices)
    row = sm.executive_summary(rec).collect()[0]
    assert tuple(row) == (0, 0, 0.0, 0, 0.0, 0, 0.0, D("0.00"), D("0.00"))
    assert sm.top_providers(rec).count() == 0
    assert sm.insurer_variance(rec).count() == 0


def _money(v):
    if v is None:
        return ""
    sign = "-" if v < 0 else ""
    return f"${sign}{abs(v):,.2f}"


def _detail_expected(folder):
    rows = duck(folder).execute(core.RECONCILED_CLAIMS_SQL).fetchall()
    out = []
    for r in rows:
        (cid, pid, dos, charges, benefit, cstatus, prov, ins, total, var, status) = r
        out.append((cid or "", pid or "", dos.isoformat() if dos else "", prov or "",
                    ins or "", _money(charges), _money(benefit), _money(total),
                    cstatus or "", status, _money(var)))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_detail_text(spark, sf):
    folder = data_dir(sf)
    got = Counter(tuple(r) for r in report.report_detail(spark, folder).collect())
    assert got == Counter(_detail_expected(folder))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_html_rows(spark, sf):
    folder = data_dir(sf)
    badge = {"Approved": "status-balanced", "Denied": "status-overpaid",
             "Pending": "status-underpaid"}
    rows = duck(folder).execute(core.RECONCILED_CLAIMS_SQL).fetchall()
    want = Counter()
    for r, shown in zip(rows, _detail_expected(folder)):
        cells = []
        for i, v in enumerate(shown):
            e = html.escape(v, quote=True)
            if i == 8:
                e = f'<span class="status-badge {badge.get(r[5], "")}">{e}</span>'
            if i == 9:
                e = f'<span class="status-badge status-{v.lower()}">{e}</span>'
            cells.append(f"<td>{e}</td>")
        want[(r[0], "<tr>" + "".join(cells) + "</tr>")] += 1
    got = Counter(tuple(x) for x in report.report_html_rows(spark, folder).collect())
    assert got == want


def test_report_summary_text(spark):
    folder = data_dir("sf0.01")
    s = duck(folder).execute(core.EXECUTIVE_SUMMARY_SQL).fetchall()[0]
    c = duck(folder).execute(core.CLAIM_STATUS_SUMMARY_SQL).fetchall()[0]
    want = (f"{s[0]:,}", f"{s[1]:,}", f"{s[2]:.1f}%", f"{s[3]:,}", f"{s[4]:.1f}%", f"{s[5]:,}",
            f"{s[6]:.1f}%", f"${s[7]:,.2f}", f"${s[8]:,.2f}", f"{c[0]:,}", f"{c[1]:,}",
            f"{c[2]:,}")
    assert tuple(report.report_summary(spark, folder).collect()[0]) == want


def test_report_round_trip(spark, tmp_path):
    folder = data_dir("odd")
    got = {r.section: r.rows for r in report.report_round_trip(
        spark, folder, out_dir=str(tmp_path / "r")).collect()}
    con = duck(folder)
    n_claims = con.execute("SELECT COUNT(*) FROM claims").fetchone()[0]
    n_ins = con.execute("SELECT COUNT(DISTINCT insurance_company) + "
                        "MAX(CASE WHEN insurance_company IS NULL THEN 1 ELSE 0 END) "
                        "FROM claims").fetchone()[0]
    assert got == {"summary": 1, "claim_status": 3, "top_providers": 5,
                   "insurers": n_ins, "detail": n_claims}
    # The detail section reads back as written, sorted by claim_id.
    text_schema = StructType([StructField(c, StringType()) for c in rp.DETAIL_COLUMNS])
    back = read_csv(spark, str(tmp_path / "r" / "report" / "detail"), text_schema,
                    multi_line=True)
    ids = [r.claim_id for r in back.collect()]
    non_empty = [i for i in ids if i]
    assert non_empty == sorted(non_empty)
    shown = Counter(tuple("" if v is None else v for v in r) for r in back.collect())
    assert shown == Counter(_detail_expected(folder))


@pytest.mark.parametrize("sf", ["odd"])
def test_csv_round_trip(spark, sf, tmp_path):
    folder = data_dir(sf)
    back = report.csv_round_trip_tables(spark, folder, out_dir=str(tmp_path / "csv"))
    con = duck(folder)
    for name in ("claims", "invoices"):
        want = Counter(tuple(r) for r in con.execute(f"SELECT * FROM {name}").fetchall())
        got = Counter(tuple(None if v == "" else v for v in r) for r in back[name].collect())
        want = Counter(tuple(None if v == "" else v for v in r) for r in want.elements())
        assert got == want, name


def test_double_amounts_reconcile_exactly(spark):
    # Made-up amounts passed as doubles: 0.1 + 0.2 must still equal 0.3.
    claims = spark.createDataFrame(
        [("K1", "P1", None, 1.0, 0.3, "Approved", "A", "I")],
        "claim_id string, patient_id string, date_of_service date, charges_amount double, "
        "benefit_amount double, claim_status string, provider_name string, "
        "insurance_company string")
    invoices = spark.createDataFrame([("K1", 0.1), ("K1", 0.2)],
                                     "claim_id string, transaction_value double")
    row = rc.reconcile(claims, invoices).collect()[0]
    assert row.reconciliation_status == "BALANCED"
    assert row.variance == D("0.00")


def test_duplicate_and_null_keys(spark):
    claims = spark.createDataFrame(
        [("K1", D("100.00")), ("K1", D("60.00")), (None, D("10.00"))],
        "claim_id string, benefit_amount decimal(18,2)")
    for c in ("patient_id", "claim_status", "provider_name", "insurance_company"):
        claims = claims.withColumn(c, F.lit(None).cast("string"))
    claims = (claims.withColumn("date_of_service", F.lit(None).cast("date"))
              .withColumn("charges_amount", F.lit(None).cast("decimal(18,2)")))
    invoices = spark.createDataFrame([("K1", D("50.00")), ("K1", D("50.00")), (None, D("10.00"))],
                                     "claim_id string, transaction_value decimal(18,2)")
    got = sorted((r.claim_id or "", r.total_transaction_value, r.reconciliation_status)
                 for r in rc.reconcile(claims, invoices).collect())
    assert got == [("", D("0.00"), "UNDERPAID"), ("K1", D("100.00"), "BALANCED"),
                   ("K1", D("100.00"), "OVERPAID")]


def test_reruns_replace_their_output(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "rec")
    first = core.reconcile_claims(spark, folder, out_dir=out).count()
    again = core.reconcile_claims(spark, folder, out_dir=out).count()
    assert first == again
    rep = str(tmp_path / "report")
    s1 = report.reconciliation_report(spark, folder, out_dir=rep).collect()
    s2 = report.reconciliation_report(spark, folder, out_dir=rep).collect()
    assert s1 == s2
    detail = spark.read.option("header", "true").option("multiLine", "true").csv(
        f"{rep}/report/detail")
    assert detail.count() == first

"""Landing-file jobs against a plain-Python reading of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark.plans import landing as lp
from tallyspark.sources import landing as ld
from tallyspark.sources.landing import AMOUNT_COLUMNS, DATE_COLUMNS, LAYOUTS
from tests.conftest import data_dir

AMOUNT = re.compile(r"-?[0-9]+(\.[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _fields(line):
    return next(csv.reader([line], quotechar='"', doublequote=True, strict=False))


def _amount(v):
    if v == "":
        return True, None
    t = v.strip(" ")
    if not AMOUNT.fullmatch(t):
        return False, None
    q = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return True, q


def _date(v):
    if v == "":
        return True, None
    t = v.strip(" ")
    if not DATE.fullmatch(t):
        return False, None
    try:
        return True, dt.date.fromisoformat(t)
    except ValueError:
        return False, None


def brute(folder):
    rows = pq.read_table(f"{folder}/landing_lines.parquet").to_pylist()
    deliveries = Counter(r["file_name"] for r in rows if r["line_no"] == 1)
    lines = {}
    for r in rows:
        lines[(r["file_name"], r["line_no"])] = r["line"][:-1] if r["line"].endswith("\r") \
            else r["line"]
    files = defaultdict(dict)
    for (f, n), text in lines.items():
        files[f][n] = text
    bad, typed, inventory = [], {"claims": [], "invoices": []}, {}
    for f, by_no in files.items():
        kind = ("claims" if f.startswith("incoming/claims_") else
                "invoices" if f.startswith("incoming/invoices_") else "other")
        data_lines = sum(1 for n, t in by_no.items() if n > 1 and t != "")
        header = _fields(by_no[1]) if 1 in by_no else None
        file_bad = []
        if kind != "other":
            need = LAYOUTS[kind]
            if header is None or any(c not in header for c in need):
                file_bad.append((f, 1, "missing_column"))
            else:
                out = []
                for n in sorted(by_no):
                    t = by_no[n]
                    if n == 1 or t == "":
                        continue
                    vals = _fields(t)
                    if len(vals) != len(header):
                        file_bad.append((f, n, "field_count"))
                        continue
                    rec = dict(zip(header, vals))
                    ok_a = [_amount(rec[c]) for c in AMOUNT_COLUMNS[kind]]
                    if not all(a[0] for a in ok_a):
                        file_bad.append((f, n, "bad_amount"))
                        continue
                    ok_d = [_date(rec[c]) for c in DATE_COLUMNS[kind]]
                    if not all(d[0] for d in ok_d):
                        file_bad.append((f, n, "bad_date"))
                        continue
                    row = []
                    for c in need:
                        if c in AMOUNT_COLUMNS[kind]:
                            row.append(_amount(rec[c])[1])
                        elif c in DATE_COLUMNS[kind]:
                            row.append(_date(rec[c])[1])
                        else:
                            row.append(rec[c] if rec[c] != "" else None)
                    out.append(tuple(row) + (f, n))
                if not file_bad:
                    typed[kind].extend(out)
        bad.extend(file_bad)
        documented = LAYOUTS.get(kind)
        inventory[f] = (f, kind, deliveries[f], data_lines,
                        len(file_bad) if kind != "other" else 0,
                        header == documented if documented else False,
                        sum(1 for h in (header or []) if not documented or h not in documented),
                        kind != "other" and not file_bad)
    return bad, typed, inventory


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = data_dir(request.param)
    return folder, brute(folder)


def test_bad_lines(spark, case):
    folder, (bad, _, _) = case
    got = Counter(tuple(r) for r in lp.validate_landing_files(spark, folder).collect())
    assert got == Counter(bad)


def test_inventory(spark, case):
    folder, (_, _, inventory) = case
    got = {r.file_name: tuple(r) for r in lp.landing_file_inventory(spark, folder).collect()}
    assert got == inventory


@pytest.mark.parametrize("kind", ["claims", "invoices"])
def test_loaded_rows(spark, case, kind, scratch):
    folder, (_, typed, _) = case
    job = lp.scan_claims_csv if kind == "claims" else lp.scan_invoices_csv
    got = Counter(tuple(r) for r in job(spark, folder).collect())
    assert got == Counter(typed[kind])


def test_restart_loads_nothing_twice(spark, tmp_path):
    folder = data_dir("odd")
    state = str(tmp_path / "state")
    first = lp.scan_invoices_csv(spark, folder, state_dir=state).count()
    again = lp.scan_invoices_csv(spark, folder, state_dir=state).count()
    assert first == again > 0


def test_made_up_files_cover_every_rule(spark, tmp_path):
    # Made-up delivered lines: a good claims file, one with each kind of bad
    # line, a header missing a column, an unknown kind of file, a repeated
    # delivery, a quoted field with a comma and a carriage return.
    header = ",".join(LAYOUTS["claims"])
    good = [header + "\r", 'C1,P1,2024-01-02, 10.005 ,5.00,Approved,"Oak, ""East""",Ins', "",
            "C2,P2,2024-01-03,1,1,Denied,Elm,Ins"]
    bad = [header, "C3,P3,2024-01-02,abc,1,Approved,X,Y", "C4,P4,2024-02-30,1,1,Approved,X,Y",
           "C5,P5,2024-01-02,1", "C6,P6,2024-01-02,$1.00,1,Approved,X,Y"]
    missing = ["claim_id,patient_id", "C7,P7"]
    other = ["a,b,c", "1,2,3"]
    rows = []
    for name, lines in (("incoming/claims_good.csv", good), ("incoming/claims_bad.csv", bad),
                        ("incoming/claims_missing.csv", missing), ("misc/other.csv", other)):
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    rows += [("incoming/claims_good.csv", i + 1, line) for i, line in enumerate(good)]
    folder = tmp_path / "made_up"
    folder.mkdir()
    spark.createDataFrame(rows, "file_name string, line_no int, line string").coalesce(1) \
        .write.parquet(str(folder / "landing_lines.parquet"))
    bad_want, typed, inventory = brute(str(folder))
    got_bad = Counter(tuple(r) for r in lp.validate_landing_files(spark, str(folder)).collect())
    assert got_bad == Counter(bad_want)
    assert set(got_bad) == {("incoming/claims_bad.csv", 2, "bad_amount"),
                            ("incoming/claims_bad.csv", 3, "bad_date"),
                            ("incoming/claims_bad.csv", 4, "field_count"),
                            ("incoming/claims_bad.csv", 5, "bad_amount"),
                            ("incoming/claims_missing.csv", 1, "missing_column")}
    got_inv = {r.file_name: tuple(r) for r in lp.landing_file_inventory(
        spark, str(folder)).collect()}
    assert got_inv == inventory
    loaded = Counter(tuple(r) for r in lp.scan_claims_csv(
        spark, str(folder), state_dir=str(tmp_path / "state")).collect())
    assert loaded == Counter(typed["claims"])
    assert {r[6] for r in loaded} == {'Oak, "East"', "Elm"}
    assert {r[3] for r in loaded} == {decimal.Decimal("10.01"), decimal.Decimal("1.00")}


def test_long_quoted_field_and_two_returns(spark):
    field = 'a""b' * 5000
    rows = [("incoming/claims_1_1.csv", 1, "claim_id"), ("incoming/claims_1_1.csv", 2, f'"{field}",x,"","y,z"\r\r')]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    line = ld.distinct_lines(lines).where("line_no = 2").select(ld._unquoted_fields(F.col("line"))).first()[0]
    assert line[:3] == ['a"b' * 5000, "x", ""] and line[3].startswith('y,z')


def test_delivery_of_only_bad_files_runs_twice(spark, scratch):
    header = ",".join(ld.LAYOUTS["claims"])
    rows = [("incoming/claims_1_1.csv", 1, header), ("incoming/claims_1_1.csv", 2, "too,few")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    for _ in range(2):
        assert lp.load_delivered(spark, lines, "claims", f"{scratch}/only-bad").count() == 0


WRITTEN_AMOUNT = re.compile(r"(-?)\$?([0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(\.[0-9]+)?")


def _written_amount(text):
    match = WRITTEN_AMOUNT.fullmatch(text.strip(" "))
    return _amount("".join(part or "" for part in match.groups()).replace(",", "")) if match else (text == "", None)


def _written_date(text):
    for form in ("%Y-%m-%d", "%m/%d/%Y", "%Y%m%d"):
        try:
            day = dt.datetime.strptime(text.strip(" "), form).date()
        except ValueError:
            continue
        if day.strftime(form) == text.strip(" "):
            return True, day
    return text == "", None


def brute_salvage(folder):
    files = defaultdict(dict)
    for r in pq.read_table(f"{folder}/landing_lines.parquet").to_pylist():
        files[r["file_name"]][r["line_no"]] = r["line"].removesuffix("\r")
    rows, faults = {"claims": [], "invoices": []}, Counter()
    for name, by_no in files.items():
        kind = next((k for k in LAYOUTS if name.startswith(f"incoming/{k}_")), None)
        if kind is None:
            continue
        header = _fields(by_no[1]) if 1 in by_no else []
        for n, text in by_no.items():
            if n == 1 or text == "":
                continue
            values = _fields(text)
            if not set(LAYOUTS[kind]) <= set(header):
                faults[name, n, "missing_column"] += 1
            elif len(values) != len(header):
                faults[name, n, "field_count"] += 1
            else:
                row = {"file_name": name, "line_no": n, "bad": []}
                for c in LAYOUTS[kind]:
                    text = values[header.index(c)]
                    read = (_written_amount if c in AMOUNT_COLUMNS[kind] else
                            _written_date if c in DATE_COLUMNS[kind] else lambda t: (True, t or None))
                    good, row[c] = read(text)
                    if not good:
                        row["bad"].append(c)
                        faults[name, n, c] += 1
                rows[kind].append(row)
    totals, lacking = defaultdict(decimal.Decimal), Counter()
    for r in rows["invoices"]:
        totals[r["claim_id"]] += r["transaction_value"] or 0
        lacking[r["claim_id"]] += "transaction_value" in r["bad"]
    want = Counter()
    for r in rows["claims"]:
        known, benefit = r["claim_id"] is not None, r["benefit_amount"]
        total = totals[r["claim_id"]] if known else decimal.Decimal(0)
        variance = None if benefit is None else total - benefit
        status = "UNDERPAID" if variance is None or variance < 0 else "OVERPAID" if variance else "BALANCED"
        want[(*[r[c] for c in LAYOUTS["claims"]], total, variance, status, r["file_name"], r["line_no"],
              lacking[r["claim_id"]] if known else 0)] += 1
    return want, faults


def check_salvage(spark, folder, out):
    want, faults = brute_salvage(folder)
    for _ in range(2):  # the second run finds every file loaded
        assert Counter(tuple(r) for r in lp.salvage_landing_files(spark, folder, out).collect()) == want
    found = Counter()
    for kind in LAYOUTS:
        columns = "file_name string, line_no int, reason string, value string"
        for r in spark.read.schema(columns).parquet(f"{out}/state/salvage_quarantine_{kind}").collect():
            found[r.file_name, r.line_no, r.reason] += 1
    assert found == faults
    return want


def test_salvage_equals_plain_reading(spark, case, tmp_path):
    assert check_salvage(spark, case[0], str(tmp_path / "out"))


def test_salvage_repairs_fields_and_isolates_lines(spark, tmp_path):
    # Made-up delivered lines with one fault each.
    claims = [",".join(LAYOUTS["claims"]), 'C1,P1,01/31/2024,"$1,234.50","-$1,000",Approved,X,Y',
              'C2,P2,20240229,"1234,567","1,234,5",Approved,X,Y', "C3,P3,2024-02-30,$-1,12.5.1,Approved,X,Y",
              "C4,P4,13/01/2024, 7 ,,Approved,X,Y", "C5,too,few", ",P6,2024-01-01,1,0,Approved,X,Y"]
    invoices = [",".join(LAYOUTS["invoices"])]
    amount = LAYOUTS["invoices"].index("transaction_value")
    for claim, value in (("C1", '"$2,000.005"'), ("C1", "abc"), ("C1", ""), ("C4", "7"), ("", "x")):
        fields = [claim if c == "claim_id" else "" for c in LAYOUTS["invoices"]]
        fields[amount] = value
        invoices.append(",".join(fields))
    rows = [(name, i + 1, line) for name, lines in
            (("incoming/claims_a.csv", claims), ("incoming/invoices_a.csv", invoices),
             ("incoming/claims_b.csv", ["claim_id", "C7"]), ("incoming/claims_c.csv", ["claim_id"]))
            for i, line in enumerate(lines)]
    folder = tmp_path / "made_up"
    folder.mkdir()
    (spark.createDataFrame(rows, "file_name string, line_no int, line string").coalesce(1)
     .write.parquet(str(folder / "landing_lines.parquet")))
    want = check_salvage(spark, str(folder), str(tmp_path / "out"))
    by_claim = {r[0]: r for r in want}
    assert set(by_claim) == {"C1", "C2", "C3", "C4", None}
    assert by_claim["C1"][2:5] == (dt.date(2024, 1, 31), decimal.Decimal("1234.50"), decimal.Decimal(-1000))
    assert by_claim["C1"][8] == decimal.Decimal("2000.01") and by_claim["C1"][-1] == 1
    assert by_claim["C2"][2:5] == (dt.date(2024, 2, 29), None, None)
    assert by_claim["C3"][2:5] == (None, None, None)

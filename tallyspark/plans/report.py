"""Report jobs: display-text sections, HTML rows and the whole report run.

The report run reconciles once, writes the reconciliation table and builds
every section from that written table (so the join is not recomputed per
section and a lost executor does not force it either).  Sections are written
as CSV folders with a header; the detail section and the HTML rows are
written sorted by claim_id with NULL last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import reconcile as rc
from tallyspark.operators import report as rp
from tallyspark.operators import summary as sm
from tallyspark.plans.core import reconciled
from tallyspark.plans.storage import output_folder, replace_table
from tallyspark.sources.csv import read_csv, write_csv
from tallyspark.sources.schemas import CLAIMS, INVOICES
from tallyspark.sources.tables import Tables, table_path, typed

SECTION_NAMES = ["summary", "claim_status", "top_providers", "insurers", "detail"]


def report_detail(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the detail table, sorted by claim_id with NULL last, and return it."""
    ordered = reconciled(spark, data_dir).orderBy(F.col("claim_id").asc_nulls_last())
    return replace_table(rp.detail(ordered), output_folder(spark, "report_detail", out_dir))


def report_insight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-provider and insurer tables as display text and HTML rows."""
    return rp.insight_rows(sm.statistics(reconciled(spark, data_dir)))


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    claims = t.claims
    return rp.summary_text(rc.reconcile(claims, t.invoices), claims)


def report_html_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.html_rows(reconciled(spark, data_dir))


def _load(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, schema, multi_line=True)
    return typed(spark.read.parquet(path), schema)


def write_report(rec: DataFrame, claims: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the five sections, and the display rows as HTML, under ``out_dir``; return paths."""
    paths = {}
    ordered = rec.orderBy(F.col("claim_id").asc_nulls_last())
    for name, df in rp.sections(rec, claims).items():
        if name == "detail":
            df = rp.detail(ordered)
        path = f"{out_dir}/{name}"
        write_csv(df, path)
        paths[name] = path
    html_path = f"{out_dir}/detail_html"
    rp.html_rows(ordered).select("html").write.mode("overwrite").text(html_path)
    paths["detail_html"] = html_path
    paths["insights"] = f"{out_dir}/insights"
    write_csv(rp.insight_rows(sm.statistics(rec)).orderBy(F.desc("section"), "position"), paths["insights"])
    return paths


def run_report(spark: SparkSession, claims_path: str, invoices_path: str, out_dir: str,
               fmt: str = "parquet") -> DataFrame:
    """Load, reconcile, write the reconciliation and every report section.

    Returns the executive summary computed from the written reconciliation.
    """
    claims = _load(spark, claims_path, CLAIMS, fmt)
    invoices = _load(spark, invoices_path, INVOICES, fmt)
    rec = replace_table(rc.reconcile(claims, invoices), f"{out_dir}/reconciliation")
    write_report(rec, rec, f"{out_dir}/report")
    return sm.executive_summary(rec)


def reconciliation_report(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """The whole report job over the tables in ``data_dir``."""
    out = output_folder(spark, "reconciliation_report", out_dir)
    return run_report(spark, table_path(data_dir, "claims", spark), table_path(data_dir, "invoices", spark),
                      out)


def report_round_trip(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Write the sections, read each back and count its rows."""
    out = output_folder(spark, "report_round_trip", out_dir)
    rec = replace_table(reconciled(spark, data_dir), f"{out}/reconciliation")
    paths = write_report(rec, rec, f"{out}/report")
    counts = None
    for name in SECTION_NAMES:
        back = (spark.read.option("header", "true").option("escape", '"')
                .option("multiLine", "true").csv(paths[name]))
        part = back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("section"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write claims and invoices as CSV folders and read them back typed.

    Returns the claims read back; the invoices folder is written and read the
    same way (see ``csv_round_trip_tables``).
    """
    return csv_round_trip_tables(spark, data_dir, out_dir)["claims"]


def csv_round_trip_tables(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> dict[str, DataFrame]:
    out = output_folder(spark, "csv_round_trip", out_dir)
    t = Tables(spark, data_dir)
    result = {}
    for name, df, schema in (("claims", t.claims, CLAIMS), ("invoices", t.invoices, INVOICES)):
        path = f"{out}/{name}"
        write_csv(df, path)
        result[name] = read_csv(spark, path, schema, multi_line=True)
    return result

"""Report sections built from a reconciliation table.

The published report has five sections: the executive summary, the documented
claim-status counts, the top providers, the insurer table and the per-claim
detail.  Every section is a DataFrame computed on the executors; only the
small one-row summary ever needs to reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.display import (
    count_text,
    date_text,
    escape_html,
    money,
    pct_text,
    text,
)
from tallyspark.operators.summary import (
    DOCUMENTED_CLAIM_STATUSES,
    claim_status_summary,
    executive_summary,
    insurer_variance,
    one_row,
    top_providers,
)

DETAIL_COLUMNS = [
    "claim_id", "patient_id", "date_of_service", "provider_name", "insurance_company",
    "charges_amount", "benefit_amount", "total_transaction_value", "claim_status",
    "reconciliation_status", "variance",
]
MONEY_COLUMNS = {"charges_amount", "benefit_amount", "total_transaction_value", "variance"}

# Badge class of each documented claim status in the published table.
CLAIM_STATUS_BADGES = {
    "Approved": "status-balanced",
    "Denied": "status-overpaid",
    "Pending": "status-underpaid",
}


def _formatted(c: str) -> F.Column:
    if c in MONEY_COLUMNS:
        return money(c).alias(c)
    if c == "date_of_service":
        return date_text(c).alias(c)
    return text(c).alias(c)


def detail(rec: DataFrame) -> DataFrame:
    """The detail table as text: money with '$' and separators, NULL as ''."""
    return rec.select(*[_formatted(c) for c in DETAIL_COLUMNS])


def summary_text(rec: DataFrame, claims: DataFrame) -> DataFrame:
    """The executive summary and the documented claim-status counts as text."""
    both = one_row(executive_summary(rec), claim_status_summary(claims))
    counts = {"total_claims", "balanced", "overpaid", "underpaid", "approved", "pending",
              "denied"}
    out = []
    for c in ["total_claims", "balanced", "balanced_pct", "overpaid", "overpaid_pct",
              "underpaid", "underpaid_pct", "total_overpaid_amount",
              "total_underpaid_amount", "approved", "pending", "denied"]:
        if c in counts:
            out.append(count_text(c).alias(c))
        elif c.endswith("_pct"):
            out.append(pct_text(c).alias(c))
        else:
            out.append(money(c).alias(c))
    return both.select(*out)


def _badge(css: F.Column, value: F.Column) -> F.Column:
    return F.concat(F.lit('<span class="status-badge '), css, F.lit('">'), value,
                    F.lit("</span>"))


def html_rows(rec: DataFrame) -> DataFrame:
    """One escaped ``<tr>`` per claim with status badges; keeps the raw claim_id."""
    shown = rec.select(F.col("claim_id").alias("_raw_id"),
                       F.col("claim_status").alias("_raw_status"),
                       *[_formatted(c) for c in DETAIL_COLUMNS])
    claim_css = F.lit("")
    for status in reversed(DOCUMENTED_CLAIM_STATUSES):
        claim_css = (F.when(F.col("_raw_status") == status,
                            F.lit(CLAIM_STATUS_BADGES[status])).otherwise(claim_css))
    cells = []
    for c in DETAIL_COLUMNS:
        v = escape_html(F.col(c))
        if c == "claim_status":
            v = _badge(claim_css, v)
        elif c == "reconciliation_status":
            v = _badge(F.concat(F.lit("status-"), F.lower(F.col(c))), v)
        cells.append(F.concat(F.lit("<td>"), v, F.lit("</td>")))
    return shown.select(F.col("_raw_id").alias("claim_id"),
                        F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("html"))


def insight_rows(stats: DataFrame) -> DataFrame:
    """The top providers and the insurer table of ``summary.statistics`` as text and as HTML rows.

    ``position`` is the place in the section, from 1; providers have no average.
    """
    def part(section: str, column: str, name: str, average: F.Column) -> DataFrame:
        rows = stats.select(F.posexplode(column).alias("_at", "_row"))
        return rows.select(F.lit(section).alias("section"), (F.col("_at") + 1).alias("position"),
                           text(F.col(f"_row.{name}")).alias("name"), count_text("_row.count").alias("claims"),
                           money("_row.total_variance").alias("total_variance"), average.alias("average_variance"))

    both = part("providers", "top_providers", "provider_name", F.lit(None).cast("string")).unionByName(
        part("insurers", "insurance_stats", "insurance_company", money("_row.avg_variance")))
    cells = [F.concat(F.lit("<td>"), escape_html(F.col(c)), F.lit("</td>"))
             for c in ("name", "claims", "total_variance", "average_variance")]
    return both.withColumn("html", F.concat(F.lit("<tr>"), *cells[:3], F.coalesce(cells[3], F.lit("")), F.lit("</tr>")))


def claim_status_section(claims: DataFrame) -> DataFrame:
    """Three rows: Approved, Pending and Denied with their exact-match counts."""
    s = claim_status_summary(claims)
    return s.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("claim_status"), F.col(name.lower()).alias("count"))
        for name in DOCUMENTED_CLAIM_STATUSES])).alias("r")).select("r.*")


def sections(rec: DataFrame, claims: DataFrame) -> dict[str, DataFrame]:
    """The five report sections by name."""
    return {
        "summary": executive_summary(rec),
        "claim_status": claim_status_section(claims),
        "top_providers": top_providers(rec),
        "insurers": insurer_variance(rec),
        "detail": detail(rec),
    }

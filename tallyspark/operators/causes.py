"""Why a claim does not balance: known faults and later changes that explain its variance exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.history import latest_changes
from tallyspark.operators.quality import _issues, near_miss_claim_keys
from tallyspark.operators.reconcile import BALANCED, invoice_totals, reconcile
from tallyspark.sources.schemas import INVOICE_CONTENT_COLUMNS

SHOWN = ["claim_id", "benefit_amount", "total_transaction_value", "variance", "reconciliation_status"]


def variance_causes(claims: DataFrame, invoices: DataFrame, updates: DataFrame) -> DataFrame:
    """Every claims row that is not balanced, with the array ``causes`` (possibly empty).

    Transactions are reduced to one row per claim before they meet the claims.
    Whether a single transaction makes up the variance is looked up by claim
    and amount together, so a claim with very many transactions is spread over
    the tasks by their amounts.
    """
    rec = reconcile(claims, invoices).where(F.col("reconciliation_status") != BALANCED).select(SHOWN)
    keyed = invoices.where("claim_id IS NOT NULL")
    once = invoice_totals(keyed.select(*INVOICE_CONTENT_COLUMNS).distinct(), total="_once")
    misspelt = near_miss_claim_keys(invoices, claims).groupBy("claim_id").agg(F.sum("total_value").alias("_misspelt"))
    amounts = (keyed.select("claim_id", F.col("transaction_value").cast("decimal(29,2)").alias("variance")).distinct()
               .withColumn("_one", F.lit(True)))
    joined = (rec.join(latest_changes(updates), "claim_id", "left").join(once, "claim_id", "left")
              .join(misspelt, "claim_id", "left").join(amounts, ["claim_id", "variance"], "left"))
    benefit, total = F.col("benefit_amount"), F.col("total_transaction_value")
    withdrawn = F.coalesce(F.col("last_change") == "DELETE", F.lit(False))
    causes = _issues(
        ("unknown_benefit", benefit.isNull()),
        ("withdrawn", withdrawn),
        ("changed_benefit", ~withdrawn & (F.coalesce("latest_benefit", "benefit_amount") == total)),
        ("no_invoices", F.col("_once").isNull()),
        ("repeated_invoices", F.col("_once") == benefit),
        ("misspelled_key", total + F.col("_misspelt") == benefit),
        ("one_transaction", F.col("_one")),
    )
    return joined.select(*SHOWN, causes.alias("causes"))

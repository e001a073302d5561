"""From the recorded to the corrected variance of each insurer.

Both sides are reduced once: transactions to one row per claim key that holds
the total with and without repeats, and claims to one row per distinct content
with its number of copies.  All four figures then come from a single join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyspark.operators.history import latest_changes
from tallyspark.operators.quality import near_miss_claim_keys
from tallyspark.operators.reconcile import classify
from tallyspark.sources.schemas import (
    CLAIM_COLUMNS,
    INVOICE_CONTENT_COLUMNS,
    RECONCILED_COLUMNS,
    SUM_OF_TOTALS,
    TOTAL,
)

_COPIES = DecimalType(18, 0)


def _copies() -> Column:
    return F.count(F.lit(1)).cast(_COPIES).alias("copies")


def _totals(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per claim key its total as recorded, without repeats, and from misspelled keys."""
    value = F.col("transaction_value")
    per_key = (invoices.where(F.col("claim_id").isNotNull()).groupBy(*INVOICE_CONTENT_COLUMNS).agg(_copies())
               .groupBy("claim_id").agg(F.sum(value * F.col("copies")).alias("recorded"), F.sum(value).alias("once")))
    misspelled = near_miss_claim_keys(per_key.select("claim_id", F.col("once").alias("transaction_value")), claims)
    return (per_key.unionByName(misspelled.select("claim_id", F.col("total_value").alias("misspelled")), allowMissingColumns=True)
            .groupBy("claim_id").agg(*[F.sum(c).alias(c) for c in ("recorded", "once", "misspelled")]))


def correction_steps(claims: DataFrame, invoices: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct claims rows with their copies, totals and latest change."""
    distinct = claims.groupBy(*CLAIM_COLUMNS).agg(_copies())
    joined = (distinct.join(_totals(claims, invoices), "claim_id", "left")
              .join(latest_changes(updates), "claim_id", "left"))
    totals = [F.coalesce(c, F.lit(0)).cast(TOTAL).alias(c) for c in ("recorded", "once", "misspelled")]
    return joined.select(*CLAIM_COLUMNS, "copies", *totals, "latest_status", "latest_benefit",
                         F.coalesce(F.col("last_change") == "DELETE", F.lit(False)).alias("withdrawn"))


def corrected_reconciliation(steps: DataFrame) -> DataFrame:
    """The reconciliation after all corrections, one row per remaining claims row."""
    corrected = steps.where(~F.col("withdrawn")).withColumns({
        "claim_status": F.coalesce("latest_status", "claim_status"),
        "benefit_amount": F.coalesce("latest_benefit", "benefit_amount"),
        "total_transaction_value": (F.col("once") + F.col("misspelled")).cast(TOTAL)})
    return classify(corrected).select(*RECONCILED_COLUMNS)


def variance_bridge(steps: DataFrame) -> DataFrame:
    """Per insurer the recorded variance, the effect of each correction and the corrected variance.

    Takes the rows of ``correction_steps``.  Unknown variances add nothing.
    """
    benefit, once = F.col("benefit_amount"), F.col("once")
    respelled = once + F.col("misspelled")
    figures = {
        "recorded": F.col("copies") * (F.col("recorded") - benefit),
        "distinct": once - benefit,
        "respelled": respelled - benefit,
        "corrected": F.when(~F.col("withdrawn"), respelled - F.coalesce("latest_benefit", "benefit_amount")),
    }
    sums = steps.groupBy("insurance_company").agg(
        *[F.coalesce(F.sum(figure), F.lit(0)).cast(SUM_OF_TOTALS).alias(name) for name, figure in figures.items()])
    shown = {
        "recorded_variance": F.col("recorded"),
        "repeats_effect": F.col("distinct") - F.col("recorded"),
        "misspelled_keys_effect": F.col("respelled") - F.col("distinct"),
        "updates_effect": F.col("corrected") - F.col("respelled"),
        "corrected_variance": F.col("corrected"),
    }
    return sums.select("insurance_company", *[value.cast(SUM_OF_TOTALS).alias(name) for name, value in shown.items()])

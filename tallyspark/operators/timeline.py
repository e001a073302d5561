"""Per-claim timelines: running balances and the first day a claim was overpaid.

A running sum over a claim's transactions is an ordered scan per claim, and
one long-running claim can hold a tenth of all transactions.  Instead of one
window partition per claim, each claim's rows are cut into ordered blocks
(invoice date, then hour of arrival): block sums are combined with a window
over the small per-claim block table to give each block its starting offset,
and the running sum inside a block is a window over that block alone.  Rows
with equal ordering values always share a block, so peers see the same
total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.history import single_row_claims
from tallyspark.operators.reconcile import status_of, zero
from tallyspark.sources.schemas import TOTAL

# Stand-in for a missing invoice date in block keys; later than any real date.
_LAST_DAY = dt.date(9999, 12, 31)


def claim_running_balance(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Running net paid per single-row claim after each transaction, with status.

    The transactions are shuffled once, by block: block sums come from a
    partial aggregate of the transactions, the small per-block table gets
    its starting offsets (a window per claim over blocks) and, by a join
    with the single-row claims, the benefit and the claim filter; joining it
    back on the block key keeps the transactions partitioned by block for
    the running window.
    """
    single = single_row_claims(claims).select("claim_id", "benefit_amount")
    rows = (invoices.where(F.col("claim_id").isNotNull())
            .select("claim_id", "invoice_id", "invoice_date", "received_at",
                    "transaction_value",
                    F.col("invoice_date").isNull().alias("_date_null"),
                    # NULL dates sort last and form one block per claim and hour.
                    F.coalesce("invoice_date", F.lit(_LAST_DAY)).alias("_date_key"),
                    F.date_trunc("hour", "received_at").alias("_hour")))
    block = ["claim_id", "_date_null", "_date_key", "_hour"]
    block_sums = (rows.groupBy(*block)
                  .agg(F.coalesce(F.sum("transaction_value"), zero()).alias("_block_sum")))
    by_claim = (Window.partitionBy("claim_id").orderBy("_date_null", "_date_key", "_hour")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (block_sums.select(
        *block, F.coalesce(F.sum("_block_sum").over(by_claim), zero()).alias("_offset"))
        .join(single, on="claim_id", how="inner"))
    joined = rows.join(offsets, on=block, how="inner")
    within = (Window.partitionBy(*block).orderBy("received_at", "invoice_id")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    running = (F.col("_offset") + F.coalesce(F.sum("transaction_value").over(within), zero())
               ).cast(TOTAL)
    return (joined.withColumn("running_total", running)
            .select("claim_id", "invoice_id", "invoice_date", "received_at", "transaction_value",
                    "running_total",
                    status_of(F.col("running_total"), F.col("benefit_amount"))
                    .alias("status_after")))


def first_overpayment_date(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """First invoice date on which cumulative payments exceeded the benefit.

    Transactions are summed per (claim, day) before anything else (a partial
    aggregate, so the hot claim becomes one row per day), and the ordered
    scan runs over those daily sums.
    """
    single = (single_row_claims(claims).where(F.col("benefit_amount").isNotNull())
              .select("claim_id", "benefit_amount"))
    daily = (invoices.where(F.col("claim_id").isNotNull())
             .groupBy("claim_id", "invoice_date")
             .agg(F.coalesce(F.sum("transaction_value"), zero()).alias("_day"))
             .join(single.select("claim_id"), on="claim_id", how="left_semi"))
    upto = (Window.partitionBy("claim_id").orderBy("invoice_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dated = daily.where(F.col("invoice_date").isNotNull())
    cum = dated.select("claim_id", "invoice_date", F.sum("_day").over(upto).alias("_cum"))
    firsts = (cum.join(single, on="claim_id", how="inner")
              .where(F.col("_cum") > F.col("benefit_amount"))
              .groupBy("claim_id").agg(F.min("invoice_date").alias("first_overpaid_on")))
    finals = daily.groupBy("claim_id").agg(F.sum("_day").alias("_final"))
    return (single.join(firsts, on="claim_id", how="left").join(finals, on="claim_id", how="left")
            .select("claim_id", "benefit_amount", "first_overpaid_on",
                    F.coalesce("_final", zero()).cast(TOTAL).alias("final_total")))

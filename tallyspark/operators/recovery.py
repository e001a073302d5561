"""Overpaid claims for recovery teams, with the transactions that caused the overpayment.

A positive transaction caused the overpayment if the claim's running total was
above the benefit after it and never fell back later.  That needs the lowest
running total from each transaction on.  A long-running claim can hold a tenth
of all transactions, so each claim's transactions are cut into ordered blocks
(invoice date, then hour of arrival): a block's own lowest total is found inside
it, and the small table of blocks says where the block starts and how low the
later ones get.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.reconcile import overpaid, zero
from tallyspark.operators.synth import range_partitioned, running_offset

_LAST_DAY = dt.date(9999, 12, 31)
ENTRY_COLUMNS = ["queue_rank", "claim_id", "provider_name", "insurance_company", "benefit_amount", "recoverable_amount"]


def ranked_entries(rec: DataFrame, partitions: int = 200) -> DataFrame:
    """Overpaid rows with ``queue_rank``: 1 and the number of rows with a larger amount.

    Amounts are counted first, so that equal ones take one row, and their order
    comes from range partitions and the row counts before each.
    """
    entries = overpaid(rec).withColumnRenamed("variance", "recoverable_amount")
    order = [F.desc("recoverable_amount")]
    amounts = entries.groupBy("recoverable_amount").agg(F.count(F.lit(1)).alias("_rows"))
    before = running_offset(range_partitioned(amounts, order, partitions), order, "_rows", "_before")
    ranks = before.select("recoverable_amount", (F.col("_before") + 1).alias("queue_rank"))
    return entries.join(ranks, "recoverable_amount").select(ENTRY_COLUMNS)


def _lowest_from_here(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Positive transactions of ``claims`` (claim_id, benefit_amount) with the lowest running total from each on.

    One row for each transaction and benefit.
    """
    rows = (invoices.join(claims.select("claim_id").distinct(), "claim_id", "left_semi")
            .select("claim_id", "invoice_id", "invoice_date", "received_at", "transaction_value",
                    F.coalesce("transaction_value", zero()).alias("_value"),
                    F.coalesce("invoice_date", F.lit(_LAST_DAY)).alias("_day"),
                    F.col("invoice_date").isNull().alias("_undated"),
                    F.date_trunc("hour", "received_at").alias("_hour")))
    block = ["claim_id", "_day", "_undated", "_hour"]
    inside = Window.partitionBy(*block).orderBy("received_at", "invoice_id", "_value")
    running = rows.select("*", F.sum("_value").over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("_sum"),
                          F.row_number().over(inside).alias("_at"))
    onward = Window.partitionBy(*block).orderBy(F.desc("_at"))
    running = running.withColumn("_low", F.min("_sum").over(onward.rowsBetween(Window.unboundedPreceding, 0)))
    by_claim = Window.partitionBy("claim_id").orderBy("_day", "_undated", "_hour")
    # A frame that ends at the last row is computed anew for each row; from the last block backwards it only grows.
    backwards = Window.partitionBy("claim_id").orderBy(F.desc("_day"), F.desc("_undated"), F.desc("_hour"))
    blocks = (running.groupBy(*block).agg(F.sum("_value").alias("_total"), F.min("_sum").alias("_lowest"))
              .withColumn("_start", F.coalesce(F.sum("_total").over(by_claim.rowsBetween(Window.unboundedPreceding, -1)), zero()))
              .withColumn("_later", F.min(F.col("_start") + F.col("_lowest")).over(backwards.rowsBetween(Window.unboundedPreceding, -1)))
              # The claim's benefits join the small table, so a hot claim's transactions stay in their blocks.
              .join(claims, "claim_id"))
    return (running.where("_value > 0").join(blocks.select(*block, "benefit_amount", "_start", "_later"), block)
            .withColumn("_lowest_from_here", F.least(F.col("_start") + F.col("_low"), "_later")))


def overpaying_transactions(entries: DataFrame, invoices: DataFrame) -> DataFrame:
    """Transactions after which a claim's running total stayed above its benefit.

    Returns ``claim_id``, ``benefit_amount``, ``invoice_id``, ``invoice_date``
    and ``transaction_value``, once for each distinct benefit of a claim.
    Transactions count in the order of invoice date (NULL last), arrival, id
    and value.
    """
    keys = entries.select("claim_id", "benefit_amount").distinct()
    return (_lowest_from_here(keys, invoices).where(F.col("_lowest_from_here") > F.col("benefit_amount"))
            .select("claim_id", "benefit_amount", "invoice_id", "invoice_date", "transaction_value"))


def recovery_queue(entries: DataFrame, causes: DataFrame) -> DataFrame:
    """Each entry with each of its causing transactions; once with NULLs where it has none.

    An entry can lack one only if its benefit is negative.  All others hold at
    least one, so the search for missing ones reads the few negative entries.
    """
    shown = [*ENTRY_COLUMNS, "invoice_id", "invoice_date", "transaction_value"]
    key = ["claim_id", "benefit_amount"]
    negative = entries.where("benefit_amount < 0 OR claim_id IS NULL")
    alone = negative.join(causes.where("benefit_amount < 0").select(*key).distinct(), key, "left_anti")
    return entries.join(causes, key).select(shown).unionByName(alone.select(ENTRY_COLUMNS), allowMissingColumns=True)

"""Reconcile claims against the net of their invoice transactions.

The plan is: aggregate invoices to one total per claim key (partial
aggregation on the map side, so a claim holding a tenth of all transactions
shrinks to one row per task before the shuffle), left-join the totals to the
claims on exact key equality, fill claims without invoices with 0.00 and
classify.  Aggregating before the join keeps repeated claim rows from
multiplying invoice amounts and keeps the join input one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.hot_keys import join_per_key
from tallyspark.sources.schemas import (
    CLAIM_COLUMNS,
    CLAIMS,
    MONEY,
    RECONCILED_COLUMNS,
    TOTAL,
)

BALANCED = "BALANCED"
OVERPAID = "OVERPAID"
UNDERPAID = "UNDERPAID"
STATUSES = (BALANCED, OVERPAID, UNDERPAID)


def zero(dtype=TOTAL) -> Column:
    return F.lit(0).cast(dtype)


def invoice_totals(invoices: DataFrame, key: str = "claim_id",
                   amount: str = "transaction_value",
                   total: str = "total_transaction_value") -> DataFrame:
    """Net amount per key: sum of non-null amounts, 0.00 when all are NULL.

    Every row counts, repeats included; NULL keys form one group.  Amounts are
    cast to ``decimal(18,2)`` first so that callers passing doubles still get
    exact, order-independent sums.
    """
    return (invoices
            .groupBy(key)
            .agg(F.coalesce(F.sum(F.col(amount).cast(MONEY)), zero()).alias(total)))


def claims_with_totals(claims: DataFrame, invoices: DataFrame,
                       key: str = "claim_id") -> DataFrame:
    """Each claims row with the invoice total of its key, 0.00 when none.

    A plain equi-join: NULL keys and keys differing in case or spacing match
    nothing.  Each copy of a repeated claim key receives the full total.
    """
    totals = invoice_totals(invoices.select(key, "transaction_value"), key=key)
    joined = claims.join(totals, on=key, how="left")
    return joined.select(
        *[F.col(f"`{c}`") for c in claims.columns],
        F.coalesce(F.col("total_transaction_value"), zero())
        .alias("total_transaction_value"))


def status_of(total: Column, benefit: Column) -> Column:
    """BALANCED when equal, OVERPAID when greater, otherwise UNDERPAID.

    A NULL benefit fails both comparisons and so is UNDERPAID.
    """
    return (F.when(total == benefit, F.lit(BALANCED))
            .when(total > benefit, F.lit(OVERPAID))
            .otherwise(F.lit(UNDERPAID)))


def classify(with_totals: DataFrame, total: str = "total_transaction_value",
             benefit: str = "benefit_amount") -> DataFrame:
    """Add the signed ``variance`` (total - benefit) and the status label."""
    t, b = F.col(total), F.col(benefit)
    return with_totals.select(
        "*",
        (t - b).alias("variance"),
        status_of(t, b).alias("reconciliation_status"))


def reconcile(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per claims row: its columns, then total, variance and status.

    The eight claim columns are cast to their declared types, so a benefit
    passed as a double is compared as an exact decimal too.  Further columns
    follow them unchanged, apart from earlier results, which are replaced.
    """
    further = [c for c in claims.columns if c not in RECONCILED_COLUMNS]
    typed_claims = claims.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLAIMS.fields],
                                 *[F.col(f"`{c}`") for c in further])
    results = [c for c in RECONCILED_COLUMNS if c not in CLAIM_COLUMNS]
    return classify(claims_with_totals(typed_claims, invoices)).select(*[F.col(f"`{c}`") for c in typed_claims.columns + results])


def overpaid(rec: DataFrame) -> DataFrame:
    return rec.where(F.col("reconciliation_status") == OVERPAID)


def underpaid(rec: DataFrame) -> DataFrame:
    return rec.where(F.col("reconciliation_status") == UNDERPAID)


def claims_without_invoices(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Claims rows whose key no invoice row carries (NULL keys included).

    A left anti join against the distinct invoice keys; a claim whose
    invoices all have NULL amounts still has invoices and is not listed.
    """
    keys = invoices.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
    alone = claims.join(keys, on="claim_id", how="left_anti")
    benefit = F.col("benefit_amount")
    return alone.select(
        "claim_id", "patient_id", "benefit_amount",
        F.when(benefit == 0, F.lit(BALANCED)).otherwise(F.lit(UNDERPAID))
        .alias("reconciliation_status"))


def orphan_invoices(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice rows left out of reconciliation, with the reason.

    ``null_claim_id`` for a NULL key, ``unknown_claim`` for a key equal to no
    claim key.  Unknown keys are found among the distinct invoice keys first;
    the transactions are then matched against that (usually small) set, and
    those of frequent keys are not shuffled.
    """
    keys = claims.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
    unknown_keys = (invoices.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
                    .join(keys, on="claim_id", how="left_anti")
                    .withColumn("_unknown", F.lit(True)))
    unknown = (join_per_key(invoices, unknown_keys, "claim_id").where("_unknown")
               .withColumn("reason", F.lit("unknown_claim")))
    nulls = (invoices.where(F.col("claim_id").isNull())
             .withColumn("reason", F.lit("null_claim_id")))
    cols = invoices.columns + ["reason"]
    return unknown.select(*cols).unionByName(nulls.select(*cols))

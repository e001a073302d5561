"""Re-adjudication: apply the claim update feed, version history, diffs.

The feed is reduced to one row per claim with ``max_by`` aggregates ordered
by ``(changed_at, update_id)``: the last change type and the latest non-null
status and benefit.  These aggregates are order-insensitive and partially
aggregated per task, so updates may arrive in any order, be delivered twice,
or pile up on one long-running claim without changing the result or
gathering in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.reconcile import classify, claims_with_totals, invoice_totals, zero
from tallyspark.sources.schemas import CLAIM_COLUMNS, RECONCILED_COLUMNS


def _order() -> Column:
    return F.struct(F.col("changed_at"), F.col("update_id"))


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per claim_id: last change type and latest non-null new status and benefit."""
    return finish_changes(reduce_changes(updates))


def reduce_changes(updates: DataFrame, *by: str) -> DataFrame:
    """Mergeable state per claim (and per ``by``): the latest change and latest non-null values.

    Each field is the maximum of a struct led by ``(changed_at, update_id)``,
    so states of separate batches combine with ``merge_changes`` in any order
    and a re-delivered update leaves the state as it was.
    """
    status, benefit = F.col("new_claim_status"), F.col("new_benefit_amount")
    return (updates.groupBy("claim_id", *by)
            .agg(F.max(F.struct("changed_at", "update_id", "change_type")).alias("_change"),
                 F.max(F.when(status.isNotNull(),
                              F.struct("changed_at", "update_id", status.alias("value"))))
                 .alias("_status"),
                 F.max(F.when(benefit.isNotNull(),
                              F.struct("changed_at", "update_id", benefit.alias("value"))))
                 .alias("_benefit")))


def merge_changes(*states: DataFrame) -> DataFrame:
    """Combine reduced states; the result equals reducing all updates at once."""
    both = states[0]
    for s in states[1:]:
        both = both.unionByName(s)
    return both.groupBy("claim_id").agg(F.max("_change").alias("_change"),
                                        F.max("_status").alias("_status"),
                                        F.max("_benefit").alias("_benefit"))


def finish_changes(state: DataFrame) -> DataFrame:
    return state.select("claim_id", F.col("_change.change_type").alias("last_change"),
                        F.col("_status.value").alias("latest_status"),
                        F.col("_benefit.value").alias("latest_benefit"))


def apply_latest(claims: DataFrame, latest: DataFrame) -> DataFrame:
    """Claims after the reduced changes: withdrawn claims removed, fields replaced."""
    j = claims.select(*CLAIM_COLUMNS).join(latest, on="claim_id", how="left")
    kept = j.where(F.col("last_change").isNull() | (F.col("last_change") != "DELETE"))
    return kept.select(*[
        F.coalesce("latest_status", "claim_status").alias("claim_status") if c == "claim_status"
        else F.coalesce("latest_benefit", "benefit_amount").alias("benefit_amount")
        if c == "benefit_amount" else F.col(c)
        for c in CLAIM_COLUMNS])


def apply_claim_updates(claims: DataFrame, updates: DataFrame) -> DataFrame:
    return apply_latest(claims, latest_changes(updates))


def reconcile_after_updates(claims: DataFrame, updates: DataFrame,
                            invoices: DataFrame) -> DataFrame:
    updated = apply_claim_updates(claims, updates)
    return classify(claims_with_totals(updated, invoices)).select(*RECONCILED_COLUMNS)


def reconcile_as_of(claims: DataFrame, updates: DataFrame, invoices: DataFrame,
                    as_of: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Reconciliation using only invoices received and updates made by ``as_of``.

    The moment is read as wall-clock time, as the tables' timestamps are,
    whatever the session's zone.
    """
    t = F.lit(as_of.isoformat(sep=" ")).cast("timestamp")
    rec = reconcile_after_updates(claims, updates.where(F.col("changed_at") <= t),
                                  invoices.where(F.col("received_at") <= t))
    return rec.withColumn("as_of", t)


def single_row_claims(claims: DataFrame) -> DataFrame:
    """Claims rows whose claim_id occurs in exactly one row.

    Rows are counted where they are gathered, so the claims are shuffled once
    and not joined with themselves.
    """
    rows = F.count(F.lit(1)).over(Window.partitionBy("claim_id"))
    return claims.where(F.col("claim_id").isNotNull()).withColumn("_rows", rows).where("_rows = 1").drop("_rows")


def reconciliation_diff(claims: DataFrame, updates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Single-row claims whose outcome changes, or which are removed, after updates.

    Before and after come from one join of the claim with its invoice total
    and its reduced changes, so nothing is reconciled twice.
    """
    single = single_row_claims(claims.select(*CLAIM_COLUMNS))
    totals = invoice_totals(invoices.select("claim_id", "transaction_value"))
    j = (single.join(totals, on="claim_id", how="left")
         .join(latest_changes(updates), on="claim_id", how="left"))
    total = F.coalesce("total_transaction_value", zero())
    before_b = F.col("benefit_amount")
    after_b = F.coalesce("latest_benefit", "benefit_amount")
    removed = F.coalesce(F.col("last_change") == "DELETE", F.lit(False))

    def status(b):
        return (F.when(total == b, F.lit("BALANCED")).when(total > b, F.lit("OVERPAID"))
                .otherwise(F.lit("UNDERPAID")))

    out = j.select(
        "claim_id",
        status(before_b).alias("status_before"),
        F.when(~removed, status(after_b)).alias("status_after"),
        (total - before_b).alias("variance_before"),
        F.when(~removed, total - after_b).alias("variance_after"),
        removed.alias("removed"))
    changed = (F.col("removed")
               | ~F.col("status_before").eqNullSafe(F.col("status_after"))
               | ~F.col("variance_before").eqNullSafe(F.col("variance_after")))
    return out.where(changed)


def claim_history_versions(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """Version 0 (the claim row) and one version per update, with validity intervals.

    Values carry forward (``last(..., ignorenulls)``) along each claim's
    ordered updates; only single-row claims have a well-defined history.  A
    claim's updates are cut into blocks by day of change, so a claim with a
    large share of the feed is spread over many window partitions; a window
    over the small per-claim block table supplies each block's starting
    version number, the next block's first change and the values carried in
    from earlier blocks.  Only the updates pass through windows.  The claims
    meet them in one join, where a claim's first update also gives version 0.
    """
    single = single_row_claims(claims.select("claim_id", "claim_status", "benefit_amount"))
    is_update = F.col("change_type") == "UPDATE"
    rows = updates.select(
        "claim_id", F.to_date("changed_at").alias("_day"), F.col("changed_at").alias("valid_from"), "update_id",
        F.when(is_update, F.col("new_claim_status")).alias("_status"),
        F.when(is_update, F.col("new_benefit_amount")).alias("_benefit"),
        (F.col("change_type") == "DELETE").alias("is_deleted"))
    block = ["claim_id", "_day"]
    w_in = Window.partitionBy(*block).orderBy("valid_from", "update_id")
    upto = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = rows.select(
        *block, "valid_from", "is_deleted",
        F.row_number().over(w_in).alias("_rn"),
        F.lead("valid_from").over(w_in).alias("_next_in"),
        F.last("_status", ignorenulls=True).over(upto).alias("_status_in"),
        F.last("_benefit", ignorenulls=True).over(upto).alias("_benefit_in"))
    order = F.struct("valid_from", "update_id")
    blocks = rows.groupBy(*block).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("valid_from").alias("_first_from"),
        F.max_by("_status", F.when(F.col("_status").isNotNull(), order)).alias("_last_status"),
        F.max_by("_benefit", F.when(F.col("_benefit").isNotNull(), order)).alias("_last_benefit"))
    w_b = Window.partitionBy("claim_id").orderBy("_day")
    before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.select(
        *block,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.lead("_first_from").over(w_b).alias("_next_block"),
        F.last("_last_status", ignorenulls=True).over(before).alias("_status_before"),
        F.last("_last_benefit", ignorenulls=True).over(before).alias("_benefit_before"))
    changes = inner.join(stitched, on=block).select(
        "claim_id", (F.col("_offset") + F.col("_rn")).cast("int").alias("_version"), "valid_from",
        F.coalesce("_next_in", "_next_block").alias("_valid_to"),
        F.coalesce("_status_in", "_status_before").alias("_status"),
        F.coalesce("_benefit_in", "_benefit_before").alias("_benefit"), "is_deleted")
    original = F.struct(
        F.lit(0).alias("version"), F.lit(None).cast("timestamp").alias("valid_from"), F.col("valid_from").alias("valid_to"),
        "claim_status", "benefit_amount", F.lit(False).alias("is_deleted"))
    changed = F.struct(
        F.col("_version").alias("version"), "valid_from", F.col("_valid_to").alias("valid_to"),
        F.coalesce("_status", "claim_status").alias("claim_status"),
        F.coalesce("_benefit", "benefit_amount").alias("benefit_amount"), "is_deleted")
    versions = (F.when(F.col("_version").isNull(), F.array(original))
                .when(F.col("_version") == 1, F.array(original, changed)).otherwise(F.array(changed)))
    return single.join(changes, on="claim_id", how="left").select("claim_id", F.inline(versions))


def status_transitions(updates: DataFrame) -> DataFrame:
    """Counts of (previous status, new status) pairs along each claim's feed.

    The previous status is found inside day blocks of each claim's feed; the
    first change of a block takes the last status of the claim's preceding
    block, from a window over the small block table.
    """
    rows = (updates.where(F.col("new_claim_status").isNotNull())
            .select("claim_id", "changed_at", "update_id", "new_claim_status",
                    F.to_date("changed_at").alias("_day")))
    w_in = Window.partitionBy("claim_id", "_day").orderBy("changed_at", "update_id")
    inner = rows.select("claim_id", "_day", "new_claim_status",
                        F.lag("new_claim_status").over(w_in).alias("_prev_in"),
                        (F.row_number().over(w_in) == 1).alias("_first"))
    blocks = rows.groupBy("claim_id", "_day").agg(
        F.max_by("new_claim_status", F.struct("changed_at", "update_id")).alias("_last"))
    w_b = Window.partitionBy("claim_id").orderBy("_day")
    stitched = blocks.select("claim_id", "_day", F.lag("_last").over(w_b).alias("_prev_block"))
    steps = inner.join(stitched, on=["claim_id", "_day"]).select(
        F.when(F.col("_first"), F.col("_prev_block")).otherwise(F.col("_prev_in"))
        .alias("from_status"),
        F.col("new_claim_status").alias("to_status"))
    return steps.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))

"""Settle overpaid against underpaid claims of one provider and insurer, oldest first.

Laid end to end in the order of settlement, the amounts of each side cover a
line from 0 to the side's total.  Wherever an overpaid and an underpaid claim
cover the same stretch, that stretch is the offset between them, so each
stretch between two neighbouring ends is one offset.  Finding it needs running
sums and the next end of either side.  One provider and insurer may hold a large
share of all claims, so rows lie in range partitions, and a small table with one
row per partition and pair carries sums and next ends across.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.history import single_row_claims
from tallyspark.operators.reconcile import BALANCED, OVERPAID
from tallyspark.operators.synth import range_partitioned
from tallyspark.sources.schemas import SUM_OF_TOTALS, VARIANCE

PAIR = ["provider_name", "insurance_company"]
_EARLIER = (Window.unboundedPreceding, -1)
_SO_FAR = (Window.unboundedPreceding, 0)


def open_amounts(rec: DataFrame) -> DataFrame:
    """What each claim of ``rec`` owes (``owes`` true) or is owed, for claim_ids of a single row."""
    known = F.lit(True)
    for column in [*PAIR, "variance"]:
        known = known & F.col(column).isNotNull()
    return (single_row_claims(rec).where(known & (F.col("reconciliation_status") != BALANCED))
            .select(*PAIR, "claim_id", "date_of_service", (F.col("reconciliation_status") == OVERPAID).alias("owes"),
                    F.abs("variance").cast(VARIANCE).alias("amount")))


def _ends(amounts: DataFrame, partitions: int) -> DataFrame:
    """Where each claim's stretch ends on the line of its side."""
    side, order = [*PAIR, "owes"], [F.asc_nulls_last("date_of_service"), F.asc("claim_id")]
    rows = range_partitioned(amounts, [*map(F.col, side), *order], partitions)
    inside = Window.partitionBy(*side, "_part").orderBy(*order).rowsBetween(*_SO_FAR)
    before = Window.partitionBy(*side).orderBy("_part").rowsBetween(*_EARLIER)
    starts = (rows.groupBy(*side, "_part").agg(F.sum("amount").alias("_total"))
              .select(*side, "_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")))
    return (rows.withColumn("_within", F.sum("amount").over(inside)).join(starts, [*side, "_part"])
            .select(*side, "claim_id", (F.col("_start") + F.col("_within")).cast(SUM_OF_TOTALS).alias("end")))


def offsets(amounts: DataFrame, partitions: int = 200) -> DataFrame:
    """One row for each overpaid and underpaid claim that settle a part of each other.

    Takes the rows of ``open_amounts``.  Claims settle in the order of service
    date (NULL last) and claim_id.  Pairs with one side only have no rows.
    """
    ends = _ends(amounts, partitions).select(
        *PAIR, "end", "owes", F.when(F.col("owes"), F.col("claim_id")).alias("overpaid_claim_id"),
        F.when(~F.col("owes"), F.col("claim_id")).alias("underpaid_claim_id"))
    rows = range_partitioned(ends, [*map(F.col, PAIR), F.col("end")], partitions)
    claims = ["overpaid_claim_id", "underpaid_claim_id"]

    inside = Window.partitionBy(*PAIR, "_part")
    onward = inside.orderBy(F.desc("end"), F.desc("owes")).rowsBetween(*_SO_FAR)
    rows = rows.select(*PAIR, "_part", "end", F.lag("end").over(inside.orderBy("end", "owes")).alias("_previous"),
                       *[F.last(c, ignorenulls=True).over(onward).alias(c) for c in claims])

    parts = Window.partitionBy(*PAIR)
    later = parts.orderBy(F.desc("_part")).rowsBetween(*_EARLIER)
    # The first row of a partition already knows the next claim of either side in it.
    carried = (rows.groupBy(*PAIR, "_part")
               .agg(F.max("end").alias("_last"), *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("end"))).alias(c) for c in claims])
               .select(*PAIR, "_part", F.lag("_last").over(parts.orderBy("_part")).alias("_before"),
                       *[F.last(c, ignorenulls=True).over(later).alias(f"_{c}") for c in claims]))
    amount = F.col("end") - F.coalesce("_previous", "_before", F.lit(0).cast(SUM_OF_TOTALS))
    return (rows.join(carried, [*PAIR, "_part"])
            .select(*PAIR, *[F.coalesce(c, f"_{c}").alias(c) for c in claims], amount.cast(VARIANCE).alias("amount"))
            .where("amount > 0 AND overpaid_claim_id IS NOT NULL AND underpaid_claim_id IS NOT NULL"))


def left_open(amounts: DataFrame, settled: DataFrame) -> DataFrame:
    """``amounts`` with what each claim still owes or is owed after the offsets."""
    used = (settled.select(F.explode(F.array("overpaid_claim_id", "underpaid_claim_id")).alias("claim_id"), "amount")
            .groupBy("claim_id").agg(F.sum("amount").alias("_used")))
    return (amounts.join(used, "claim_id", "left")
            .select(*amounts.columns, (F.col("amount") - F.coalesce("_used", F.lit(0))).cast(VARIANCE).alias("remaining")))

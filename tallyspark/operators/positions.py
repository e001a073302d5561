"""How the reconciliation stood at every month end.

Invoices and re-adjudications are reduced to one row per claim and month, and
one sweep over these gives the claim's total and benefit from each change on.
A claims row adds to a month's figures where a state begins and takes away where
it ends; running sums over the calendar then give every month end.  So each
table is read once, whatever the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.history import reduce_changes
from tallyspark.operators.reconcile import BALANCED, OVERPAID, UNDERPAID, status_of, zero
from tallyspark.sources.schemas import SUM_OF_TOTALS, TOTAL

COUNTS = ["claims", "balanced", "overpaid", "underpaid"]
AMOUNTS = ["total_overpaid_amount", "total_underpaid_amount"]


def _month(when: str) -> Column:
    return F.trunc(F.col(when).cast("date"), "month")


def _claim_states(updates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per claim_id the array ``states`` (month, total, last_change, new_benefit), in order of months."""
    paid = (invoices.where("claim_id IS NOT NULL").groupBy("claim_id", _month("received_at").alias("month"))
            .agg(F.sum("transaction_value").alias("paid")))
    changed = (updates.withColumn("month", _month("changed_at")))
    changed = reduce_changes(changed, "month").drop("_status")
    both = (paid.unionByName(changed, allowMissingColumns=True).groupBy("claim_id", "month")
            .agg(F.sum("paid").alias("paid"), F.max("_change").alias("_change"), F.max("_benefit").alias("_benefit")))
    upto = Window.partitionBy("claim_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    state = F.struct("month", F.coalesce(F.sum("paid").over(upto), zero()).cast(TOTAL).alias("total"),
                     F.max("_change").over(upto)["change_type"].alias("last_change"),
                     F.max("_benefit").over(upto)["value"].alias("new_benefit"))
    # A claim has one state per calendar month at most, which bounds the array.
    return (both.select("claim_id", state.alias("state")).groupBy("claim_id")
            .agg(F.array_sort(F.collect_list("state")).alias("states")))


def month_end_positions(claims: DataFrame, updates: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per calendar month: claims, their reconciliation statuses and amounts as known at its end.

    Months run from the earliest service to the latest date in any table.  A
    claim counts from the month of its service on, or from the first month if
    it has no date.
    """
    span = (claims.agg(F.min("date_of_service").alias("first"), F.max("date_of_service").alias("last_service"))
            .crossJoin(invoices.agg(F.max(F.col("received_at").cast("date")).alias("last_receipt")))  # one row each
            .crossJoin(updates.agg(F.max(F.col("changed_at").cast("date")).alias("last_change")))
            .where("first IS NOT NULL")
            .select(F.trunc("first", "month").alias("first"),
                    F.trunc(F.greatest("last_service", "last_receipt", "last_change"), "month").alias("last")))
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))

    start = F.coalesce(_month("date_of_service"), F.lit("0001-01-01").cast("date"))
    unchanged = F.struct(F.col("_start").alias("month"), zero().alias("total"), F.lit(None).cast("string").alias("last_change"),
                         F.lit(None).cast("decimal(18,2)").alias("new_benefit"))
    # The state at the service month is the last one up to it; later ones follow.
    states = F.coalesce("states", F.array().cast("array<struct<month:date,total:decimal(28,2),last_change:string,new_benefit:decimal(18,2)>>"))
    earlier = F.filter(states, lambda s: s["month"] <= F.col("_start"))
    first = F.coalesce(F.element_at(earlier, F.when(F.size(earlier) > 0, -1)), unchanged)
    first = F.struct(F.col("_start").alias("month"), *[first[name].alias(name) for name in ("total", "last_change", "new_benefit")])
    own = (claims.select("claim_id", "benefit_amount", start.alias("_start"))
           .join(_claim_states(updates, invoices), "claim_id", "left")
           .select("benefit_amount", F.concat(F.array(first), F.filter(states, lambda s: s["month"] > F.col("_start"))).alias("states"))
           .select("benefit_amount", "states", F.posexplode("states").alias("_at", "state"))
           .where("state.last_change IS NULL OR state.last_change <> 'DELETE'")
           .select("state.month", F.try_element_at("states", F.col("_at") + 2)["month"].alias("until"), "state.total",
                   F.coalesce("state.new_benefit", "benefit_amount").alias("benefit")))
    status, variance = status_of(F.col("total"), F.col("benefit")), F.col("total") - F.col("benefit")
    figures = own.select("month", "until", F.lit(1).alias("claims"),
                         *[(status == one).cast("int").alias(one.lower()) for one in (BALANCED, OVERPAID, UNDERPAID)],
                         F.when(status == OVERPAID, variance).alias(AMOUNTS[0]),
                         F.when(status == UNDERPAID, -variance).alias(AMOUNTS[1]))
    names = [*COUNTS, *AMOUNTS]
    steps = F.array(F.struct("month", *names), F.struct(F.col("until").alias("month"), *[(-F.col(one)).alias(one) for one in names]))
    changes = (figures.select(F.inline(steps)).where("month IS NOT NULL").groupBy("month")
               .agg(*[F.sum(one).alias(one) for one in names]))
    # One row per month and no more, so a single task orders them.
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    summed = (changes.unionByName(calendar.withColumn("_shown", F.lit(True)), allowMissingColumns=True)
              .groupBy("month").agg(F.max("_shown").alias("_shown"), *[F.max(one).alias(one) for one in names])
              .select("month", "_shown", *[F.coalesce(F.sum(one).over(upto), F.lit(0)).alias(one) for one in names]))
    return summed.where("_shown").select("month", *[F.col(one).cast("bigint").alias(one) for one in COUNTS],
                                         F.col(AMOUNTS[0]).cast(SUM_OF_TOTALS).alias(AMOUNTS[0]),
                                         F.abs(AMOUNTS[1]).cast(SUM_OF_TOTALS).alias(AMOUNTS[1]))

"""What is still to be invoiced for services already given, from how earlier invoices came in.

For every number of days after the service, the receipts of that day are put in
relation to the benefits of all claims old enough to have reached it.  A claim's
outstanding part is its benefit times the sum of these rates over the days it has
yet to reach.  Claims with very many transactions don't follow that course: they
go on at their own recent pace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.sources.schemas import SUM_OF_TOTALS

#: Transactions that make a claim a long-running one, and the days over which its pace is taken and carried on.
LONG_RUNNING, PACE_DAYS = 100, 90


def outstanding_payments(claims: DataFrame, invoices: DataFrame, as_of: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """Per insurer and service month: claims, paid so far and the amount expected from ``as_of`` on.

    Invoices received at or after ``as_of`` are not used.  Claims without a
    benefit add nothing to the estimate.
    """
    day = F.lit(as_of.isoformat()).cast("date")
    given = claims.where(F.col("date_of_service") < day).select(
        "claim_id", "date_of_service", "insurance_company", F.coalesce("benefit_amount", F.lit(0)).alias("benefit"))
    daily = (invoices.where(F.col("claim_id").isNotNull() & (F.col("received_at").cast("date") < day))
             .groupBy("claim_id", F.col("received_at").cast("date").alias("received_on"))
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("transaction_value").alias("paid")))
    # One row per claim and day of receipt at most: a claim's own days bound its group.
    per_claim = daily.groupBy("claim_id").agg(
        F.sum("paid").alias("paid"), (F.sum("rows") > LONG_RUNNING).alias("long_running"),
        F.sum(F.when(F.col("received_on") >= F.date_sub(day, PACE_DAYS), F.col("paid"))).alias("recent"))
    known = (given.join(per_claim, "claim_id", "left").withColumn("long_running", F.coalesce("long_running", F.lit(False)))
             .groupBy("insurance_company", "date_of_service")
             .agg(F.count(F.lit(1)).alias("claims"), F.sum("paid").alias("paid"),
                  F.sum(F.when(~F.col("long_running"), F.col("benefit"))).alias("benefit"),
                  F.sum(F.when(F.col("long_running"), F.col("recent"))).alias("going_on")))

    usual = per_claim.where("NOT long_running").select("claim_id")
    receipts = (daily.join(usual, "claim_id", "left_semi").join(given.select("claim_id", "date_of_service"), "claim_id")
                .groupBy(F.greatest(F.datediff("received_on", "date_of_service"), F.lit(0)).alias("age"))
                .agg(F.sum("paid").alias("received")))
    # From here on there is one row for each day, whatever the size of the tables.
    reached = known.groupBy((F.datediff(day, "date_of_service") - 1).alias("age")).agg(F.sum("benefit").alias("benefit"))
    onward = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, 0)
    rates = (reached.join(receipts, "age", "full").select("age", "received", F.sum("benefit").over(onward).alias("exposed"))
             .withColumn("rate", F.coalesce(F.try_divide(F.col("received").cast("double"), F.col("exposed").cast("double")), F.lit(0.0)))
             .select("age", (F.sum("rate").over(onward) - F.col("rate")).alias("to_come")))
    expected = (F.coalesce(F.col("benefit").cast("double") * F.col("to_come"), F.lit(0.0))
                + F.coalesce(F.col("going_on").cast("double"), F.lit(0.0)))
    return (known.withColumn("age", F.datediff(day, "date_of_service") - 1).join(F.broadcast(rates), "age", "left")
            .groupBy("insurance_company", F.trunc("date_of_service", "month").alias("service_month"))
            .agg(F.sum("claims").alias("claims"), F.coalesce(F.sum("paid"), F.lit(0)).cast(SUM_OF_TOTALS).alias("paid_so_far"),
                 F.sum(expected).alias("expected_outstanding")))

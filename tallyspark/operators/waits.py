"""How long claims wait until they are paid in full, counting those still unpaid.

Leaving unpaid claims out would make waits look short.  They count as open up to
the day of the report instead, and the share still unpaid after a number of days
is the product of the shares that stayed unpaid at each earlier wait.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.history import single_row_claims


def claim_waits(claims: DataFrame, invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """``insurance_company``, ``days`` waited and whether ``paid``, for each claim with a benefit to pay.

    Claims of a repeated claim_id are left out.  A claim is paid on the first day
    at whose end its transactions received so far reach the benefit.
    """
    day = F.lit(as_of)
    due = (single_row_claims(claims).where((F.col("date_of_service") <= day) & (F.col("benefit_amount") > 0))
           .select("claim_id", "insurance_company", "date_of_service", "benefit_amount"))
    # One row per claim and day, so a claim with very many transactions is small before it is sorted.
    daily = (invoices.select("claim_id", "transaction_value", F.col("received_at").cast("date").alias("received_on"))
             .where(F.col("claim_id").isNotNull() & F.col("transaction_value").isNotNull() & (F.col("received_on") <= day))
             .groupBy("claim_id", "received_on").agg(F.sum("transaction_value").alias("value")))
    so_far = Window.partitionBy("claim_id").orderBy("received_on")
    reached = (daily.withColumn("total", F.sum("value").over(so_far)).join(due.select("claim_id", "benefit_amount"), "claim_id")
               .where("total >= benefit_amount").groupBy("claim_id").agg(F.min("received_on").alias("paid_on")))
    waited = F.datediff(F.coalesce("paid_on", day), "date_of_service")
    return (due.join(reached, "claim_id", "left")
            .select("insurance_company", F.greatest(waited, F.lit(0)).alias("days"), F.col("paid_on").isNotNull().alias("paid")))


def days_until_paid(claims: DataFrame, invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Per insurer and wait at which claims were paid: how many, how many were still open, and the share left unpaid."""
    counts = (claim_waits(claims, invoices, as_of).groupBy("insurance_company", "days")
              .agg(F.count_if("paid").alias("paid_claims"), F.count(F.lit(1)).alias("claims")))
    insurer = Window.partitionBy("insurance_company")
    onward = insurer.orderBy(F.desc("days"))
    rows = counts.withColumn("open_claims", F.sum("claims").over(onward)).where("paid_claims > 0")
    share = F.product(1 - F.col("paid_claims") / F.col("open_claims")).over(insurer.orderBy("days"))
    return rows.select("insurance_company", "days", "paid_claims", "open_claims", share.alias("share_unpaid"))

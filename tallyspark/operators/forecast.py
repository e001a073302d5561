"""Forecast monthly net variance per insurance company.

The history is the net variance per insurer and service month.  A single claim
can move a month by more than all others together, so the trend is the median of
the slopes between all pairs of months, the level the median of what the trend
leaves, and the interval follows from the median distance to both.  Where the
middle half of the slopes doesn't agree on a direction there is no trend, and the
forecast is the median month.  An insurer's months are few, so its series is an
array and needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.breakdowns import monthly_variance_trend

#: Turns the median distance into the standard deviation of normally spread months.
SPREAD = 1.4826


def monthly_history(rec: DataFrame) -> DataFrame:
    """Per insurer the first ``month`` and the array ``totals``, a value for each month; 0 without claims."""
    monthly = monthly_variance_trend(rec).where("month IS NOT NULL")
    known = F.map_from_entries(F.collect_list(F.struct("month", F.col("total_variance").cast("double"))))
    months = F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))
    return (monthly.groupBy("insurance_company")
            .agg(known.alias("known"), F.min("month").alias("first"), F.max("month").alias("last"))
            .select("insurance_company", F.col("first").alias("month"),
                    F.transform(months, lambda m: F.coalesce(F.try_element_at("known", m), F.lit(0.0))).alias("totals")))


def quantile(values: Column, share: float) -> Column:
    """Value below which ``share`` of an array's values lie, between two of them if need be."""
    at = (F.size(values) - 1) * share
    low, high = (F.get(F.sort_array(values), end(at).cast("int")) for end in (F.floor, F.ceil))
    return low + (high - low) * (at - F.floor(at))


def variance_forecast(rec: DataFrame, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months' net variance per insurer, with a 95% interval."""
    totals = F.col("totals")
    slopes = F.flatten(F.transform(totals, lambda one, at: F.transform(
        F.slice(totals, at + 2, F.size(totals)), lambda other, apart: (other - one) / (apart + 1))))
    agreed = F.signum(quantile(F.col("slopes"), 0.25)) == F.signum(quantile(F.col("slopes"), 0.75))
    fitted = (monthly_history(rec).withColumn("slopes", slopes)
              .withColumn("slope", F.when(agreed, quantile(F.col("slopes"), 0.5)).otherwise(0.0))
              .withColumn("rest", F.transform("totals", lambda total, at: total - F.col("slope") * at))
              .withColumn("level", quantile(F.col("rest"), 0.5))
              .withColumn("apart", F.transform("rest", lambda rest: F.abs(rest - F.col("level"))))
              .withColumn("width", 1.96 * SPREAD * quantile(F.col("apart"), 0.5)))
    ahead = fitted.select("*", F.size("totals").cast("bigint").alias("history_months"),
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    point = F.col("level") + F.col("slope") * (F.col("history_months") - 1 + F.col("step"))
    return ahead.select("insurance_company", F.add_months("month", (F.col("history_months") - 1 + F.col("step")).cast("int")).alias("month"),
                        "step", F.round(point, 2).alias("forecast_variance"),
                        F.round(point - F.col("width"), 2).alias("lower"), F.round(point + F.col("width"), 2).alias("upper"),
                        "history_months")

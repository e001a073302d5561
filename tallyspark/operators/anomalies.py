"""Unusual invoice amounts, learned without labels.

An amount is compared with what is typical for the claim's provider and the
bill type, and with the claim's own other transactions, using robust
z-scores: distance from the median in units of the scaled median absolute
deviation (MAD).  Transactions are first counted by claim, bill type and amount,
and medians come from these counts, so a claim with a tenth of all transactions
is a list of its different amounts.  Its transactions stay where they were read
when the scores are attached.  A transaction is flagged when either
score exceeds the threshold (3.5, a common cut-off for robust z-scores).  The
MAD of a handful of values is unstable, so each group's is drawn towards that
of the wider group, the more so the fewer values it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.hot_keys import join_per_key

MAD_SCALE = 1.4826  # makes the MAD estimate the standard deviation for normal data
THRESHOLD = 3.5
PRIOR_VALUES = 10  # values that the wider group's spread counts for


def _robust(counts: DataFrame, key: str, prefix: str) -> DataFrame:
    """Median, MAD and number of the values ``_v``, which occur ``_n`` times, for each ``key``."""
    values = counts.groupBy(key, "_v").agg(F.sum("_n").alias("_n"))
    median = F.expr("percentile(_v, 0.5, _n)").over(Window.partitionBy(key))
    return (values.withColumn("_median", median).withColumn("_apart", F.abs(F.col("_v") - F.col("_median")))
            .groupBy(key).agg(F.first("_median").alias(f"{prefix}_median"), F.sum("_n").alias(f"{prefix}_n"),
                              F.expr("percentile(_apart, 0.5, _n)").alias(f"{prefix}_mad")))


def _blended(own: str, wider: str) -> F.Column:
    """Spread of a group, drawn towards that of a wider one the fewer values it has."""
    weight = F.col(f"{own}_n") / (F.col(f"{own}_n") + F.lit(PRIOR_VALUES))
    return (weight * F.col(f"{own}_mad") + (1 - weight) * F.col(f"{wider}_mad")) * F.lit(MAD_SCALE)


def _z(value: str, prefix: str, spread: F.Column) -> F.Column:
    return F.when(spread > 0, F.abs(F.col(value) - F.col(f"{prefix}_median")) / spread)


def _key(column: str) -> F.Column:
    """A text that is equal for equal values, NULL among them."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))


def invoice_amount_anomalies(claims: DataFrame, invoices: DataFrame,
                             threshold: float = THRESHOLD) -> DataFrame:
    """Transactions with an unusual amount, with both robust scores and the reason.

    Every transaction with an amount is scored against its provider and bill
    type (NULL is a provider and a bill type of its own), and against its claim
    where it names one.
    """
    provider = (claims.where(F.col("claim_id").isNotNull()).groupBy("claim_id")
                .agg(F.min("provider_name").alias("provider_name")))
    group = F.concat(_key("type_of_bill"), F.lit("\n"), _key("provider_name"))
    rows = (invoices.where(F.col("transaction_value").isNotNull())
            .withColumn("_v", F.col("transaction_value").cast("double")))
    counts = (rows.groupBy("claim_id", "type_of_bill", "_v").agg(F.count(F.lit(1)).alias("_n"))
              .join(provider, on="claim_id", how="left")
              .withColumns({"_group": group, "_bill": _key("type_of_bill")}))
    # One row for each group, and one for each claim.
    by_group = (_robust(counts, "_group", "grp").withColumn("_bill", F.substring_index("_group", "\n", 1))
                .join(_robust(counts, "_bill", "all"), on="_bill").drop("_bill"))
    by_claim = _robust(counts.where(F.col("claim_id").isNotNull()), "claim_id", "clm").join(provider, "claim_id", "left")
    scored = (join_per_key(join_per_key(rows, by_claim, "claim_id").withColumn("_group", group), by_group, "_group")
              .withColumn("group_score", _z("_v", "grp", _blended("grp", "all")))
              .withColumn("claim_score", _z("_v", "clm", _blended("clm", "grp"))))
    over_group = F.coalesce(F.col("group_score") > threshold, F.lit(False))
    over_claim = F.coalesce(F.col("claim_score") > threshold, F.lit(False))
    reason = (F.when(over_group & over_claim, F.lit("provider_and_claim"))
              .when(over_group, F.lit("provider_bill_type")).when(over_claim, F.lit("claim")))
    return (scored.where(over_group | over_claim)
            .select(*invoices.columns, "provider_name",
                    F.col("grp_median").alias("typical_amount"),
                    F.round("group_score", 3).alias("group_score"),
                    F.round("claim_score", 3).alias("claim_score"),
                    reason.alias("reason")))

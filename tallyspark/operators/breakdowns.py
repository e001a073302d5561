"""Breakdowns of a reconciliation or of the raw tables by one or more keys.

All are grouped aggregates with map-side partial aggregation, so a hot key
(a provider with a fifth of the claims, a claim with a tenth of the invoices)
is combined inside each task before the shuffle.  Joins are with the smaller,
aggregated side where possible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.reconcile import OVERPAID, UNDERPAID, reconcile, zero
from tallyspark.sources.schemas import SUM_OF_TOTALS, TOTAL


def _n():
    return F.count(F.lit(1))


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def _sum0(col, dtype=SUM_OF_TOTALS):
    return F.coalesce(F.sum(col), zero(dtype)).cast(dtype)


def patient_reconciliation(rec: DataFrame) -> DataFrame:
    """Per patient: claims, benefit, paid, net variance, over/underpaid counts."""
    status = F.col("reconciliation_status")
    return (rec.where(F.col("patient_id").isNotNull())
            .groupBy("patient_id")
            .agg(_n().alias("claims"),
                 _sum0("benefit_amount", TOTAL).alias("total_benefit"),
                 _sum0("total_transaction_value").alias("total_paid"),
                 _sum0("variance").alias("total_variance"),
                 _count_if(status == OVERPAID).alias("overpaid_claims"),
                 _count_if(status == UNDERPAID).alias("underpaid_claims")))


def state_plan_variance(rec: DataFrame, patients: DataFrame) -> DataFrame:
    """Net variance and status counts by the patient's state and plan.

    Reconciled rows are first reduced to per-patient partial sums, so the join
    to the registrations carries one row per patient instead of one per
    claim; a patient registered twice counts under both registrations.
    """
    status = F.col("reconciliation_status")
    per_patient = (rec.groupBy("patient_id")
                   .agg(_n().alias("claims"),
                        F.sum("variance").alias("var_sum"),
                        _count_if(status == OVERPAID).alias("overpaid"),
                        _count_if(status == UNDERPAID).alias("underpaid")))
    regs = patients.select("patient_id", "state", "insurance_plan").where(
        F.col("patient_id").isNotNull())
    paired = per_patient.join(regs, on="patient_id", how="left")
    return (paired.groupBy("state", "insurance_plan")
            .agg(F.sum("claims").alias("claims"),
                 _sum0("var_sum").alias("total_variance"),
                 F.sum("overpaid").alias("overpaid"),
                 F.sum("underpaid").alias("underpaid")))


def provider_insurer_rollup(rec: DataFrame) -> DataFrame:
    """Counts and net variance at four levels: pair, provider, insurer, all.

    The finest level is aggregated once and the coarser ones from it, so the
    reconciliation is read once.  An added row without claims makes the 'all'
    row appear for empty input too.
    """
    pair = (rec.groupBy("provider_name", "insurance_company")
            .agg(_n().alias("claims"), F.sum("variance").alias("_v")))
    no_claims = rec.sparkSession.range(1).select(
        *[F.lit(None).cast(pair.schema[c].dataType).alias(c) for c in ("provider_name", "insurance_company", "_v")],
        F.lit(0).cast("bigint").alias("claims"))
    levels = (pair.unionByName(no_claims).cube("provider_name", "insurance_company")
              .agg(F.sum("claims").alias("claims"), _sum0("_v").alias("total_variance"),
                   F.grouping_id().alias("_summed")))
    names = F.array(*[F.lit(name) for name in ("provider_insurer", "provider", "insurer", "all")])
    return (levels.where((F.col("claims") > 0) | (F.col("_summed") == 3))
            .select(names[F.col("_summed").cast("int")].alias("level"), "provider_name", "insurance_company",
                    "claims", "total_variance"))


def claim_status_crosstab(rec: DataFrame) -> DataFrame:
    """Reconciliation outcome counts per recorded claim status."""
    status = F.col("reconciliation_status")
    return (rec.groupBy("claim_status")
            .agg(_count_if(status == "BALANCED").alias("balanced"),
                 _count_if(status == OVERPAID).alias("overpaid"),
                 _count_if(status == UNDERPAID).alias("underpaid"),
                 _n().alias("total")))


def monthly_variance_trend(rec: DataFrame) -> DataFrame:
    """Net variance per insurer and service month, with the month-on-month change.

    The window runs over the aggregated (insurer, month) rows, partitioned by
    insurer, so it never sees individual claims.
    """
    monthly = (rec.where(F.col("date_of_service").isNotNull())
               .groupBy("insurance_company",
                        F.trunc("date_of_service", "month").alias("month"))
               .agg(_n().alias("claims"), _sum0("variance").alias("total_variance")))
    w = Window.partitionBy("insurance_company").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_total = F.lag("total_variance").over(w)
    change = F.when(prev_month == F.add_months(F.col("month"), -1),
                    (F.col("total_variance") - prev_total).cast(SUM_OF_TOTALS))
    return monthly.select("insurance_company", "month", "claims", "total_variance",
                          change.alias("change"))


def payment_method_mix(invoices: DataFrame) -> DataFrame:
    """Rows, amount and share of all rows per payment method and status."""
    groups = (invoices.groupBy("payment_method", "payment_status")
              .agg(_n().alias("rows"), _sum0("transaction_value", TOTAL).alias("total_value")))
    # The grand total is a scalar subquery: computed once, no join planned.
    total = invoices.agg(_n()).scalar()
    return groups.select("payment_method", "payment_status", "rows", "total_value",
                         (F.col("rows").cast("double") / total.cast("double")).alias("share"))


def bill_type_breakdown(invoices: DataFrame, claims: DataFrame) -> DataFrame:
    """Per bill type: all rows and amounts, and those whose key matches a claim.

    Invoices are first reduced to (claim key, bill type) partial sums, so the
    match against the distinct claim keys handles a few rows per key (the
    hot claim included) and an invoice counts once however many claims rows
    share its key.
    """
    per_key = (invoices.groupBy("claim_id", "type_of_bill")
               .agg(_n().alias("_rows"), F.sum("transaction_value").alias("_value")))
    keys = (claims.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
            .withColumn("_matched", F.lit(True)))
    flagged = per_key.join(keys, on="claim_id", how="left")
    m = F.col("_matched").isNotNull()
    return (flagged.groupBy("type_of_bill")
            .agg(F.sum("_rows").cast("bigint").alias("rows"),
                 _sum0("_value", TOTAL).alias("total_value"),
                 F.coalesce(F.sum(F.when(m, F.col("_rows"))), F.lit(0)).cast("bigint")
                 .alias("matched_rows"),
                 _sum0(F.when(m, F.col("_value")), TOTAL).alias("matched_value")))


def invoice_lag_stats(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Days from service to invoice per provider over all claim/invoice pairs.

    Instead of materialising the pairs, invoices are reduced to a histogram of
    (claim, invoice_date) counts and claims to (claim, provider, service date)
    counts; the pair count of a lag is the product of the two multiplicities.
    The median is the smallest lag whose cumulative pair count reaches half,
    found with a running sum over the (provider, lag) histogram.
    """
    inv = (invoices.where(F.col("claim_id").isNotNull() & F.col("invoice_date").isNotNull())
           .groupBy("claim_id", "invoice_date").agg(_n().alias("_ni")))
    clm = (claims.where(F.col("claim_id").isNotNull() & F.col("date_of_service").isNotNull())
           .groupBy("claim_id", "provider_name", "date_of_service").agg(_n().alias("_nc")))
    pairs = (clm.join(inv, on="claim_id", how="inner")
             .select("provider_name",
                     F.datediff("invoice_date", "date_of_service").alias("lag"),
                     (F.col("_ni") * F.col("_nc")).alias("_w")))
    hist = pairs.groupBy("provider_name", "lag").agg(F.sum("_w").alias("_w"))
    w_run = (Window.partitionBy("provider_name").orderBy("lag")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_all = Window.partitionBy("provider_name")
    ranked = hist.select(
        "provider_name", "lag", "_w",
        F.sum("_w").over(w_run).alias("_cum"),
        F.sum("_w").over(w_all).alias("_tot"))
    return (ranked.groupBy("provider_name")
            .agg(F.first("_tot").alias("pairs"),
                 F.min("lag").cast("int").alias("min_lag"),
                 F.min(F.when(F.col("_cum") * 2 >= F.col("_tot"), F.col("lag")))
                 .cast("int").alias("median_lag"),
                 (F.sum(F.col("lag") * F.col("_w")).cast("double")
                  / F.first("_tot").cast("double")).alias("mean_lag"),
                 F.max("lag").cast("int").alias("max_lag"))
            .select("provider_name", F.col("pairs").cast("bigint").alias("pairs"),
                    "min_lag", "median_lag", "mean_lag", "max_lag"))


def daily_claim_calendar(claims: DataFrame) -> DataFrame:
    """Claims and amounts for every day between the first and last service date.

    The calendar is generated from the date range (one row per day, a few
    thousand at most) and left-joined to the per-day aggregate.
    """
    daily = (claims.where(F.col("date_of_service").isNotNull())
             .groupBy(F.col("date_of_service").alias("day"))
             .agg(_n().alias("claims"),
                  _sum0("charges_amount", TOTAL).alias("total_charges"),
                  _sum0("benefit_amount", TOTAL).alias("total_benefit")))
    bounds = claims.agg(F.min("date_of_service").alias("lo"), F.max("date_of_service").alias("hi"))
    days = (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")))
    return (days.join(daily, on="day", how="left")
            .select("day",
                    F.coalesce("claims", F.lit(0).cast("bigint")).alias("claims"),
                    F.coalesce("total_charges", zero()).alias("total_charges"),
                    F.coalesce("total_benefit", zero()).alias("total_benefit")))


def top_overpaid_claims(rec: DataFrame, k: int = 100) -> DataFrame:
    """Overpaid rows whose variance is at least the k-th largest (ties kept).

    The threshold is the smallest value of a distributed top-k of the
    variances, so no full sort of the overpaid rows is needed.
    """
    over = rec.where(F.col("reconciliation_status") == OVERPAID)
    top_k = over.select("variance").orderBy(F.col("variance").desc()).limit(k)
    threshold = top_k.agg(F.min("variance")).scalar()
    return (over.where(F.col("variance") >= threshold)
            .select("claim_id", "provider_name", "insurance_company", "benefit_amount",
                    "total_transaction_value", "variance"))


def fanout_histogram(patients: DataFrame, claims: DataFrame,
                     invoices: DataFrame) -> DataFrame:
    """How many parents have each number of children, for two relations."""
    def relation(name, parents, parent_key, children, child_key):
        keys = parents.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()
                                                                  ).distinct()
        counts = (children.select(F.col(child_key).alias("_k")).where(F.col("_k").isNotNull())
                  .groupBy("_k").agg(_n().alias("_c")))
        per_parent = keys.join(counts, on="_k", how="left").select(
            F.coalesce("_c", F.lit(0).cast("bigint")).alias("children"))
        return (per_parent.groupBy("children").agg(_n().alias("parents"))
                .select(F.lit(name).alias("relation"), "children", "parents"))

    return relation("claims_per_patient", patients, "patient_id", claims, "patient_id"
                    ).unionByName(
        relation("invoices_per_claim", claims, "claim_id", invoices, "claim_id"))


def variance_histogram(rec: DataFrame) -> DataFrame:
    """Rows and variance per 100.00-wide bucket; NULL variances form one bucket."""
    low = (F.floor(F.col("variance") / F.lit(100)) * F.lit(100)).cast(SUM_OF_TOTALS)
    return (rec.groupBy(low.alias("bucket_low"))
            .agg(_n().alias("rows"), _sum0("variance").alias("total_variance")))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct non-null values of every column of each table.

    Distinct counts are exact; each table is profiled in one aggregate whose
    distinct counts Spark plans with an expand-based aggregation.
    """
    out = None
    for name, df in tables.items():
        aggs = [_n().alias("_rows")]
        for c in df.columns:
            aggs += [_count_if(F.col(c).isNull()).alias(f"n__{c}"),
                     F.countDistinct(F.col(c)).alias(f"d__{c}")]
        wide = df.agg(*aggs)
        rows = wide.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("nulls"),
                     F.col(f"d__{c}").alias("distinct_values"))
            for c in df.columns])).alias("p"), "_rows")
        part = rows.select(F.lit(name).alias("table_name"), "p.column_name",
                           F.col("_rows").alias("rows"), "p.nulls", "p.distinct_values")
        out = part if out is None else out.unionByName(part)
    return out


def late_invoices(invoices: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Invoices received more than ``threshold_days`` x 24h after their date."""
    start = F.to_timestamp(F.col("invoice_date"))
    elapsed_us = F.unix_micros("received_at") - F.unix_micros(start)
    day_us = 86_400_000_000
    return (invoices.where(F.col("invoice_date").isNotNull()
                           & (elapsed_us > F.lit(threshold_days * day_us)))
            .select("invoice_id", "claim_id", "invoice_date", "received_at",
                    F.floor(elapsed_us / F.lit(day_us)).cast("int").alias("days_late")))


def invoice_aging(invoices: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Unsettled invoices (Pending, Overdue) by status and age bucket at ``as_of``."""
    age = F.datediff(F.lit(as_of), F.col("invoice_date"))
    bucket = (F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90")
              .otherwise("91+"))
    return (invoices.where(F.col("payment_status").isin("Pending", "Overdue")
                           & F.col("invoice_date").isNotNull()
                           & (F.col("invoice_date") <= F.lit(as_of)))
            .groupBy("payment_status", bucket.alias("bucket"))
            .agg(_n().alias("rows"), _sum0("transaction_value", TOTAL).alias("total_value")))


def audit_findings_by_provider(audits: DataFrame, claims: DataFrame) -> DataFrame:
    """Audit outcomes per provider of the audited claim.

    An audit counts once per distinct provider among its claim's rows (NULL
    included) and once under NULL when its claim is unknown.  The claims side
    is reduced to distinct (claim, provider) pairs before the join.
    """
    providers = (claims.where(F.col("claim_id").isNotNull())
                 .select("claim_id", "provider_name").distinct()
                 .withColumn("_known", F.lit(True)))
    counted = audits.select("audit_id", "claim_id", "finding").join(
        providers, on="claim_id", how="left")
    f = F.col("finding")
    out = (counted.groupBy("provider_name")
           .agg(_n().alias("audits"),
                _count_if(f == "overpayment").alias("overpayment"),
                _count_if(f == "underpayment").alias("underpayment"),
                _count_if(f == "no_issue").alias("no_issue"),
                _count_if(f == "inconclusive").alias("inconclusive")))
    return out.withColumn(
        "hit_rate", (F.col("overpayment") + F.col("underpayment")).cast("double")
        / F.col("audits").cast("double"))



# The reconciliation status each audit finding asserts.
FINDING_STATUS = {"overpayment": "OVERPAID", "underpayment": "UNDERPAID", "no_issue": "BALANCED"}


def audit_finding_agreement(audits: DataFrame, rec: DataFrame) -> DataFrame:
    """Per auditor: how often a finding agrees with the claim's arithmetic.

    An audit agrees when some reconciled row of its claim has the status its
    finding asserts.  Inconclusive findings and audits of unknown claims are
    counted but never agree; the rate is over the decisive, matched audits.
    """
    statuses = (rec.where(F.col("claim_id").isNotNull())
                .select("claim_id", "reconciliation_status").distinct())
    asserted = F.lit(None).cast("string")
    for finding, status in FINDING_STATUS.items():
        asserted = F.when(F.col("finding") == finding, F.lit(status)).otherwise(asserted)
    per_audit = (audits.select("audit_id", "auditor", "claim_id", "finding",
                               asserted.alias("_asserted"))
                 .join(statuses, on="claim_id", how="left")
                 .groupBy("audit_id", "auditor", "finding")
                 .agg(F.max(F.col("reconciliation_status").isNotNull().cast("int")).alias("_known"),
                      F.max((F.col("reconciliation_status") == F.col("_asserted")).cast("int"))
                      .alias("_agree")))
    decisive = (F.col("_known") == 1) & (F.col("finding") != "inconclusive")
    out = (per_audit.groupBy("auditor")
           .agg(_n().alias("audits"),
                _count_if(F.col("_known") == 1).alias("matched_audits"),
                _count_if(F.col("finding") == "inconclusive").alias("inconclusive"),
                _count_if(decisive).alias("_decisive"),
                _count_if(F.coalesce(F.col("_agree") == 1, F.lit(False))).alias("agreeing")))
    return out.select("auditor", "audits", "matched_audits", "inconclusive", "agreeing",
                      F.try_divide(F.col("agreeing").cast("double"),
                                   F.col("_decisive").cast("double")).alias("agreement_rate"))


def settled_reconciliation(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile against settled ('Paid') transactions only, with what is still open.

    The standard reconciliation counts pending and overdue transactions as
    paid; this view shows where a claim stands on money actually settled,
    and how much of its recorded total is not yet settled.
    """
    paid = F.col("payment_status") == "Paid"
    settled = invoices.where(paid)
    open_value = (invoices.where(~paid | F.col("payment_status").isNull())
                  .where(F.col("claim_id").isNotNull())
                  .groupBy("claim_id")
                  .agg(F.coalesce(F.sum("transaction_value"), zero(TOTAL)).alias("_open")))
    rec = reconcile(claims, settled)
    return (rec.join(open_value, on="claim_id", how="left")
            .withColumn("unsettled_value", F.coalesce(F.col("_open"), zero(TOTAL)).cast(TOTAL))
            .drop("_open"))


def provider_overpayment_trend(rec: DataFrame) -> DataFrame:
    """Monthly share of each provider's claims that are overpaid, with the change.

    Per (provider, service month): claims, overpaid claims, their share and
    the change in share from the provider's previous month with claims
    (NULL when that is not the immediately preceding month).  The window
    runs over the aggregated months, never over claims.
    """
    status = F.col("reconciliation_status")
    monthly = (rec.where(F.col("date_of_service").isNotNull())
               .groupBy("provider_name", F.trunc("date_of_service", "month").alias("month"))
               .agg(_n().alias("claims"), _count_if(status == OVERPAID).alias("overpaid")))
    share = (F.col("overpaid").cast("double") / F.col("claims").cast("double"))
    w = Window.partitionBy("provider_name").orderBy("month")
    with_share = monthly.withColumn("overpaid_share", share)
    prev_month = F.lag("month").over(w)
    change = F.when(prev_month == F.add_months(F.col("month"), -1),
                    F.col("overpaid_share") - F.lag("overpaid_share").over(w))
    return with_share.select("provider_name", "month", "claims", "overpaid", "overpaid_share",
                             change.alias("share_change"))

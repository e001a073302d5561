"""Headline statistics over a reconciliation table.

Counts, shares and paid-off totals come from one conditional aggregate (a
single pass with map-side partial aggregation) rather than one pass per
figure.  Group tables (per provider, per insurer) are small, bounded by the
number of distinct names, and are ranked after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.reconcile import BALANCED, OVERPAID, UNDERPAID, zero
from tallyspark.session import ensure_checkpoint_dir
from tallyspark.sources.schemas import SUM_OF_TOTALS

DOCUMENTED_CLAIM_STATUSES = ("Approved", "Pending", "Denied")

SUMMARY_COLUMNS = [
    "total_claims", "balanced", "balanced_pct", "overpaid", "overpaid_pct",
    "underpaid", "underpaid_pct", "total_overpaid_amount", "total_underpaid_amount",
]


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _pct(n: F.Column, total: F.Column) -> F.Column:
    """n / total * 100 as a double (divide first), 0.0 when there are no rows."""
    return F.coalesce(F.try_divide(n.cast("double"), total.cast("double")) * F.lit(100.0),
                      F.lit(0.0))


def executive_summary(rec: DataFrame) -> DataFrame:
    """One row: totals, per-status counts and shares, overpaid and underpaid sums.

    Empty input still yields one row of zeros (a global aggregate always
    returns a row).
    """
    status = F.col("reconciliation_status")
    var = F.col("variance")
    agg = rec.agg(
        F.count(F.lit(1)).alias("total_claims"),
        _count_if(status == BALANCED).alias("balanced"),
        _count_if(status == OVERPAID).alias("overpaid"),
        _count_if(status == UNDERPAID).alias("underpaid"),
        F.sum(F.when(status == OVERPAID, var)).alias("_over"),
        F.sum(F.when(status == UNDERPAID, var)).alias("_under"),
    )
    total = F.col("total_claims")
    return agg.select(
        total,
        F.col("balanced"), _pct(F.col("balanced"), total).alias("balanced_pct"),
        F.col("overpaid"), _pct(F.col("overpaid"), total).alias("overpaid_pct"),
        F.col("underpaid"), _pct(F.col("underpaid"), total).alias("underpaid_pct"),
        F.coalesce(F.col("_over"), zero()).cast(SUM_OF_TOTALS).alias("total_overpaid_amount"),
        F.abs(F.coalesce(F.col("_under"), zero())).cast(SUM_OF_TOTALS)
        .alias("total_underpaid_amount"),
    )


def status_counts(rec: DataFrame) -> DataFrame:
    """Rows per reconciliation status that occurs."""
    return rec.groupBy("reconciliation_status").agg(F.count(F.lit(1)).alias("count"))


def claim_status_counts(claims: DataFrame) -> DataFrame:
    """Rows per recorded claim_status, exact text; NULL is its own group."""
    return claims.groupBy("claim_status").agg(F.count(F.lit(1)).alias("count"))


def claim_status_summary(claims: DataFrame) -> DataFrame:
    """Counts of exactly 'Approved', 'Pending' and 'Denied'; 0 when absent."""
    s = F.col("claim_status")
    return claims.agg(*[_count_if(s == name).alias(name.lower())
                        for name in DOCUMENTED_CLAIM_STATUSES])


def variance_by(rec: DataFrame, key: str, with_mean: bool = False) -> DataFrame:
    """Per group of ``key`` (NULL one group): row count and signed variance sum.

    The sum skips NULL variances and is 0.00 when all are NULL; the optional
    mean divides by the number of non-null variances (NULL when none).
    """
    aggs = [F.count(F.lit(1)).alias("count"),
            F.coalesce(F.sum("variance"), zero()).cast(SUM_OF_TOTALS).alias("total_variance")]
    if with_mean:
        aggs.append(F.count("variance").alias("_n"))
    out = rec.groupBy(key).agg(*aggs)
    if with_mean:
        out = out.withColumn(
            "avg_variance",
            F.try_divide(F.col("total_variance").cast("double"), F.col("_n").cast("double"))
        ).drop("_n")
    return out


def _ranking(key: str):
    # Signed total descending; ties by name in code point order, NULL last.
    return [F.col("total_variance").desc(), F.col(key).asc_nulls_last()]


def provider_variance(rec: DataFrame) -> DataFrame:
    return variance_by(rec, "provider_name")


def top_providers(rec: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` providers with the highest signed total variance, ranked 1..k.

    A distributed top-k (``TakeOrderedAndProject``) over the provider groups,
    then a rank over at most ``k`` rows.
    """
    top = provider_variance(rec).orderBy(*_ranking("provider_name")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*_ranking("provider_name"))).cast("int").alias("rank"),
        "provider_name", "count", "total_variance")


def insurer_variance(rec: DataFrame) -> DataFrame:
    """Every insurer group with count, total and mean variance, ranked."""
    groups = variance_by(rec, "insurance_company", with_mean=True)
    # The insurer table holds one row per distinct company; ranking it in one
    # partition is bounded by that count, not by the claims.
    return groups.select(
        F.row_number().over(Window.orderBy(*_ranking("insurance_company"))).cast("int")
        .alias("rank"),
        "insurance_company", "count", "total_variance", "avg_variance")


def statistics(rec: DataFrame) -> DataFrame:
    """All statistics as one nested row.

    The nine summary fields, a map of each non-null claim status to its count
    (maps cannot hold a NULL key), the top five providers and the full insurer
    table as arrays of structs in rank order.  The reconciliation is read
    once into a small pre-aggregate by (provider, insurer, status, claim
    status), which is checkpointed; every part is derived from that, so the
    join runs once.
    """
    ensure_checkpoint_dir(rec.sparkSession)
    status = F.col("reconciliation_status")
    cube = rec.groupBy("provider_name", "insurance_company", "reconciliation_status",
                       "claim_status").agg(F.count(F.lit(1)).alias("_n"),
                                           F.sum("variance").alias("_v"),
                                           F.count("variance").alias("_nv")).checkpoint()
    total = F.sum("_n")
    counts = cube.agg(
        total.alias("total_claims"),
        F.coalesce(F.sum(F.when(status == BALANCED, F.col("_n"))), F.lit(0)).alias("balanced"),
        F.coalesce(F.sum(F.when(status == OVERPAID, F.col("_n"))), F.lit(0)).alias("overpaid"),
        F.coalesce(F.sum(F.when(status == UNDERPAID, F.col("_n"))), F.lit(0)).alias("underpaid"),
        F.sum(F.when(status == OVERPAID, F.col("_v"))).alias("_over"),
        F.sum(F.when(status == UNDERPAID, F.col("_v"))).alias("_under"))
    t = F.coalesce(F.col("total_claims"), F.lit(0))
    summary = counts.select(
        t.cast("bigint").alias("total_claims"),
        F.col("balanced").cast("bigint").alias("balanced"),
        _pct(F.col("balanced"), t).alias("balanced_pct"),
        F.col("overpaid").cast("bigint").alias("overpaid"),
        _pct(F.col("overpaid"), t).alias("overpaid_pct"),
        F.col("underpaid").cast("bigint").alias("underpaid"),
        _pct(F.col("underpaid"), t).alias("underpaid_pct"),
        F.coalesce(F.col("_over"), zero()).cast(SUM_OF_TOTALS).alias("total_overpaid_amount"),
        F.abs(F.coalesce(F.col("_under"), zero())).cast(SUM_OF_TOTALS)
        .alias("total_underpaid_amount"))
    status_map = (cube.where(F.col("claim_status").isNotNull()).groupBy("claim_status")
                  .agg(F.sum("_n").alias("count"))
                  .agg(F.map_from_entries(F.collect_list(F.struct("claim_status", "count")))
                       .alias("claim_status_counts")))
    providers = (cube.groupBy("provider_name")
                 .agg(F.sum("_n").alias("count"),
                      F.coalesce(F.sum("_v"), zero()).cast(SUM_OF_TOTALS).alias("total_variance"))
                 .orderBy(*_ranking("provider_name")).limit(5))
    tops = providers.agg(F.collect_list(F.struct(
        "total_variance", "provider_name", "count")).alias("_l"))
    insurers = (cube.groupBy("insurance_company")
                .agg(F.sum("_n").alias("count"),
                     F.coalesce(F.sum("_v"), zero()).cast(SUM_OF_TOTALS).alias("total_variance"),
                     F.sum("_nv").alias("_nv"))
                .withColumn("avg_variance", F.try_divide(F.col("total_variance").cast("double"),
                                                         F.col("_nv").cast("double"))))
    ins_list = insurers.agg(F.collect_list(F.struct(
        "total_variance", "insurance_company", "count", "avg_variance")).alias("_l"))
    empty_map = F.create_map().cast("map<string,bigint>")
    ranked_tops = F.transform(
        F.array_sort(F.col("_tops"), _compare("provider_name")),
        lambda s: F.struct(s["provider_name"].alias("provider_name"),
                           s["count"].cast("bigint").alias("count"),
                           s["total_variance"].alias("total_variance")))
    ranked_ins = F.transform(
        F.array_sort(F.col("_ins"), _compare("insurance_company")),
        lambda s: F.struct(s["insurance_company"].alias("insurance_company"),
                           s["count"].cast("bigint").alias("count"),
                           s["total_variance"].alias("total_variance"),
                           s["avg_variance"].alias("avg_variance")))
    return (one_row(summary, status_map, tops.withColumnRenamed("_l", "_tops"),
                    ins_list.withColumnRenamed("_l", "_ins"))
            .select(*SUMMARY_COLUMNS,
                    F.coalesce("claim_status_counts", empty_map).alias("claim_status_counts"),
                    F.coalesce(ranked_tops, F.array()).alias("top_providers"),
                    F.coalesce(ranked_ins, F.array()).alias("insurance_stats")))


def _compare(name: str):
    """Comparator: total_variance descending, then ``name`` ascending, NULL last."""
    def cmp(left, right):
        lv, rv = left["total_variance"], right["total_variance"]
        ln, rn = left[name], right[name]
        return (F.when(lv > rv, F.lit(-1)).when(lv < rv, F.lit(1))
                .when(ln.isNull() & rn.isNull(), F.lit(0))
                .when(ln.isNull(), F.lit(1)).when(rn.isNull(), F.lit(-1))
                .when(ln < rn, F.lit(-1)).when(ln > rn, F.lit(1)).otherwise(F.lit(0)))
    return cmp


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row frames with disjoint columns into a single row.

    The frames are stacked (each contributes its own columns, NULL elsewhere)
    and folded by one global aggregate; no join is planned.
    """
    tagged = [df.withColumn("_part", F.lit(i)) for i, df in enumerate(parts)]
    stacked = tagged[0]
    for df in tagged[1:]:
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    cols = [c for df in parts for c in df.columns]
    return stacked.agg(*[F.max(F.when(F.col("_part") == i, F.col(c))).alias(c)
                         if not _is_complex(df, c) else
                         F.first(F.when(F.col("_part") == i, F.col(c)), ignorenulls=True).alias(c)
                         for i, df in enumerate(parts) for c in df.columns]).select(*cols)


def _is_complex(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() in ("map", "array", "struct")


def dataset_profile(patients: DataFrame, claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Row counts of the three tables and the two fan-out ratios."""
    p = patients.agg(F.count(F.lit(1)).alias("patients"))
    c = claims.agg(F.count(F.lit(1)).alias("claims"))
    i = invoices.agg(F.count(F.lit(1)).alias("invoices"))
    return one_row(p, c, i).select(
        "patients", "claims", "invoices",
        F.try_divide(F.col("claims").cast("double"), F.col("patients").cast("double"))
        .alias("claims_per_patient"),
        F.try_divide(F.col("invoices").cast("double"), F.col("claims").cast("double"))
        .alias("invoices_per_claim"))

"""Approximate aggregates and repeatable sampling.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch
built into Spark; both merge partial sketches per task, so their shuffle is a
few kilobytes per group whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.draws import uniform
from tallyspark.sources.schemas import RECONCILED_COLUMNS

# Copies of a row that are drawn together; more copies make more chunks.
COPY_CHUNK = 4096


def approx_distinct_patients_per_provider(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (claims.groupBy("provider_name")
            .agg(F.approx_count_distinct("patient_id", rsd).alias("patients")))


def approx_variance_quantiles(rec: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx(F.col("variance").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (rec.where(F.col("variance").isNotNull()).groupBy("insurance_company")
            .agg(q.alias("_q"))
            .select("insurance_company", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_invoice_claims(invoices: DataFrame, share: float = 0.001) -> DataFrame:
    """Claim keys holding at least ``share`` of all invoice rows.

    Per-key counts are combined map-side, so the shuffle carries one row per
    key and task; a hot key costs nothing extra.  The counts reported are
    exact, which is within any error allowance.
    """
    total = invoices.agg(F.count(F.lit(1))).scalar()
    return (invoices.where(F.col("claim_id").isNotNull()).groupBy("claim_id")
            .agg(F.count(F.lit(1)).alias("est_rows"))
            .where(F.col("est_rows") >= total * F.lit(share)))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int,
                     columns: list[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably.

    Identical rows are first counted (so a row repeated many times is one
    group, combined map-side), then each copy is drawn by a hash of the row,
    the seed and its number, in chunks of copies.
    """
    cols = columns or df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    row_key = F.xxhash64(*[F.col(c) for c in cols])
    first = F.col("_chunk") * COPY_CHUNK + 1
    kept = F.size(F.filter(
        F.sequence(first, F.least(first + COPY_CHUNK - 1, F.col("_n"))),
        lambda i: uniform(seed, "keep", row_key, i.cast("int")) < F.lit(fraction)))
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / COPY_CHUNK))
    return (copies.withColumn("_chunk", F.explode(chunks)).withColumn("_k", kept).where(F.col("_k") > 0)
            .select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("_k"))).alias("_one"))
            .drop("_one"))


def audit_sample(rec: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Reconciled rows kept with probability ``fraction`` within each insurer.

    Every row is an independent draw, so each insurer stratum keeps close to
    ``fraction`` of its rows.
    """
    return bernoulli_sample(rec.select(*RECONCILED_COLUMNS), fraction, seed)

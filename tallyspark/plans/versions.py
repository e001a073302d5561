"""A reconciliation table kept current by appending versions of changed claims.

The stored table is a ``base`` (every claim, as first reconciled) plus
``versions``: for each processed batch, the full reconciled rows of only the
claims that batch touched, tagged with the batch key and written in one
folder per run.  The current table is, per claim_id, the rows of its latest
version (or the base when it has none).  Both lie in buckets of claim_id, so a
batch reads only the buckets of the claims it names.

The number of buckets is recorded once the base is complete; until then the
base counts as missing and is written again.  A run's folder is only read once
the caller has committed the run (readers pass the run to read for each
batch), so a run stopped half-way is ignored and simply redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.plans.buckets import BUCKET, buckets_for, rows_at, write_bucketed
from tallyspark.sources.paths import exists
from tallyspark.sources.schemas import RECONCILED_COLUMNS

__all__ = ["exists", "write_base", "base_rows", "buckets", "write_versions", "current"]

ROWS = ("claim_id string, patient_id string, date_of_service date, charges_amount decimal(18,2), benefit_amount decimal(18,2), "
        "claim_status string, provider_name string, insurance_company string, total_transaction_value decimal(28,2), "
        f"variance decimal(29,2), reconciliation_status string, {BUCKET} int")
#: Types of the batch keys.
KEYS = {"batch_day": "date", "batch_id": "bigint"}


def buckets(spark: SparkSession, state_dir: str) -> int | None:
    """Number of buckets of the stored table, None while it has no complete base."""
    return rows_at(spark, f"{state_dir}/layout", "buckets int").agg(F.max("buckets")).first()[0]


def write_base(rec: DataFrame, state_dir: str, count: int | None = None) -> None:
    """Write the starting table in ``count`` buckets, by default as many as its size asks for."""
    count = count or buckets_for(rec.count())
    write_bucketed(rec.select(*RECONCILED_COLUMNS), f"{state_dir}/base", count)
    (rec.sparkSession.createDataFrame([(count,)], "buckets int").coalesce(1)
     .write.mode("overwrite").parquet(f"{state_dir}/layout"))


def base_rows(spark: SparkSession, state_dir: str, touched: list[int] | None = None,
              path: str | None = None) -> DataFrame:
    """Rows of the starting table (or of the compacted one at ``path``), only from ``touched`` buckets when given."""
    base = rows_at(spark, path or f"{state_dir}/base", ROWS)
    return (base if touched is None else base.where(F.col(BUCKET).isin(touched))).select(*RECONCILED_COLUMNS)


def write_versions(rows: DataFrame, state_dir: str, key: str, run) -> None:
    """Write changed claims' rows (tagged with their batch ``key``) as run ``run``."""
    write_bucketed(rows.select(*RECONCILED_COLUMNS, F.col(key).cast(KEYS[key])), f"{state_dir}/versions/run={run}",
                   buckets(rows.sparkSession, state_dir))


def current(spark: SparkSession, state_dir: str, key: str, upto=None,
            committed: DataFrame | None = None, base_path: str | None = None,
            after=None, touched: list[int] | None = None) -> DataFrame:
    """The table as of the latest batch (or batch key ``upto``).

    ``committed`` names for each batch ``key`` the ``run`` to read it from;
    without it every run folder is read.  ``base_path`` and ``after`` start
    from a compacted table holding every batch up to ``after``.  Only the
    ``touched`` buckets are read when these are given.
    """
    base = base_rows(spark, state_dir, touched, base_path).withColumn(key, F.lit(None).cast(KEYS[key]))
    versions = rows_at(spark, f"{state_dir}/versions", f"{ROWS}, {key} {KEYS[key]}, run string")
    if touched is not None:
        versions = versions.where(F.col(BUCKET).isin(touched))
    if committed is not None:
        runs = committed.select(F.col("run").alias("_run"), F.col(key).alias("_key"))
        versions = versions.join(runs, (F.col("run") == F.col("_run"))
                                 & F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    versions = versions.drop("run", BUCKET)
    if after is not None:
        versions = versions.where(F.col(key) > F.lit(after))
    if upto is not None:
        versions = versions.where(F.col(key) <= F.lit(upto))
    # Rows without a claim key never match an invoice, so they keep their base
    # version and stay out of the per-claim window.
    keyed = base.where(F.col("claim_id").isNotNull()).unionByName(versions)
    latest = F.dense_rank().over(
        Window.partitionBy("claim_id").orderBy(F.col(key).desc_nulls_last()))
    current_rows = keyed.withColumn("_rank", latest).where(F.col("_rank") == 1)
    return (current_rows.select(*RECONCILED_COLUMNS)
            .unionByName(base.where(F.col("claim_id").isNull()).select(*RECONCILED_COLUMNS)))

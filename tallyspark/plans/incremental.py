"""Keep the reconciliation current as invoices arrive, one day per batch.

Each batch is one calendar day of ``received_at``.  A run processes the last
day recorded in the batch ledger again, as more of its invoices may have
arrived, and every day after it, in day order: per claim and day it sums the
transactions, adds them to the claim's total as of the previous batch, and
writes new versions of just the touched claims, keyed by day, into the run's
own folder.  Only then are the days appended to the ledger with the run id,
and readers take each day from the last run the ledger names for it, so a
stopped run is ignored and its days are redone by the next run: nothing is
counted twice.  Many pending days are processed together in one job, which
keeps catch-up fast while every day's state stays readable.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.reconcile import classify, zero
from tallyspark.plans import versions as vs
from tallyspark.plans.buckets import rows_at, touched_by, write_bucketed
from tallyspark.plans.storage import output_folder
from tallyspark.sources.schemas import CLAIM_COLUMNS, TOTAL
from tallyspark.sources.tables import Tables

KEY = "batch_day"
# Compactions recorded under another name may hold a day that was still open.
COMPACTIONS = "closed_day_compactions"


def ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every recorded day with the last run that processed it."""
    return (rows_at(spark, f"{state_dir}/batches", f"{KEY} date, run string, seq bigint")
            .groupBy(KEY).agg(F.max_by("run", "seq").alias("run"), F.max("seq").alias("seq")))


def processed_through(spark: SparkSession, state_dir: str) -> dt.date | None:
    return ledger(spark, state_dir).agg(F.max(KEY)).first()[0]


def _compaction(spark: SparkSession, state_dir: str, upto: dt.date | None):
    """The latest compaction covering no day after ``upto``, or None."""
    done = rows_at(spark, f"{state_dir}/{COMPACTIONS}", "run string, through date, seq bigint")
    if upto is not None:
        done = done.where(F.col("through") <= F.lit(upto))
    return done.orderBy(F.col("through").desc(), F.col("seq").desc()).first()


def current(spark: SparkSession, state_dir: str, upto: dt.date | None = None,
            touched: list[int] | None = None) -> DataFrame:
    """The stored table after the last committed day (or after day ``upto``).

    Reading starts from the latest compaction at or before that day, so only
    versions written since are read, and only from ``touched`` buckets if given.
    """
    done, comp = ledger(spark, state_dir), _compaction(spark, state_dir, upto)
    if comp is None:
        return vs.current(spark, state_dir, KEY, upto, committed=done, touched=touched)
    return vs.current(spark, state_dir, KEY, upto, committed=done, touched=touched,
                      base_path=f"{state_dir}/compacted/{comp['run']}", after=comp["through"])


def compact(spark: SparkSession, state_dir: str) -> None:
    """Write the table before the last recorded day as a new starting point and record it.

    The last day is left out because the next run processes it again.  Later
    reads start from the written table instead of replaying every version;
    nothing is deleted, so earlier days stay readable from the original base.
    """
    last = processed_through(spark, state_dir)
    if last is None:
        return
    through = last - dt.timedelta(days=1)
    run = uuid.uuid4().hex
    write_bucketed(current(spark, state_dir, through), f"{state_dir}/compacted/{run}", vs.buckets(spark, state_dir))
    last = _compaction(spark, state_dir, None)
    seq = 1 if last is None else last["seq"] + 1
    (spark.createDataFrame([(run, through, seq)], "run string, through date, seq bigint")
     .write.mode("append").parquet(f"{state_dir}/{COMPACTIONS}"))


def process(spark: SparkSession, claims: DataFrame, invoices: DataFrame, state_dir: str,
            through: dt.date | None = None) -> None:
    """Process the last recorded day again and every later one up to ``through`` (all when None).

    ``invoices`` holds all invoices of these days, also those of earlier runs.
    """
    if vs.buckets(spark, state_dir) is None:
        vs.write_base(classify(claims.select(*CLAIM_COLUMNS).withColumn("total_transaction_value", zero())), state_dir)
    done, seq = ledger(spark, state_dir).agg(F.max(KEY), F.max("seq")).first()
    pending = invoices.withColumn(KEY, F.to_date("received_at"))
    if done is not None:
        pending = pending.where(F.col(KEY) >= F.lit(done))
    if through is not None:
        pending = pending.where(F.col(KEY) <= F.lit(through))
    deltas = (pending.where(F.col("claim_id").isNotNull()).groupBy("claim_id", KEY)
              .agg(F.coalesce(F.sum("transaction_value"), zero()).alias("_delta"))).persist()
    # Only the buckets of the claims that the pending invoices name are read.
    touched = touched_by(deltas, vs.buckets(spark, state_dir))
    known = vs.base_rows(spark, state_dir, touched).select(*CLAIM_COLUMNS)
    before = (current(spark, state_dir, done and done - dt.timedelta(days=1), touched)
              .select("claim_id", "total_transaction_value").dropDuplicates(["claim_id"])
              .withColumnRenamed("total_transaction_value", "_before"))
    upto = (Window.partitionBy("claim_id").orderBy(KEY)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Invoices that name no claim drop out here.
    totals = (deltas.join(before, on="claim_id")
              .select("claim_id", KEY, (F.col("_before") + F.sum("_delta").over(upto)).cast(TOTAL).alias("total_transaction_value")))
    run = uuid.uuid4().hex
    vs.write_versions(classify(known.join(totals, on="claim_id")), state_dir, KEY, run)
    deltas.unpersist()
    (pending.select(KEY).distinct()
     .select(KEY, F.lit(run).alias("run"), F.lit((seq or 0) + 1).cast("bigint").alias("seq"))
     .write.mode("append").parquet(f"{state_dir}/batches"))


def incremental_reconcile(spark: SparkSession, data_dir: str,
                          state_dir: str | None = None) -> DataFrame:
    """Process all pending days and return the stored table after the last."""
    t = Tables(spark, data_dir)
    state = output_folder(spark, "incremental_reconcile", state_dir)
    process(spark, t.claims, t.invoices, state)
    return current(spark, state)

"""Jobs over delivered CSV files: validation, inventory, loading and reconciliation.

Loading keeps a ledger of files already handled.  Each run takes the files
missing from the ledger, writes their typed rows (accepted files) and bad
lines (rejected files) under a new batch id, and only then appends the files
to the ledger.  Readers see only batches the ledger names, so a run stopped
half-way is invisible and its files are simply loaded by the next run: no
file is ever loaded twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import reconcile as rc
from tallyspark.plans.storage import output_folder, replace_table
from tallyspark.sources import landing as ld
from tallyspark.sources.paths import exists
from tallyspark.sources.schemas import LANDING_LINES, RECONCILED_COLUMNS
from tallyspark.sources.tables import Tables

LEDGER_SCHEMA = "file_name string, kind string, status string, batch_id string"


def _ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/ledger"
    if exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def _pending(spark: SparkSession, lines: DataFrame, kind: str, state_dir: str) -> DataFrame:
    """Lines of the files of ``kind`` that the ledger doesn't name."""
    prefix = ld.CLAIMS_PREFIX if kind == "claims" else ld.INVOICES_PREFIX
    return (lines.where(F.col("file_name").startswith(prefix))
            .join(_ledger(spark, state_dir).select("file_name"), on="file_name", how="left_anti"))


def load_delivered(spark: SparkSession, lines: DataFrame, kind: str, state_dir: str) -> DataFrame:
    """Load the not-yet-handled files of ``kind``; return every loaded row.

    Accepted files' typed rows go to ``loaded_<kind>``, rejected files' bad
    lines (with the line text) to ``quarantine_<kind>``, both partitioned by
    batch id; the ledger records each file as loaded or rejected.
    """
    pending = _pending(spark, lines, kind, state_dir)
    batch = uuid.uuid4().hex
    loaded_path = f"{state_dir}/loaded_{kind}"
    quarantine_path = f"{state_dir}/quarantine_{kind}"

    parsed = ld.ParsedLines(pending).persist()
    rows = parsed.typed_rows(kind).withColumn("batch_id", F.lit(batch))
    rows.write.mode("append").partitionBy("batch_id").parquet(loaded_path)

    bad = parsed.bad_lines().persist()
    text = parsed.checked.select("file_name", "line_no", "line").unionByName(
        parsed.known.where(F.col("line_no") == 1).select("file_name", "line_no", "line"))
    (bad.join(text, on=["file_name", "line_no"], how="left")
     .withColumn("batch_id", F.lit(batch))
     .write.mode("append").partitionBy("batch_id").parquet(quarantine_path))

    rejected = bad.select("file_name").distinct().withColumn("_rejected", F.lit(True))
    files = (parsed.headers.select("file_name")
             .unionByName(parsed.checked.select("file_name")).distinct()
             .join(rejected, on="file_name", how="left")
             .select("file_name", F.lit(kind).alias("kind"),
                     F.when(F.col("_rejected"), F.lit("rejected")).otherwise(F.lit("loaded"))
                     .alias("status"),
                     F.lit(batch).alias("batch_id")))
    files.write.mode("append").parquet(f"{state_dir}/ledger")
    bad.unpersist()
    parsed.unpersist()
    return committed_rows(spark, state_dir, kind)


def committed_rows(spark: SparkSession, state_dir: str, kind: str) -> DataFrame:
    """Rows of every batch the ledger names, without the batch column."""
    none = ld.typed_rows(spark.createDataFrame([], LANDING_LINES), kind)
    return _in_ledger(spark, state_dir, kind, f"{state_dir}/loaded_{kind}", none)


def _in_ledger(spark: SparkSession, state_dir: str, kind: str, path: str, none: DataFrame) -> DataFrame:
    """Rows at ``path`` whose batch the ledger names; ``none`` is an empty table of their columns."""
    ledger = _ledger(spark, state_dir).where(F.col("kind") == kind).select("batch_id").distinct()
    if not exists(spark, path):
        return none
    # Batches whose files were all rejected leave a folder without any file.
    loaded = spark.read.schema(none.withColumn("batch_id", F.lit("")).schema).parquet(path)
    return loaded.join(ledger, on="batch_id", how="left_semi").drop("batch_id")


def scan_claims_csv(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load delivered claims files once each; rejected files are quarantined."""
    state = output_folder(spark, "landing", state_dir)
    return load_delivered(spark, Tables(spark, data_dir).landing_lines, "claims", state)


def scan_invoices_csv(spark: SparkSession, data_dir: str,
                      state_dir: str | None = None) -> DataFrame:
    """Load delivered invoices files once each; rejected files are quarantined."""
    state = output_folder(spark, "landing", state_dir)
    return load_delivered(spark, Tables(spark, data_dir).landing_lines, "invoices", state)


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.bad_lines(Tables(spark, data_dir).landing_lines)


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.inventory(Tables(spark, data_dir).landing_lines)


def reconcile_landing_files(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Load accepted claims and invoices files, reconcile, write the table."""
    out = output_folder(spark, "reconcile_landing_files", out_dir)
    lines = Tables(spark, data_dir).landing_lines
    claims = load_delivered(spark, lines, "claims", f"{out}/state")
    invoices = load_delivered(spark, lines, "invoices", f"{out}/state")
    rec = rc.reconcile(claims, invoices)
    return replace_table(rec, f"{out}/reconciliation")


def salvage_delivered(spark: SparkSession, lines: DataFrame, kind: str, state_dir: str) -> DataFrame:
    """Load the readable lines of the not-yet-handled files of ``kind``; return every loaded row.

    A bad line costs only itself, and an unreadable amount or date only its
    field.  Both go to ``salvage_quarantine_<kind>`` with file, line, reason and
    text; for a field, the reason is its column's name.
    """
    batch = uuid.uuid4().hex
    parsed = ld.ParsedLines(_pending(spark, lines, kind, state_dir)).persist()
    rows = parsed.salvaged_rows(kind)
    path = f"{state_dir}/salvaged_{kind}"
    rows.withColumn("batch_id", F.lit(batch)).write.mode("append").partitionBy("batch_id").parquet(path)
    fields = (rows.select("file_name", "line_no", F.explode("unreadable").alias("_bad"))
              .select("file_name", "line_no", F.col("_bad.field").alias("reason"), F.col("_bad.value").alias("value")))
    (parsed.unbound_lines().unionByName(fields).withColumn("batch_id", F.lit(batch))
     .write.mode("append").partitionBy("batch_id").parquet(f"{state_dir}/salvage_quarantine_{kind}"))
    (parsed.known.select("file_name").distinct()
     .select("file_name", F.lit(kind).alias("kind"), F.lit("salvaged").alias("status"), F.lit(batch).alias("batch_id"))
     .write.mode("append").parquet(f"{state_dir}/ledger"))
    parsed.unpersist()
    none = ld.ParsedLines(spark.createDataFrame([], LANDING_LINES)).salvaged_rows(kind)
    return _in_ledger(spark, state_dir, kind, path, none)


def salvage_landing_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reconcile every readable line of the delivered files and write the table.

    ``unreadable_amounts`` counts the claim's transactions whose amount couldn't
    be read: its total lacks them.
    """
    out = output_folder(spark, "salvage_landing_files", out_dir)
    lines = Tables(spark, data_dir).landing_lines
    claims = salvage_delivered(spark, lines, "claims", f"{out}/state")
    invoices = salvage_delivered(spark, lines, "invoices", f"{out}/state")
    lacking = (invoices.where(F.exists("unreadable", lambda bad: bad["field"] == "transaction_value"))
               .groupBy("claim_id").agg(F.count(F.lit(1)).alias("unreadable_amounts")))
    rec = (rc.reconcile(claims.drop("unreadable"), invoices).join(lacking, on="claim_id", how="left")
           .select(*RECONCILED_COLUMNS, "file_name", "line_no",
                   F.coalesce("unreadable_amounts", F.lit(0)).cast("bigint").alias("unreadable_amounts")))
    return replace_table(rec, f"{out}/reconciliation")

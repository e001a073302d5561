"""Writing job outputs.

Outputs are replaced, never appended: Spark's overwrite mode clears the
target before the new files are committed, so a job rerun after a stop
leaves exactly one copy of its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import run_folder


def output_folder(df_or_spark, job: str, out_dir: str | None) -> str:
    """The caller's folder, or a fresh run folder under the checkpoint root."""
    if out_dir:
        return out_dir.rstrip("/")
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return run_folder(spark, job)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` (replacing it) and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)

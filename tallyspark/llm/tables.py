"""Intermediate tables of the corpus jobs.

A decision that later steps read more than once is written to the shared
folder the session names, so that it is computed once, stays the same for
every reader, and outlives executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of this run and return the written table."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

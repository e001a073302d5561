"""Load the input tables with their declared types, binding columns by name.

Parquet carries its own schema, but producers differ: a column may be stored
as a double, a timestamp may be stored without zone, or extra columns may be
present.  Casting each declared column by name gives every job the same types
and prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.sources.paths import exists
from tallyspark.sources.schemas import TABLES


def typed(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns from ``df`` by name, cast to their types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def table_path(data_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of table ``name`` in ``data_dir``: ``<name>.parquet`` (a file or
    folder) when present, else the folder ``<name>``."""
    base = data_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    if spark is None:
        spark = SparkSession.getActiveSession()
    if spark is None or exists(spark, single):
        return single
    return f"{base}/{name}"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return typed(spark.read.parquet(table_path(data_dir, name, spark)), TABLES[name])


class Tables:
    """Lazy accessors for the tables in one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return load(self.spark, self.data_dir, name)
        raise AttributeError(name)

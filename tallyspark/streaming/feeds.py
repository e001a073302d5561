"""Read a table as a stream of files, typed like the batch tables.

A table is a folder of parquet files (new files are new data); a single
parquet file is streamed from its folder with a file-name filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyspark.sources.paths import is_file, split
from tallyspark.sources.tables import typed


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    stored = spark.read.parquet(path).schema
    reader = spark.readStream.schema(stored)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = split(path)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return typed(reader.parquet(path), schema)

"""Path checks through the Hadoop FileSystem the session uses.

Local checks (``os.path``) are wrong for HDFS or object-store paths, so
existence and file-versus-folder tests go through the same file system Spark
reads with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def split(path: str) -> tuple[str, str]:
    """Parent folder and final name of a path (any scheme)."""
    head, _, name = path.rstrip("/").rpartition("/")
    return head, name

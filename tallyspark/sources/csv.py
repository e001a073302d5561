"""CSV folders with a header row, read back with declared types by column name.

Spark's CSV defaults are tuned for other data: the writer trims text, the
default escape is a backslash (which misreads doubled quotes), and a declared
schema binds by position.  Here every field is read as text, bound by its
header name and cast to the declared type, so reordered columns stay right
and (under ANSI casts) a bad amount or date fails the job instead of turning
into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, replacing earlier output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType,
             multi_line: bool = False, optional: tuple[str, ...] = ("received_at",)
             ) -> DataFrame:
    """Read a CSV folder as text, bind columns by header name, cast to ``schema``.

    Extra columns pass through as text after the declared ones.  ``multi_line``
    allows quoted fields with line breaks at the cost of splitting files.
    Columns named in ``optional`` (by default ``received_at``, which files
    produced before arrival times were recorded lack) may be absent and are
    then NULL.
    """
    raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
           .option("multiLine", str(multi_line).lower()).option("mode", "FAILFAST")
           .option("inferSchema", "false").csv(path))
    present = set(raw.columns)
    missing = [f.name for f in schema.fields
               if f.name not in present and f.name not in optional]
    if missing:
        raise ValueError(f"CSV header lacks columns: {missing}")
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampType):
            cols.append(F.to_timestamp(c, TIMESTAMP_FORMAT).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    declared = set(schema.fieldNames())
    extra = [F.col(f"`{c}`") for c in raw.columns if c not in declared]
    return raw.select(*cols, *extra)

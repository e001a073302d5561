"""Left join of transactions to one row per key when a few keys hold many of the rows.

A shuffled join sends all rows of a key to one task, and adaptive execution does
not split it when the other side is an aggregate on the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT_KEYS = 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Every row of ``rows`` with the columns of its key in ``per_key`` (one row per key), else NULL.

    The ``FREQUENT_KEYS`` most frequent keys are broadcast, so their rows stay
    where they were read; any other key holds less than a thousandth of all rows
    and is joined by a shuffle.  Rows without a key match nothing and stay too.
    """
    keyed = rows.where(F.col(key).isNotNull())
    frequent = (keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
                .orderBy(F.desc("_rows"), key).limit(FREQUENT_KEYS).select(key)
                .join(per_key, on=key, how="left"))
    hot = keyed.join(F.broadcast(frequent), on=key, how="inner")
    others = (keyed.join(F.broadcast(frequent.select(key)), on=key, how="left_anti")
              .join(per_key, on=key, how="left"))
    return (hot.unionByName(others)
            .unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True))

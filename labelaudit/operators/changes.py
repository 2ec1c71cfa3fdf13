"""Comparing each row with the one before it, also where one key holds very many rows.

A window over the key alone would put a hot key into one task. Rows are therefore
spread over ranges of their whole order, each range compares its own rows, and a
key's last row of every range is passed on to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelaudit.session import written


def with_previous(
    df: DataFrame, key: str, order: Sequence[str], value: str, folder: str, out: str = "previous", ranges: int | None = None
) -> DataFrame:
    """Add ``out``: ``value`` of the row before, by ``order`` (nulls first), among the
    rows of the same ``key``; null for a key's first row.

    ``order`` must tell the rows of a key apart. ``value`` must not be null. The ranged
    rows are written to ``folder``, so that their ranges stay as they are.
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = written(
        df.repartitionByRange(n, key, *order).withColumn("_range", F.spark_partition_id()), folder, "ranged"
    )
    within = Window.partitionBy(key, "_range").orderBy(*order)
    # A key has at most one row here for each range.
    last = ranged.groupBy(key, "_range").agg(F.max(F.struct(*order, value))[value].alias("_last"))
    passed = last.withColumn("_passed", F.lag("_last").over(Window.partitionBy(key).orderBy("_range"))).drop("_last")
    compared = ranged.withColumn(out, F.lag(value).over(within)).join(passed, [key, "_range"])
    return compared.withColumn(out, F.coalesce(out, "_passed")).drop("_range", "_passed")

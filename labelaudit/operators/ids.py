"""Gap-free identity ids in a total order, without a single-task window.

A global ``row_number()`` would move every row into one task. Instead rows
are range-partitioned and sorted on the order, materialised once (so the
sampled range bounds cannot change between uses), counted per partition, and
numbered as partition offset plus position within the partition. Only the
per-partition counts, one row per partition, are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelaudit.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_ids(
    df: DataFrame,
    order: list[Column],
    id_col: str = "id",
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order for the ids to be reproducible; rows that
    tie completely get distinct ids in an arbitrary order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is a tiny single-task window.
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    start_col = start if isinstance(start, Column) else F.lit(start)
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    out = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return out.withColumn(id_col, (start_col + F.col("_offset") + local).cast("long")).drop("_mid", "_part", "_offset")

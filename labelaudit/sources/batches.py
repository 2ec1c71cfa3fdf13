"""Tables that grow by batches, each visible as a whole or not at all.

A batch holds one or more tables that belong together, such as records and the list of
what has been loaded. It counts from the moment its mark is written, after everything
else; what a stopped run left is never read and never reused.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.session import is_written, numbered_folders

PREFIX = "batch="
MARK = "committed"


def committed_batches(spark: SparkSession, folder: str) -> list[str]:
    """Folders of the committed batches, oldest first."""
    batches = [os.path.join(folder, f"{PREFIX}{n}") for n in numbered_folders(spark, folder, PREFIX)]
    return [b for b in batches if is_written(spark, os.path.join(b, MARK))]


def begin_batch(spark: SparkSession, folder: str) -> str:
    """Folder for the tables of a new batch."""
    numbers = numbered_folders(spark, folder, PREFIX)
    return os.path.join(folder, f"{PREFIX}{numbers[-1] + 1 if numbers else 1}")


def add_table(batch: str, name: str, table: DataFrame) -> DataFrame:
    """Write ``table`` into a batch that is not committed yet and read it back."""
    path = os.path.join(batch, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def commit(spark: SparkSession, batch: str) -> None:
    """Make all tables of the batch visible."""
    spark.range(1).select(F.current_timestamp().alias("at")).write.parquet(os.path.join(batch, MARK))


def read_batches(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The table ``name`` over all committed batches, or None before the first."""
    paths = [os.path.join(b, name) for b in committed_batches(spark, folder)]
    return spark.read.parquet(*paths) if paths else None

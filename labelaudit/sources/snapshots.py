"""Numbered snapshots of published tables.

Each publish writes into ``<folder>/snapshot=<n>`` and marks it published at the
end; readers take the newest one that carries the mark. A snapshot also records
which input files it was begun from, so a stopped publish is only resumed over
unchanged inputs.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.session import is_written, numbered_folders
from labelaudit.sources.tables import Tables, table_path

SNAPSHOT_PREFIX = "snapshot="
PUBLISHED = "published"
INPUTS = "inputs"


def input_identity(t: Tables, names: Sequence[str]) -> DataFrame:
    """One row that changes when any file of the named tables does: the number of
    files and a sum of hashes of their paths, sizes and times. Contents are not read."""
    files = t.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    listed = files.load([table_path(t.root, n) for n in names]).select("path", "length", "modificationTime")
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return listed.agg(F.count(F.lit(1)).alias("files"), F.sum(digest).cast("string").alias("digest"))


def snapshot_folder(out: str, number: int) -> str:
    return os.path.join(out, f"{SNAPSHOT_PREFIX}{number}")


def open_snapshot(spark: SparkSession, out: str, inputs: DataFrame) -> str:
    """Folder of the snapshot to write: the newest one if a stopped run over the
    same inputs left it unpublished, else a new one numbered after it."""
    numbers = numbered_folders(spark, out, SNAPSHOT_PREFIX)
    if numbers:
        newest = snapshot_folder(out, numbers[-1])
        begun = os.path.join(newest, INPUTS)
        if not is_written(spark, os.path.join(newest, PUBLISHED)) and is_written(spark, begun):
            if spark.read.parquet(begun).first() == inputs.first():
                return newest
    new = snapshot_folder(out, numbers[-1] + 1 if numbers else 1)
    inputs.write.parquet(os.path.join(new, INPUTS))
    return new


def mark_published(log: DataFrame, snapshot: str) -> None:
    """Publish ``snapshot``, keeping ``log`` (a few counts) as its mark."""
    log.write.mode("overwrite").parquet(os.path.join(snapshot, PUBLISHED))


def published_snapshot(spark: SparkSession, out: str) -> str | None:
    """Folder of the newest published snapshot below ``out``, if any."""
    for n in reversed(numbered_folders(spark, out, SNAPSHOT_PREFIX)):
        folder = snapshot_folder(out, n)
        if is_written(spark, os.path.join(folder, PUBLISHED)):
            return folder
    return None


def publish_table(table: DataFrame, t: Tables, names: Sequence[str], out: str, name: str) -> tuple[str, DataFrame]:
    """Write ``table`` as ``name`` into the snapshot to write, not yet published;
    returns the snapshot's folder and the table read back."""
    folder = open_snapshot(t.spark, out, input_identity(t, names))
    path = os.path.join(folder, name)
    table.write.mode("overwrite").parquet(path)
    return folder, t.spark.read.schema(table.schema).parquet(path)

"""Parquet tables of a data folder, read with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from labelaudit.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the input tables of one data folder; tables given by name
    take the place of those in the folder."""

    def __init__(self, spark: SparkSession, root: str, **replaced: DataFrame):
        self.spark = spark
        self.root = root
        vars(self).update(replaced)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

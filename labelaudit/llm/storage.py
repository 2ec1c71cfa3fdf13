"""Intermediate tables in the cluster's shared folder.

Iterative and multi-stage operators write what they reuse as Parquet and read
it back: the lineage ends there, a lost executor costs only the tasks it held,
and later joins see plain exchanges that adaptive execution can split.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from labelaudit.session import shared_root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared root."""
    return os.path.join(shared_root(spark), "labelaudit", job, uuid.uuid4().hex)


def saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` below ``folder`` and return it as read back."""
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""From raw documents to packed training sequences.

``STAGES`` run in order; each takes what the one before it kept, written as
Parquet and read back, so a lost executor or a stopped run costs one stage. All
but the last return the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from labelaudit.llm import stages
from labelaudit.llm.storage import run_folder, saved

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", stages.keep_good),
    ("toxicity", stages.keep_harmless),
    ("exact_duplicates", stages.keep_one_of_equal),
    ("near_duplicates", stages.keep_one_of_similar),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, sf_dir), folder, f"{number}-{name}")
    return docs

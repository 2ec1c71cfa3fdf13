"""Incremental ingestion of nutrition pages with Structured Streaming.

Landed page files are read as a file stream. Each micro-batch keeps, per
requested range ``(requested_category, start_idx, end_idx)``, the ok page
with the greatest ``(fetched_at, page_id)`` and merges it into a state table
that is written as a new version named after the batch id. A batch re-run
after a failure recomputes the same version from the same predecessor, and
the stream's checkpoint records which files were consumed, so a restart
neither loses nor duplicates pages. Late or reordered pages only win when
they are newer, so arrival order never changes the final table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.schemas import REGISTRY_PAGES
from labelaudit.sources import pages

RANGE_KEYS = ["requested_category", "start_idx", "end_idx"]
STATE_COLUMNS = ["page_id", "fetched_at", "source", "requested_category", "start_idx", "end_idx", "status", "items", "xml_total"]


def _versions(spark: SparkSession, base: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[len("batch=") :]))
    return sorted(out)


def latest_state(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame | None:
    versions = [v for v in _versions(spark, state_dir) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(os.path.join(state_dir, f"batch={versions[-1]}"))


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Merge one micro-batch of landed pages into the range state."""
    parsed = pages.parse_pages(batch).filter((F.col("source") == pages.XML_SOURCE) & (F.col("status") == "ok"))
    cand = parsed.select(*STATE_COLUMNS)
    prev = latest_state(spark, state_dir, before=batch_id)
    if prev is not None:
        cand = cand.unionByName(prev.select(*STATE_COLUMNS))
    merged = pages.latest_valid_pages(cand, RANGE_KEYS, ("ok",)).select(*STATE_COLUMNS)
    merged.write.mode("overwrite").parquet(os.path.join(state_dir, f"batch={batch_id}"))


def run_page_stream(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    file_pattern: str = "*",
    files_per_trigger: int = 1,
) -> DataFrame:
    """Consume every page file in ``folder`` (matching ``file_pattern``) and
    return the ingested items of the latest ok page per requested range.

    The stream checkpoint and state live in ``out_dir``; calling this again
    resumes from the checkpoint and only processes files not yet consumed.
    """
    state_dir = os.path.join(out_dir, "state")
    stream = (
        spark.readStream.schema(REGISTRY_PAGES)
        .option("pathGlobFilter", file_pattern)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: upsert_batch(spark, df, bid, state_dir))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = latest_state(spark, state_dir)
    if state is None:
        state = spark.createDataFrame([], pages.parse_pages(spark.createDataFrame([], REGISTRY_PAGES)).select(*STATE_COLUMNS).schema)
    items = pages.nutrition_records(state).select(
        "page_id", "item_pos", "requested_category", "total_count", "food_code", "food_name", "category", "report_no", "calories", "sugar"
    )
    table = os.path.join(out_dir, "ingested")
    items.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)

"""Streaming page ingest: a run resumed after more pages land gives the same
table as one run over all pages, without duplicated items."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from labelaudit.sources.tables import read_table
from labelaudit.streaming.page_stream import run_page_stream

from table_checks import data_root


def _land(df, landing, name):
    parts = tempfile.mkdtemp(prefix="parts-")
    df.coalesce(1).write.mode("overwrite").parquet(parts)
    (part,) = [p for p in os.listdir(parts) if p.endswith(".parquet")]
    shutil.copyfile(os.path.join(parts, part), os.path.join(landing, name))


def test_resumed_stream_equals_single_run(spark):
    pages = read_table(spark, os.path.join(data_root(), "sf0.001"), "registry_pages")
    cut = pages.agg(F.percentile_approx("page_id", 0.5)).first()[0]
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="resumed-")

    _land(pages.filter(F.col("page_id") <= cut), landing, "early.parquet")
    early = run_page_stream(spark, landing, out, file_pattern="*.parquet").count()
    _land(pages.filter(F.col("page_id") > cut), landing, "late.parquet")
    resumed = run_page_stream(spark, landing, out, file_pattern="*.parquet")
    single = run_page_stream(spark, landing, tempfile.mkdtemp(prefix="single-"), file_pattern="*.parquet")

    assert early > 0
    assert resumed.count() == resumed.dropDuplicates(["page_id", "item_pos"]).count()
    assert resumed.exceptAll(single).count() == 0
    assert single.exceptAll(resumed).count() == 0
    assert single.count() >= early

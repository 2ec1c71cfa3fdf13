"""Full publish: a run stopped part-way is resumed into the same unpublished
snapshot if its inputs are unchanged; ids stay the same between publishes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from labelaudit.operators import scoring
from labelaudit.plans import appends, jobs, products
from labelaudit.session import output_dir
from labelaudit.sources.snapshots import published_snapshot
from labelaudit.sources.tables import Tables, read_table

from table_checks import data_root, row_multiset


def _small():
    return os.path.join(data_root(), "sf0.001")


def _copy_tables(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in jobs.PUBLISH_INPUTS:
        read_table(spark, _small(), name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _categories(spark, snapshot):
    return {r["name"]: r["id"] for r in spark.read.parquet(snapshot + "/food_category").collect()}


def _stop(*_args, **_kwargs):
    raise RuntimeError("stopped")  # stands for a job killed mid-way


def test_publish_resumes_and_keeps_ids(spark, monkeypatch):
    root = _copy_tables(spark)
    t = Tables(spark, root)
    out = tempfile.mkdtemp(prefix="publish-")
    with monkeypatch.context() as m:
        m.setattr(scoring, "product_stats", _stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.publish(t, out)
    first = os.path.join(out, "snapshot=1")
    assert jobs.is_written(spark, os.path.join(first, "product_loaded"))
    assert published_snapshot(spark, out) is None

    with monkeypatch.context() as m:
        m.setattr(jobs, "graded_claims", _stop)  # finished steps are not repeated
        resumed = jobs.publish(t, out).toPandas()
    assert published_snapshot(spark, out) == first
    clean = jobs.publish(t, tempfile.mkdtemp(prefix="publish-")).toPandas()
    assert row_multiset(resumed) == row_multiset(clean)

    # A stopped run whose inputs change afterwards is not resumed. The made-up
    # category sorts before every other.
    with monkeypatch.context() as m:
        m.setattr(jobs, "graded_claims", _stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.publish(t, out)
    items = read_table(spark, root, "food_nutrition")
    staged = spark.read.parquet(first + "/graded").filter("calories is not null and report_no is not null").first()
    longer = items.filter(F.col("food_code") == staged["food_code"]).withColumns(
        {"category": F.lit("!new"), "food_name": F.concat("food_name", F.lit("!" * 99))}
    )
    longer.write.mode("append").parquet(f"{root}/food_nutrition.parquet")
    jobs.publish(Tables(spark, root), out)
    third = published_snapshot(spark, out)
    assert third == os.path.join(out, "snapshot=3")
    old, new = _categories(spark, first), _categories(spark, third)
    assert {n: new[n] for n in old} == old
    assert new["!new"] == max(old.values()) + 1


def test_rescoring_and_appending_publish_the_product_table(spark):
    before = read_table(spark, _small(), "product_snapshot").count()
    for job, added in ((products.score_update, False), (appends.append_products, True)):
        folder = output_dir(spark, job.__name__, _small())
        first = job(spark, _small()).toPandas()
        earlier = published_snapshot(spark, folder)
        again = job(spark, _small()).toPandas()
        latest = published_snapshot(spark, folder)
        assert earlier != latest
        assert row_multiset(first) == row_multiset(again)
        table = spark.read.parquet(latest + "/product")
        assert table.count() == before + (len(again) if added else 0)
        assert table.select("product_id").distinct().count() == table.count()

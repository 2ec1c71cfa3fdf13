"""Appending staged products: the new rows against a plain reading of the product
stage, and a second run over the first one's result."""

from __future__ import annotations

import tempfile

import pytest

from labelaudit.plans import appends, jobs, scoring
from labelaudit.schemas import PRODUCT
from labelaudit.session import output_dir
from labelaudit.sources.snapshots import published_snapshot
from labelaudit.sources.tables import read_table

from table_checks import data_root, row_multiset

STAGED = ("external_code", "name", "raw_materials", "grade", "warning_additive", "calories", "sugar", "sodium")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def published(request, spark):
    root = f"{data_root()}/{request.param}"
    result = appends.publish_append(spark, root)
    return root, result, published_snapshot(spark, output_dir(spark, "publish_append", root))


def _expected(spark, root):
    """(product_id, category name, staged values) of the rows to append, and the
    category ids, in plain Python."""
    stage = jobs.build_product_stage(spark, root).collect()
    ids = {}
    for row in read_table(spark, root, "food_category").orderBy("id").collect():
        ids.setdefault(row["name"], row["id"])
    unseen = {r["category_name"] for r in stage} - {None} - set(ids)
    ids |= {name: max(ids.values(), default=0) + i for i, name in enumerate(sorted(unseen), 1)}
    standing = read_table(spark, root, "product_snapshot").collect()
    live = {r["external_code"] for r in standing if r["deleted_at"] is None}
    new = [r for r in stage if r["external_code"] and r["category_name"] is not None and r["external_code"] not in live]
    new.sort(key=lambda r: r["external_code"])
    last = max((r["product_id"] for r in standing), default=0)
    return [(last + i, ids[r["category_name"]], *(r[c] for c in STAGED)) for i, r in enumerate(new, 1)], ids


def test_new_products_follow_the_standing_ones(spark, published):
    root, result, snapshot = published
    expected, ids = _expected(spark, root)
    assert expected
    assert result.columns == PRODUCT.fieldNames()
    standing = read_table(spark, root, "product_snapshot")
    fixed = [c for c in result.columns if c not in ("score", "summary")]
    old = result.join(standing.select("product_id"), "product_id", "left_semi")
    assert row_multiset(old.select(fixed).toPandas()) == row_multiset(standing.select(fixed).toPandas())
    new = result.join(standing.select("product_id"), "product_id", "left_anti")
    assert sorted(map(tuple, new.select("product_id", "category_id", *STAGED).collect())) == expected
    assert new.filter("grade is null or warning_additive is null or raw_materials is null").isEmpty()
    categories = {r["name"]: r["id"] for r in spark.read.parquet(snapshot + "/food_category").orderBy("id", ascending=False).collect()}
    assert categories == ids
    appended = appends.append_products(spark, root)
    assert sorted(map(tuple, appended.select("product_id", "category_id", *STAGED).collect())) == expected
    assert {(r["score"], r["summary"]) for r in appended.collect()} == {(0, "")}


def test_links_and_conflicts_are_written(spark, published):
    _, result, snapshot = published
    links = spark.read.parquet(snapshot + "/product_ingredient")
    appended = spark.read.parquet(snapshot + "/appended")
    assert links.count() == links.select("product_id", "ingredient_id").distinct().count() > 0
    assert links.join(appended, "product_id", "left_anti").isEmpty()
    assert "conflict_type" in spark.read.option("header", True).csv(snapshot + "/conflicts").columns


def test_a_second_run_adds_nothing_and_scores_follow_rescoring(spark, published):
    root, result, snapshot = published
    folder = tempfile.mkdtemp(prefix="appended-")
    for name in appends.INPUTS:
        table = {"product_snapshot": result, "food_category": spark.read.parquet(snapshot + "/food_category")}.get(name)
        (read_table(spark, root, name) if table is None else table).write.parquet(f"{folder}/{name}.parquet")
    assert row_multiset(appends.publish_append(spark, folder).toPandas()) == row_multiset(result.toPandas())
    again = published_snapshot(spark, output_dir(spark, "publish_append", folder))
    assert spark.read.parquet(again + "/appended").isEmpty()
    assert spark.read.parquet(again + "/food_category").count() == spark.read.parquet(snapshot + "/food_category").count()
    scores = scoring.band_score(spark, folder)
    differing = scores.alias("s").join(result.alias("r"), "product_id").filter("s.score <> r.score")
    assert scores.count() > 0 and differing.isEmpty()

"""Properties that hold on any input: scores stay in their grade's band,
accepted spans never overlap, mention sequences run 1..n, the category
upsert is idempotent, and the number of shuffle partitions changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from labelaudit.operators import products
from labelaudit.operators.scoring import BANDS
from labelaudit.plans import grading, mentions, registry, scoring
from labelaudit.sources.tables import Tables

from table_checks import data_root, row_multiset


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_scores_stay_in_band(spark, folder):
    rows = scoring.band_score(spark, folder).collect()
    assert rows
    for r in rows:
        lo, hi = BANDS[r["grade"]]
        assert lo <= r["score"] <= hi


def test_spans_never_overlap(spark, folder):
    spans = mentions.dictionary_spans(spark, folder).collect()
    by_product: dict[int, list] = {}
    for s in spans:
        assert s["start"] < s["stop"]
        by_product.setdefault(s["product_id"], []).append((s["start"], s["stop"]))
    for found in by_product.values():
        found.sort()
        for (_a0, a1), (b0, _b1) in zip(found, found[1:]):
            assert a1 <= b0


def test_mention_sequences_run_one_to_n(spark, folder):
    m = mentions.ingredient_mentions(spark, folder)
    per = m.groupBy("product_id").agg(
        F.sort_array(F.collect_list("sequence")).alias("seq"), F.count_distinct("ingredient_code").alias("codes")
    )
    for r in per.collect():
        assert r["seq"] == list(range(1, len(r["seq"]) + 1))
        assert r["codes"] == len(r["seq"])


def test_category_upsert_is_idempotent(spark, folder):
    t = Tables(spark, folder)
    names = t.food_nutrition.select(F.col("category").alias("name"))
    once = products.category_upsert(t.food_category, names)
    twice = products.category_upsert(once, names)
    assert row_multiset(once.toPandas()) == row_multiset(twice.toPandas())
    assert once.count() == once.select("name").distinct().count()


@pytest.mark.parametrize(
    "query", [registry.materials_rollup, grading.rule_grade, scoring.product_ingredient_stats, mentions.bridge_resolve]
)
def test_partition_count_changes_nothing(spark, folder, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = query(spark, folder).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = query(spark, folder).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert row_multiset(few) == row_multiset(many)

"""Append mode of publishing: newly staged products join the standing product
table, the categories are extended, and the whole table is scored again.

Nothing that stands is replaced: product and category ids carry on, and a second
run over its own result adds nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.operators import cleaning, matching, products, scoring
from labelaudit.operators.ids import dense_ids
from labelaudit.plans.jobs import PUBLISH_INPUTS, graded_claims, product_stage
from labelaudit.plans.mentions import dictionary, ingredient_ids
from labelaudit.plans.products import rescore
from labelaudit.plans.scoring import conflicts_of, scored
from labelaudit.schemas import PRODUCT
from labelaudit.session import is_written, output_dir
from labelaudit.sources.csv import write_csv_folder
from labelaudit.sources.snapshots import input_identity, mark_published, open_snapshot
from labelaudit.sources.tables import Tables

INPUTS = (*PUBLISH_INPUTS, "product_snapshot")


def new_products(stage: DataFrame, standing: DataFrame, categories: DataFrame) -> DataFrame:
    """Staged products whose code no live standing product has, as product rows.

    They are numbered after the greatest standing id, in the order of their codes,
    and carry a placeholder score and summary. Staged rows without a code or a
    category can't be told apart or placed, and stay in the stage.
    """
    keyed = stage.filter(F.col("external_code").isNotNull() & F.col("category_name").isNotNull())
    live = standing.filter(F.col("deleted_at").isNull()).select("external_code")
    new = keyed.join(live, "external_code", "left_anti")
    last = standing.agg(F.coalesce(F.max("product_id"), F.lit(0)).alias("id")).first()["id"]
    ids = categories.groupBy(F.col("name").alias("category_name")).agg(F.min("id").alias("category_id"))
    numbered = dense_ids(new, [F.col("external_code").asc()], "product_id", start=int(last) + 1)
    placeholders = {
        "score": F.lit(0).cast("short"),
        "summary": F.lit(""),
        "deleted_at": F.lit(None).cast("timestamp"),
    }
    return numbered.join(ids, "category_name").withColumns(placeholders).select(*PRODUCT.fieldNames())


class _Append:
    """One append run: its snapshot folder and the tables it writes there. A run
    stopped part-way is resumed over the same inputs without repeating them."""

    def __init__(self, t: Tables, out: str):
        self.t = t
        self.folder = open_snapshot(t.spark, out, input_identity(t, INPUTS))

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = os.path.join(self.folder, name)
        if not is_written(self.t.spark, path):
            build().write.mode("overwrite").parquet(path)
        return self.t.spark.read.parquet(path)

    def tables(self) -> tuple[DataFrame, DataFrame]:
        """The appended rows, and the standing table with them."""
        t = self.t
        stage = self.once("product_stage", lambda: product_stage(graded_claims(t, os.path.join(self.folder, "grading"))))
        cleaning.assert_unique_keys(stage, "external_code")
        names = stage.select(F.col("category_name").alias("name"))
        categories = self.once("food_category", lambda: products.category_upsert(t.food_category, names))
        appended = self.once("appended", lambda: new_products(stage, t.product_snapshot, categories))
        return appended, t.product_snapshot.unionByName(appended)

    def publish(self, appended: DataFrame) -> None:
        mark_published(appended.agg(F.count(F.lit(1)).alias("appended")), self.folder)


def append_products(spark: SparkSession, root: str) -> DataFrame:
    """Newly staged products appended to the product table, which is published as a
    new snapshot with the extended categories. They have no score until the next
    rescoring, but all it needs: ingredient text, grade and additive flag."""
    run = _Append(Tables(spark, root), output_dir(spark, "append_products", root))
    appended, table = run.tables()
    run.once("product", lambda: table)
    run.publish(appended)
    return appended


def publish_append(spark: SparkSession, root: str) -> DataFrame:
    """Append newly staged products and score the whole table again, so that the
    weights which saturate scores span old and new products. The snapshot also gets
    the extended categories, the new products' ingredient links, the conflicts file
    and the band-edge counts."""
    t = Tables(spark, root)
    run = _Append(t, output_dir(spark, "publish_append", root))
    appended, table = run.tables()

    def mentions() -> DataFrame:
        live = table.filter(F.col("deleted_at").isNull())
        return matching.with_mentions(dictionary(t).spans(live, "raw_materials"))

    def links() -> DataFrame:
        new = matched.join(appended.select("product_id"), "product_id", "left_semi")
        found = new.select("product_id", F.explode("mentions").alias("m"))
        ids = ingredient_ids(t.ingredient_master).withColumnRenamed("code", "ingredient_code")
        found = found.select("product_id", F.col("m.code").alias("ingredient_code"), F.col("m.sequence").alias("sequence"))
        return found.join(ids, "ingredient_code").select("product_id", "ingredient_id", "sequence")

    matched = run.once("mentions", mentions)
    run.once("product_ingredient", links)
    stats = run.once("product_stats", lambda: scoring.product_stats(matched))
    saturation = run.once("saturation", lambda: scoring.grade_saturation(stats))
    product = run.once("product", lambda: rescore(table, stats, saturation))
    banded = scored(stats, saturation)
    write_csv_folder(conflicts_of(banded), os.path.join(run.folder, "conflicts"))
    run.once("band_edges", lambda: scoring.band_edge_counts(banded))
    run.publish(appended)
    return product

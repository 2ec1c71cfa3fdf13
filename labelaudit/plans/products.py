"""Product-table jobs: projection, keyed deduplication, categories, identity
ids, rescoring and the blacklist export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.operators import cleaning, products, scoring
from labelaudit.operators.ids import dense_ids
from labelaudit.plans.scoring import conflicts_of, explained, scored, stats_of
from labelaudit.schemas import PRODUCT
from labelaudit.session import output_dir, written
from labelaudit.sources.csv import read_csv_folder, write_csv_folder
from labelaudit.sources.snapshots import mark_published, publish_table
from labelaudit.sources.tables import Tables


def product_projection(spark: SparkSession, root: str) -> DataFrame:
    """Nutrition items with calories as product columns."""
    return products.product_projection(Tables(spark, root).food_nutrition)


def dedup_by_code(nutrition: DataFrame) -> DataFrame:
    """One item per repaired report number (longest name) plus every item
    without one; the keyed part is checked for uniqueness."""
    n = cleaning.repair_numeric_keys(nutrition).select("report_no", "food_code", "food_name")
    return products.longest_name_dedup(n, "report_no", "food_name", "food_code")


def longest_name_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One nutrition item per repaired code, and every item without a code."""
    out = dedup_by_code(Tables(spark, root).food_nutrition).select("report_no", "food_code", "food_name")
    out = written(out, output_dir(spark, "longest_name_dedup", root), "items")
    cleaning.assert_unique_keys(out, "report_no")
    return out


def category_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Category dimension with unseen nutrition categories appended."""
    t = Tables(spark, root)
    out = products.category_upsert(t.food_category, t.food_nutrition.select(F.col("category").alias("name")))
    path = os.path.join(output_dir(spark, "category_upsert", root), "food_category")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def category_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Nutrition items with the id of their (exactly named) category."""
    t = Tables(spark, root)
    n = t.food_nutrition.select("food_code", "category")
    return products.category_lookup(n, t.food_category).select("food_code", "category", "category_id")


def surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free ids for master ingredients and deduplicated products."""
    t = Tables(spark, root)
    ing = dense_ids(t.ingredient_master.select(F.col("code").alias("natural_key")), [F.col("natural_key").asc()])
    ing = ing.select(F.lit("ingredient").alias("kind"), "natural_key", F.lit(None).cast("string").alias("food_code"), "id")
    prod = dedup_by_code(t.food_nutrition).select(F.col("report_no").alias("natural_key"), "food_code", "food_name")
    order = [F.col("natural_key").asc_nulls_last(), F.col("food_code").asc_nulls_first(), F.col("food_name").asc_nulls_first()]
    prod = dense_ids(prod, order).select(F.lit("product").alias("kind"), "natural_key", "food_code", "id")
    return ing.unionByName(prod)


def rescore(product_table: DataFrame, stats: DataFrame, saturation: DataFrame) -> DataFrame:
    """Product table with live rows rescored; everything else unchanged."""
    ex = explained(stats, saturation)
    banded = ex.filter(F.col("grade").isin(*scoring.BANDS.keys())).withColumn("new_score", scoring.score_column())
    new = banded.select("product_id", "new_score", F.col("summary").alias("new_summary"))
    j = product_table.join(new, "product_id", "left")
    take = F.col("deleted_at").isNull() & F.col("new_score").isNotNull()
    return j.select(
        *[
            F.when(take, F.col("new_score")).otherwise(F.col("score")).cast("short").alias("score")
            if c == "score"
            else F.when(take, F.col("new_summary")).otherwise(F.col("summary")).alias("summary")
            if c == "summary"
            else F.col(c)
            for c in PRODUCT.fieldNames()
        ]
    )


def score_update(spark: SparkSession, root: str) -> DataFrame:
    """Rescore the published product table and publish it as a new snapshot, with
    the conflicts file and band-edge report beside it."""
    t = Tables(spark, root)
    inputs = ("product_snapshot", "ingredient_synonym", "ingredient_master")
    folder, stats = publish_table(stats_of(t), t, inputs, output_dir(spark, "score_update", root), "stats")
    sat = scoring.grade_saturation(stats)
    product = written(rescore(t.product_snapshot, stats, sat), folder, "product")
    banded = scored(stats, sat)
    write_csv_folder(conflicts_of(banded), os.path.join(folder, "conflicts"))
    written(scoring.band_edge_counts(banded), folder, "band_edges")
    mark_published(product.agg(F.count(F.lit(1)).alias("products")), folder)
    return product


def export_blacklist_csv(spark: SparkSession, root: str) -> DataFrame:
    """Live grade-3 products exported as a headered CSV folder."""
    t = Tables(spark, root)
    rows = t.product_snapshot.filter((F.col("grade") == 3) & F.col("deleted_at").isNull())
    path = os.path.join(output_dir(spark, "export_blacklist_csv", root), "blacklist")
    write_csv_folder(rows, path)
    return read_csv_folder(spark, path, PRODUCT)

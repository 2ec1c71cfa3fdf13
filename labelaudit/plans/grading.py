"""Claim and grading jobs: claim flags, watch-list groups, rule grades,
labels and the trap report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from labelaudit.operators import claims, grading, watchlist
from labelaudit.plans.registry import joined_items
from labelaudit.session import output_dir
from labelaudit.sources.csv import read_csv_folder, write_csv_folder
from labelaudit.sources.tables import Tables


def claim_flags(spark: SparkSession, root: str) -> DataFrame:
    """Items whose name makes a claim, with the four claim flags."""
    n = Tables(spark, root).food_nutrition
    return claims.claim_filter(n).select("food_code", "food_name", "cal", "sug", "gen", "low")


def claim_violation_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each item's claim tested against its sugar and calories."""
    n = claims.with_claims(Tables(spark, root).food_nutrition)
    return claims.with_violation_flags(n).select("food_code", "sugar_ok", "calories_ok", "fake_zero")


def watchlist_groups(spark: SparkSession, root: str) -> DataFrame:
    """Premium, synthetic, blood-sugar-trap and additive-trap names."""
    return watchlist.watchlist_groups(Tables(spark, root).ingredient_master).select("grp", "name", "code")


def watchlist_flags(spark: SparkSession, root: str) -> DataFrame:
    """Watch-list groups present in each product's standardised text."""
    t = Tables(spark, root)
    wl = watchlist.Watchlist.from_master(t.ingredient_master)
    p = watchlist.with_watchlist_flags(t.product_snapshot, "raw_materials", wl)
    return p.select("product_id", "premium", "synthetic", "blood", "additive", "any_sweetener")


def watchlist_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Validated, ranked matching dictionary of known synonyms; synonyms of
    unknown codes are written aside."""
    t = Tables(spark, root)
    unknown = watchlist.validate_master(t.ingredient_master, t.ingredient_synonym)
    unknown.write.mode("overwrite").parquet(os.path.join(output_dir(spark, "watchlist_dictionary", root), "unknown_codes"))
    return watchlist.matching_dictionary(t.ingredient_synonym, t.ingredient_master)


def graded_items(t: Tables, claims_only: bool = False) -> DataFrame:
    """Joined items graded on their rolled-up raw text."""
    n = claims.with_claims(t.food_nutrition)
    if claims_only:
        n = n.filter(claims.any_claim())
    wl = watchlist.Watchlist.from_master(t.ingredient_master)
    j = joined_items(t, n)
    g = grading.rule_grade(j, "raw_text", wl)
    return g.withColumn("trap_names", wl.trap_names(F.col("raw_text")))


def rule_grade(spark: SparkSession, root: str) -> DataFrame:
    """Grade 1–3 with evidence flags for every joined item."""
    g = graded_items(Tables(spark, root))
    return g.select(
        "food_code",
        "report_no",
        "grade",
        "fake_zero",
        "fake_zero_only",
        "natural_zero",
        "blood_sugar_trap",
        "additive_trap",
    )


def trap_claim_products(spark: SparkSession, root: str) -> DataFrame:
    """Claim-making items that contain a blood-sugar or additive trap."""
    g = graded_items(Tables(spark, root), claims_only=True)
    return g.filter(F.col("blood_sugar_trap") | F.col("additive_trap")).select(
        "food_code", "food_name", "report_no", "blood_sugar_trap", "additive_trap", "trap_names"
    )


def blacklist_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Grade-3 claim-making items for manual review, also written as a CSV folder
    (with its header when there are none)."""
    g = graded_items(Tables(spark, root), claims_only=True)
    rows = g.filter(F.col("grade") == 3).select(
        "food_code", "food_name", "report_no", "raw_text", "blood_sugar_trap", "additive_trap", "fake_zero"
    )
    path = os.path.join(output_dir(spark, "blacklist_candidates", root), "blacklist")
    write_csv_folder(rows, path)
    return read_csv_folder(spark, path, rows.schema)


def grade_labels(spark: SparkSession, root: str) -> DataFrame:
    """Rating label and product type of each product's grade."""
    p = grading.with_grade_labels(Tables(spark, root).product_snapshot)
    return p.select("product_id", "grade", "grade_label", "zero_type")


def grade_from_label(labelled: DataFrame, label_col: str = "label") -> DataFrame:
    """Recover grades from rating labels (``product_id``, label) rows."""
    return labelled.select("product_id", F.col(label_col).alias("label"), grading.grade_from_label(F.col(label_col)).alias("grade"))


def grade_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Live products per product type."""
    p = Tables(spark, root).product_snapshot.filter(F.col("deleted_at").isNull())
    return grading.with_grade_labels(p).groupBy("zero_type").agg(F.count(F.lit(1)).alias("n"))




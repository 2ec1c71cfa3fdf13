"""Registry cleaning jobs: keys, nutrients, the materials roll-up and the
nutrition–materials join. Each function reads the tables of a data folder
and returns the result as a lazy DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.functions import normalize_key
from labelaudit.operators import cleaning, materials
from labelaudit.operators.products import additive_flag as additive_expr
from labelaudit.schemas import MATERIALS_COLUMNS, NUTRIENTS, NUTRITION_TEXT_COLUMNS
from labelaudit.session import written
from labelaudit.sources.csv import compare_copies, scan_registry_csv
from labelaudit.sources.tables import Tables


def normalize_report_keys(spark: SparkSession, root: str) -> DataFrame:
    """Materials rows with normalised report numbers; rows without one dropped."""
    t = Tables(spark, root)
    return cleaning.normalize_report_keys(t.raw_materials).select(*MATERIALS_COLUMNS)


def repair_numeric_keys(spark: SparkSession, root: str) -> DataFrame:
    """Nutrition report numbers repaired into exact integer strings."""
    t = Tables(spark, root)
    return cleaning.repair_numeric_keys(t.food_nutrition, raw_name="raw_report_no").select(
        "food_code", "raw_report_no", "report_no"
    )


def coerce_nutrients(spark: SparkSession, root: str) -> DataFrame:
    """Nutrition registry with the twelve nutrients as doubles."""
    return cleaning.coerced_nutrition(Tables(spark, root).food_nutrition)


def key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Null, present and duplicated nutrition report numbers."""
    return cleaning.key_audit(Tables(spark, root).food_nutrition)


def latest_material_rows(spark: SparkSession, root: str) -> DataFrame:
    """Latest filing per distinct text of each report."""
    m = cleaning.normalize_report_keys(Tables(spark, root).raw_materials)
    return materials.latest_material_rows(m).select(
        "report_no", "raw_text", "changed_on", "ordinal", "product_name", "maker", "product_type"
    )


def materials_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One row per report with its texts in filing order."""
    return materials.rollup_materials(Tables(spark, root).raw_materials).select(
        "report_no", "raw_text", "product_name", "maker", "product_type"
    )


def joined_items(
    t: Tables, nutrition: DataFrame | None = None, prepare: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Nutrition items (normalised keys) joined to the roll-up of their reports.

    The roll-up is computed only for reports some item points at. Filings are reduced
    to the latest per text before they meet the items: a report filed very often would
    otherwise bring all its filings into one task. ``prepare`` adds columns to the
    roll-up, worked out once per report and not for each of its items.
    """
    n = t.food_nutrition if nutrition is None else nutrition
    n = n.withColumn("report_no", normalize_key(F.col("report_no"))).filter(F.col("report_no").isNotNull())
    rollup = materials.rollup_materials(t.raw_materials, n.select("report_no"))
    if prepare is not None:
        rollup = prepare(rollup)
    return n.join(rollup, "report_no", "inner")


def nutrition_materials_join(spark: SparkSession, root: str) -> DataFrame:
    """Each nutrition item with its report's rolled-up text and maker."""
    j = joined_items(Tables(spark, root))
    return j.select(
        "food_code",
        "food_name",
        "category",
        "report_no",
        "product_name",
        "maker",
        "product_type",
        "raw_text",
        "calories",
        "sugar",
    )


def text_backfill_join(spark: SparkSession, root: str) -> DataFrame:
    """Every nutrition item with its registry text, or null when none."""
    t = Tables(spark, root)
    n = t.food_nutrition.withColumn("report_no", normalize_key(F.col("report_no")))
    m = cleaning.normalize_report_keys(t.raw_materials)
    keys = n.select("report_no").filter(F.col("report_no").isNotNull()).distinct()
    rollup = materials.materials_rollup(materials.latest_material_rows(m).join(keys, "report_no", "left_semi"))
    return materials.backfill_text(n, rollup).select("food_code", "report_no", "text")


def additive_flag(spark: SparkSession, root: str) -> DataFrame:
    """Caramel colour in the raw text of each filing."""
    m = Tables(spark, root).raw_materials
    return m.select("report_no", "raw_text", additive_expr(F.col("raw_text")).alias("warning_additive"))


__all__ = [
    "NUTRIENTS",
    "NUTRITION_TEXT_COLUMNS",
    "additive_flag",
    "coerce_nutrients",
    "joined_items",
    "key_audit",
    "latest_material_rows",
    "materials_rollup",
    "normalize_report_keys",
    "nutrition_materials_join",
    "repair_numeric_keys",
    "text_backfill_join",
]


def reload_materials(materials: DataFrame, extract: str, folder: str) -> DataFrame:
    """Rebuild the materials table from a folder of CSV files in mixed charsets and
    compare it, row for row, with the table it should equal.

    The rebuilt table is written below ``folder``. Returns every distinct row with its
    number of copies on both sides; any difference raises ``ValueError``. Empty strings
    can't be told from nulls in such files and count as null.
    """
    spark = materials.sparkSession
    rebuilt = written(scan_registry_csv(spark, extract), folder, "materials")
    expected = materials.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in rebuilt.columns])
    compared = written(compare_copies(expected, rebuilt), folder, "compared")
    differing = compared.filter("table_rows <> reloaded_rows").count()
    if differing:
        raise ValueError(f"{differing} distinct rows differ between the table and its reload")
    return compared

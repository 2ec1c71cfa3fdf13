"""Ingredient-declaration filings: latest filing per text, roll-up per report,
and the join that attaches the rolled-up text to nutrition items.

Both reductions are plain aggregates (``max``/``min`` of structs and an
ordered ``collect_list``), so Spark combines rows map-side before the
shuffle. A hot report filed again and again therefore reaches the reducer as
one partial row per map task and distinct text, not as all its filings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit.functions import normalize_key, plain_double, strip_ws
from labelaudit.functions.numbers import yyyymmdd_number
from labelaudit.operators.cleaning import normalize_report_keys


def latest_material_rows(materials: DataFrame) -> DataFrame:
    """Last filing per (report_no, raw_text) by change date then ordinal.

    ``materials`` must already have normalised keys. Dates and ordinals sort
    by numeric value, nulls oldest; the descriptive fields travel with the
    winning filing (ties resolved by the fields themselves).
    """
    rank = F.struct(
        yyyymmdd_number(F.col("changed_on")).alias("d"),
        plain_double(F.col("ordinal")).alias("o"),
        F.col("product_name"),
        F.col("maker"),
        F.col("product_type"),
        F.col("changed_on"),
        F.col("ordinal"),
    )
    latest = materials.groupBy("report_no", "raw_text").agg(F.max(rank).alias("m"))
    return latest.select(
        "report_no",
        "raw_text",
        F.col("m.changed_on").alias("changed_on"),
        F.col("m.ordinal").alias("ordinal"),
        F.col("m.product_name").alias("product_name"),
        F.col("m.maker").alias("maker"),
        F.col("m.product_type").alias("product_type"),
    )


def _filing_order() -> list:
    return [
        yyyymmdd_number(F.col("changed_on")).alias("d"),
        plain_double(F.col("ordinal")).alias("o"),
        F.col("raw_text").alias("t"),
        F.col("product_name").alias("pn"),
        F.col("maker").alias("mk"),
        F.col("product_type").alias("pt"),
    ]


def materials_rollup(latest: DataFrame) -> DataFrame:
    """One row per report: texts in filing order joined with ``', '`` and the
    first non-null name, maker and type, each chosen separately."""
    order = _filing_order()

    def first_non_null(name: str):
        return F.min(F.when(F.col(name).isNotNull(), F.struct(*order, F.col(name).alias("v"))))["v"]

    texts = F.array_sort(F.collect_list(F.when(F.col("raw_text").isNotNull(), F.struct(*order))))
    rolled = latest.groupBy("report_no").agg(
        F.array_join(F.transform(texts, lambda s: s["t"]), ", ").alias("raw_text"),
        first_non_null("product_name").alias("product_name"),
        first_non_null("maker").alias("maker"),
        first_non_null("product_type").alias("product_type"),
    )
    return rolled


def rollup_materials(raw_materials: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Normalise, keep the latest filing per text and roll up per report.

    ``keys`` (a one-column frame of normalised ``report_no``) restricts the
    roll-up to the reports that will be joined. They meet the latest filings, not all
    of them, so that a report filed very often brings few rows into its task.
    """
    latest = latest_material_rows(normalize_report_keys(raw_materials))
    if keys is not None:
        latest = latest.join(keys.select("report_no").distinct(), "report_no", "left_semi")
    return materials_rollup(latest)


def nutrition_materials_join(nutrition: DataFrame, rollup: DataFrame) -> DataFrame:
    """Inner join of nutrition items (normalised keys) with the roll-up.

    The roll-up has one row per report, so repeated nutrition rows survive as
    repeated output rows. Items pointing at a hot report are skewed on the
    probe side only; adaptive skew-join splitting handles them.
    """
    n = nutrition.withColumn("report_no", normalize_key(F.col("report_no"))).filter(
        F.col("report_no").isNotNull()
    )
    return n.join(rollup, "report_no", "inner")


def backfill_text(nutrition: DataFrame, rollup: DataFrame) -> DataFrame:
    """Each item with its report's text; blank or ``nan`` is missing.

    Items without a report number stay out of the join, where they would all meet in
    one task.
    """
    n = nutrition.withColumn("report_no", normalize_key(F.col("report_no")))
    t = strip_ws(F.col("raw_text"))
    texts = rollup.select("report_no", F.when((t != "") & (t != "nan"), F.col("raw_text")).alias("text"))
    found = n.filter(F.col("report_no").isNotNull()).join(texts, "report_no", "left")
    return found.unionByName(n.filter(F.col("report_no").isNull()).withColumn("text", F.lit(None).cast("string")))

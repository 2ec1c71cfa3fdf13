"""Scoring jobs over the published product table: ingredient statistics,
per-grade saturation, band scores, explanations and grade conflicts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.operators import scoring
from labelaudit.plans.mentions import product_mentions
from labelaudit.session import output_dir
from labelaudit.sources.csv import read_csv_folder, write_csv_folder
from labelaudit.sources.tables import Tables


def stats_of(t: Tables) -> DataFrame:
    return scoring.product_stats(product_mentions(t, live_only=True))


def product_ingredient_detail(spark: SparkSession, root: str) -> DataFrame:
    """Live products with their linked watch-list ingredients (or one row of nulls)."""
    p = product_mentions(Tables(spark, root), live_only=True)
    links = scoring.known_links(F.col("mentions"))
    x = p.select("product_id", "grade", "warning_additive", F.explode_outer(links).alias("m"))
    return x.select(
        "product_id",
        "grade",
        "warning_additive",
        F.col("m.code").alias("ingredient_code"),
        F.col("m.risk_level").alias("risk_level"),
        F.col("m.ingredient_type").alias("ingredient_type"),
        F.col("m.name").alias("ingredient_name"),
        F.col("m.sequence").alias("sequence"),
    )


def product_ingredient_stats(spark: SparkSession, root: str) -> DataFrame:
    """Premium and warning counts, weights and names per live product."""
    return stats_of(Tables(spark, root))


def written_stats(spark: SparkSession, root: str) -> DataFrame:
    """The statistics written once and read back: saturation and score both need
    them, and matching the texts is the costly part."""
    path = os.path.join(output_dir(spark, "product_stats", root), uuid.uuid4().hex)
    stats_of(Tables(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def grade_saturation(spark: SparkSession, root: str) -> DataFrame:
    """Exact 95th-percentile weights per grade."""
    return scoring.grade_saturation(stats_of(Tables(spark, root)))


def approx_grade_saturation(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based 95th-percentile weights per grade, for very large tables."""
    return scoring.grade_saturation(stats_of(Tables(spark, root)), approximate=True)


def scored(stats: DataFrame, saturation: DataFrame) -> DataFrame:
    """Stats of banded grades with their saturation and score."""
    return scoring.with_saturation(stats, saturation).withColumn("score", scoring.score_column())


def band_score(spark: SparkSession, root: str) -> DataFrame:
    """0–100 score of each live product inside its grade's band."""
    s = written_stats(spark, root)
    return scored(s, scoring.grade_saturation(s)).select("product_id", "grade", "score")


def explained(stats: DataFrame, saturation: DataFrame, templates=scoring.SummaryTemplates()) -> DataFrame:
    """Stats with reason, cited names and summary (every grade kept)."""
    j = stats.join(saturation, stats["grade"].eqNullSafe(saturation["grade"]), "left").drop(saturation["grade"])
    return j.withColumns(scoring.reason_columns(templates))


def summary_text(spark: SparkSession, root: str) -> DataFrame:
    """Explanation reason, cited names and summary of each live product."""
    s = written_stats(spark, root)
    return explained(s, scoring.grade_saturation(s)).select("product_id", "reason", "names", "summary")


def top_evidence_names(spark: SparkSession, root: str) -> DataFrame:
    """First two warning and premium names of each live product."""
    return scoring.top_evidence(stats_of(Tables(spark, root)))


def conflicts_of(scored_stats: DataFrame) -> DataFrame:
    return (
        scored_stats.withColumn("conflict_type", scoring.conflict_type())
        .filter(F.col("conflict_type").isNotNull())
        .select("product_id", "grade", "score", "premium_count", "warning_count", "conflict_type")
    )


def grade_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Live products whose grade contradicts their matched ingredients, also
    written as a CSV folder (with its header when there are none)."""
    s = written_stats(spark, root)
    rows = conflicts_of(scored(s, scoring.grade_saturation(s)))
    path = os.path.join(output_dir(spark, "grade_conflicts", root), "conflicts")
    write_csv_folder(rows, path)
    return read_csv_folder(spark, path, rows.schema)


def conflict_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of products per conflict type."""
    return grade_conflicts(spark, root).groupBy("conflict_type").agg(F.count(F.lit(1)).alias("n"))


def band_edge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Scored products per grade at the band ceiling and floor."""
    return scoring.band_edge_counts(band_score(spark, root))

"""Whole pipeline jobs: grading, the product stage, the mention table, the
full publish, and the stage funnel.

Each job writes its tables below the session's shared output folder and
returns its main table read back from storage, so later steps start from
materialised data rather than a long lineage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelaudit.functions import plain_double, repair_key, strip_ws
from labelaudit.operators import claims, cleaning, grading, matching, products, scoring, tokens, watchlist
from labelaudit.operators.ids import dense_ids
from labelaudit.plans.registry import joined_items
from labelaudit.plans.scoring import conflicts_of, explained
from labelaudit.plans.vocabulary import CLUSTER_THRESHOLD, clusters_of
from labelaudit.schemas import PRODUCT
from labelaudit.session import is_written, output_dir
from labelaudit.sources.csv import write_csv_folder
from labelaudit.sources.snapshots import input_identity, mark_published, open_snapshot, published_snapshot
from labelaudit.sources.tables import Tables

GRADED_COLUMNS = (
    "food_code",
    "food_name",
    "category",
    "report_no",
    "maker",
    "raw_text",
    "std_text",
    "calories",
    "sugar",
    "sodium",
    "grade",
    "fake_zero",
    "fake_zero_only",
    "natural_zero",
    "blood_sugar_trap",
    "additive_trap",
    "grade_label",
    "zero_type",
)

STAGE_COLUMNS = (
    "external_code",
    "name",
    "category_name",
    "raw_materials",
    "grade",
    "warning_additive",
    "calories",
    "sugar",
    "sodium",
)


PUBLISH_INPUTS = (
    "food_nutrition",
    "raw_materials",
    "food_category",
    "ingredient_master",
    "ingredient_synonym",
    "token_vectors",
)


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _save_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, built and written first unless a stopped run of the
    same snapshot left it complete."""
    return spark.read.parquet(path) if is_written(spark, path) else _save(build(), path)


def graded_claims(
    t: Tables, out: str | None = None, threshold: float = CLUSTER_THRESHOLD, clusters: DataFrame | None = None
) -> DataFrame:
    """Claim-making joined items with standardised text, grade and labels.

    With ``out`` the cluster report and the grade-3 blacklist are written
    beside the graded table. ``clusters`` are token clusters made before.
    """
    clusters = clusters_of(t, threshold) if clusters is None else clusters
    canonical = tokens.canonical_names(clusters, tokens.token_frequencies(t.raw_materials))
    if out is not None:
        canonical = _save(canonical, os.path.join(out, "token_clusters"))
        canonical.orderBy("cluster", "token").write.mode("overwrite").parquet(os.path.join(out, "cluster_report"))
    aliases = tokens.alias_table(canonical)
    claimed = claims.claim_filter(t.food_nutrition)
    items = joined_items(t, claimed, lambda reports: tokens.with_standardized(reports, aliases))
    wl = watchlist.Watchlist.from_master(t.ingredient_master)
    g = grading.rule_grade(items, "std_text", wl)
    g = grading.with_grade_labels(g).withColumns(
        {c: plain_double(F.col(c)) for c in ("calories", "sugar", "sodium")}
    )
    g = g.select(*GRADED_COLUMNS)
    if out is not None:
        g = _save(g, os.path.join(out, "graded"))
        write_csv_folder(g.filter(F.col("grade") == 3), os.path.join(out, "blacklist"))
    return g


def grade_zero_claims(spark: SparkSession, root: str) -> DataFrame:
    """Registries to graded claim-making items (graded table, cluster report
    and blacklist file written)."""
    return graded_claims(Tables(spark, root), output_dir(spark, "grade_zero_claims", root))


def product_stage(graded: DataFrame) -> DataFrame:
    """One product row per repaired code (longest name), every null-code row."""
    p = graded.filter(F.col("calories").isNotNull()).select(
        repair_key(F.col("report_no")).alias("external_code"),
        F.col("food_name").alias("name"),
        F.col("category").alias("category_name"),
        F.col("std_text").alias("raw_materials"),
        grading.grade_from_label(F.col("grade_label")).alias("grade"),
        products.additive_flag(F.col("raw_text")).alias("warning_additive"),
        F.bround("calories", 0).cast("int").alias("calories"),
        "sugar",
        "sodium",
        "food_code",
    )
    return products.longest_name_dedup(p, "external_code", "name", "food_code").select(*STAGE_COLUMNS)


def build_product_stage(spark: SparkSession, root: str) -> DataFrame:
    """Graded items to the product stage table (codes checked unique)."""
    t = Tables(spark, root)
    out = output_dir(spark, "build_product_stage", root)
    stage = product_stage(graded_claims(t, out))
    cleaning.assert_unique_keys(stage, "external_code")
    return _save(stage, os.path.join(out, "product_stage"))


def mention_rows(graded: DataFrame, dictionary: matching.Dictionary) -> DataFrame:
    """Watch-list mentions of every graded row in label order.

    All items of a report have the same text, which may be long: each distinct text is
    matched once, and the rows get its mentions by its digest.
    """
    std = strip_ws(F.col("std_text"))
    text = F.when(std.isNull() | (std == "") | (std == "nan"), F.col("raw_text")).otherwise(F.col("std_text"))
    g = graded.select(repair_key(F.col("report_no")).alias("external_food_code"), text.alias("_text"))
    texts = matching.with_mentions(dictionary.spans(tokens.distinct_texts(g, "_text"), "_text"))
    found = texts.select(tokens.text_key(F.col("_text")).alias("text_key"), "mentions")
    m = g.select("external_food_code", tokens.text_key(F.col("_text")).alias("text_key")).join(found, "text_key")
    # An inner explode would let Spark test for mentions, and so match, before the texts
    # are made distinct.
    x = m.select("external_food_code", F.explode_outer("mentions").alias("m")).filter(F.col("m").isNotNull())
    return x.select(
        "external_food_code",
        F.col("m.code").alias("ingredient_code"),
        F.col("m.surface").alias("ingredient_name"),
        F.col("m.sequence").alias("sequence"),
    )


def build_mention_table(spark: SparkSession, root: str) -> DataFrame:
    """Graded items to the mention table (text backfilled from raw text)."""
    t = Tables(spark, root)
    out = output_dir(spark, "build_mention_table", root)
    m = mention_rows(graded_claims(t, out), matching.Dictionary(t.ingredient_synonym, t.ingredient_master))
    return _save(m, os.path.join(out, "mentions"))


def publish(t: Tables, out: str) -> DataFrame:
    """Full reload into a new snapshot below ``out``: ingredient, category,
    product and bridge tables, then statistics, scores, summaries, band-edge
    counts and the conflicts file.

    Tables are written into a numbered snapshot folder that is marked
    published only at the end, so readers of the last published snapshot
    never see a half-written reload. A run stopped part-way is resumed, keeping
    the tables it already wrote completely, if the input files are still the
    same; otherwise a new snapshot is begun. Categories carry on from the last
    published snapshot, so their ids never change.
    """
    spark = t.spark
    before = published_snapshot(spark, out)
    out = open_snapshot(spark, out, input_identity(t, PUBLISH_INPUTS))

    def once(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return _save_once(spark, os.path.join(out, name), build)

    def categories_of(stage: DataFrame) -> DataFrame:
        known = t.food_category
        if before is not None:
            known = products.category_upsert(spark.read.parquet(os.path.join(before, "food_category")), known)
        return products.category_upsert(known, stage.select(F.col("category_name").alias("name")))

    def loaded(stage: DataFrame, categories: DataFrame) -> DataFrame:
        placed = products.category_lookup(stage, categories, "category_name")
        # Rows equal in every column are interchangeable, so this order is total.
        order = [F.col("external_code").asc_nulls_last()]
        order += [F.col(c).asc_nulls_first() for c in STAGE_COLUMNS if c != "external_code"]
        return dense_ids(placed, order, "product_id").select(
            "product_id",
            "external_code",
            "name",
            "category_id",
            "raw_materials",
            "grade",
            "warning_additive",
            "calories",
            "sugar",
            "sodium",
            F.lit(0).cast("short").alias("score"),
            F.lit("").alias("summary"),
            F.lit(None).cast("timestamp").alias("deleted_at"),
        )

    def linked(graded: DataFrame, product: DataFrame, ingredient: DataFrame) -> DataFrame:
        mentions = mention_rows(graded, matching.Dictionary(t.ingredient_synonym, master))
        keyed = product.filter(F.col("external_code").isNotNull())
        keyed = keyed.select("product_id", F.col("external_code").alias("external_food_code"))
        codes = ingredient.select(F.col("id").alias("ingredient_id"), F.col("code").alias("ingredient_code"))
        return (
            mentions.join(keyed, "external_food_code", "inner")
            .join(codes, "ingredient_code", "inner")
            .groupBy("product_id", "ingredient_id")
            .agg(F.min("sequence").cast("int").alias("sequence"))
        )

    master = t.ingredient_master
    cleaning.assert_unique_keys(master, "code")
    ingredient = once("ingredient", lambda: dense_ids(master, [F.col("code").asc()]).select("id", *master.columns))
    graded = once("graded", lambda: graded_claims(t, os.path.join(out, "grading")))
    stage = once("product_stage", lambda: product_stage(graded))
    cleaning.assert_unique_keys(stage, "external_code")
    categories = once("food_category", lambda: categories_of(stage))
    product = once("product_loaded", lambda: loaded(stage, categories))
    bridge = once("product_ingredient", lambda: linked(graded, product, ingredient))
    links = bridge.join(
        ingredient.select(F.col("id").alias("ingredient_id"), "code", "name", "risk_level", "ingredient_type"), "ingredient_id"
    )
    per_product = links.groupBy("product_id").agg(
        F.array_sort(
            F.collect_list(F.struct("sequence", "code", "name", "risk_level", "ingredient_type"))
        ).alias("mentions")
    )
    live = product.filter(F.col("deleted_at").isNull()).join(per_product, "product_id", "left")
    live = live.withColumn("mentions", F.coalesce("mentions", F.array().cast(per_product.schema["mentions"].dataType)))
    stats = once("product_stats", lambda: scoring.product_stats(live))
    sat = once("saturation", lambda: scoring.grade_saturation(stats))
    from labelaudit.plans.products import rescore

    scored = once("product", lambda: rescore(product, stats, sat).select(*PRODUCT.fieldNames()))
    banded = scoring.with_saturation(stats, sat).withColumn("score", scoring.score_column())
    write_csv_folder(conflicts_of(banded), os.path.join(out, "conflicts"))
    scoring.band_edge_counts(banded).write.mode("overwrite").parquet(os.path.join(out, "band_edges"))
    explained(stats, sat).select("product_id", "reason", "names").write.mode("overwrite").parquet(os.path.join(out, "reasons"))
    log = scored.agg(F.count(F.lit(1)).alias("products"), F.count_if(F.col("deleted_at").isNull()).alias("live"))
    mark_published(log, out)
    return scored


def publish_full_reload(spark: SparkSession, root: str) -> DataFrame:
    """Replace the published tables from the registries and score them."""
    return publish(Tables(spark, root), output_dir(spark, "publish_full_reload", root))


def stage_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows surviving each cleaning and filtering stage, in order."""
    t = Tables(spark, root)
    loaded = t.food_nutrition.agg(F.count(F.lit(1)).alias("n"))
    j = claims.with_claims(joined_items(t))
    names = t.food_category.select(F.col("name").alias("category")).distinct().withColumn("_known", F.lit(True))
    j = j.join(names, "category", "left")
    claimed = claims.any_claim()
    cal = plain_double(F.col("calories")).isNotNull()
    cat = F.coalesce(F.col("_known"), F.lit(False))
    passing = claimed & cal & cat
    key = repair_key(F.col("report_no"))
    agg = j.agg(
        F.count(F.lit(1)).alias("joined"),
        F.count_if(claimed).alias("claimed"),
        F.count_if(claimed & cal).alias("with_calories"),
        F.count_if(passing).alias("categorised"),
        (F.count_distinct(F.when(passing, key)) + F.count_if(passing & key.isNull())).alias("deduplicated"),
    )
    stages = ["joined", "claimed", "with_calories", "categorised", "deduplicated"]

    def rows(df: DataFrame, named: list[tuple[int, str, str]]) -> DataFrame:
        entries = F.array(
            *[F.struct(F.lit(i).alias("step"), F.lit(s).alias("stage"), F.col(c).cast("long").alias("row_count")) for i, s, c in named]
        )
        return df.select(F.explode(entries).alias("e")).select("e.*")

    out = rows(loaded, [(1, "loaded", "n")]).unionByName(rows(agg, [(i + 2, s, s) for i, s in enumerate(stages)]))
    # Six rows: the running difference is a tiny single-partition window.
    prev = F.lag("row_count").over(Window.orderBy("step"))
    return out.withColumn("dropped", F.coalesce(prev - F.col("row_count"), F.lit(0)).cast("long"))

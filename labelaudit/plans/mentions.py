"""Ingredient mention jobs: dictionary spans, label-order mentions, allergens,
the product–ingredient bridge, reformulations and sweeteners.

Mentions depend only on the text. Every nutrition item of a report carries
the same rolled-up text, so bridge jobs match each report once and carry the
number of items per report as a count instead of repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelaudit.functions import normalize_key, plain_double, strip_ws
from labelaudit.operators import matching
from labelaudit.operators.changes import with_previous
from labelaudit.operators.materials import latest_material_rows, materials_rollup, rollup_materials
from labelaudit.operators.cleaning import coerced_nutrition, normalize_report_keys
from labelaudit.session import output_dir, written
from labelaudit.sources.tables import Tables


def dictionary(t: Tables) -> matching.Dictionary:
    return matching.Dictionary(t.ingredient_synonym, t.ingredient_master)


def product_mentions(t: Tables, live_only: bool = False) -> DataFrame:
    """Products with their accepted ``spans`` and numbered ``mentions``."""
    p = t.product_snapshot
    if live_only:
        p = p.filter(F.col("deleted_at").isNull())
    return matching.with_mentions(dictionary(t).spans(p, "raw_materials"))


def dictionary_spans(spark: SparkSession, root: str) -> DataFrame:
    """Accepted synonym spans in every product's ingredient text."""
    t = Tables(spark, root)
    p = dictionary(t).spans(t.product_snapshot, "raw_materials")
    return matching.explode_spans(p, ["product_id"]).select("product_id", "start", "stop", "surface", "code")


def ingredient_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Watch-list ingredients and allergens of each product in label order."""
    p = product_mentions(Tables(spark, root))
    m = p.select("product_id", "external_code", F.explode("mentions").alias("m"))
    rows = m.select(
        "product_id",
        "external_code",
        F.col("m.code").alias("ingredient_code"),
        F.col("m.surface").alias("ingredient_name"),
        F.col("m.sequence").alias("sequence"),
    )
    return written(rows, output_dir(spark, "ingredient_mentions", root), "mentions")


def product_allergens(spark: SparkSession, root: str) -> DataFrame:
    """Allergen codes of each live product, in label order."""
    p = product_mentions(Tables(spark, root), live_only=True)
    allergens = F.transform(F.filter("mentions", lambda m: m["ingredient_type"] == "ALLERGEN"), lambda m: m["code"])
    return p.select("product_id", allergens.alias("allergens")).filter(F.size("allergens") > 0)


def report_mentions(t: Tables) -> DataFrame:
    """One row per report some nutrition item points at: the number of such
    items and the mentions of the report's rolled-up text."""
    n = t.food_nutrition.select(normalize_key(F.col("report_no")).alias("report_no")).filter(
        F.col("report_no").isNotNull()
    )
    items = n.groupBy("report_no").agg(F.count(F.lit(1)).alias("items"))
    latest = latest_material_rows(normalize_report_keys(t.raw_materials)).join(
        items.select("report_no"), "report_no", "left_semi"
    )
    rollup = materials_rollup(latest).select("report_no", "raw_text")
    reports = items.join(rollup, "report_no", "inner")
    return matching.with_mentions(dictionary(t).spans(reports, "raw_text")).select("report_no", "items", "mentions")


def report_links(mentioned: DataFrame) -> DataFrame:
    """Lowest label position per report and ingredient code of ``report_mentions``."""
    return mentioned.select("report_no", F.explode("mentions").alias("m")).select(
        "report_no", F.col("m.code").alias("ingredient_code"), F.col("m.sequence").alias("sequence")
    )


def bridge_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lowest label position per (report, ingredient code)."""
    return report_links(report_mentions(Tables(spark, root)))


def ingredient_ids(master: DataFrame) -> DataFrame:
    """Master codes numbered 1..n by code (a fixed-size dimension)."""
    return master.select("code").distinct().withColumn(
        "ingredient_id", F.row_number().over(Window.orderBy("code")).cast("long")
    )


def _live_products(t: Tables) -> DataFrame:
    return t.product_snapshot.filter(F.col("deleted_at").isNull() & F.col("external_code").isNotNull()).select(
        "product_id", F.col("external_code").alias("report_no")
    )


def bridge_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Product–ingredient links of live products, lowest sequence per link. The
    bridge table and the counts of dropped rows are written, both from the same
    written mentions, so every text is matched once."""
    t = Tables(spark, root)
    folder = output_dir(spark, "bridge_resolve", root)
    mentioned = written(report_mentions(t), folder, "mentions")
    resolved = report_links(mentioned).join(_live_products(t), "report_no", "inner").join(
        ingredient_ids(t.ingredient_master), F.col("ingredient_code") == F.col("code"), "inner"
    )
    bridge = resolved.groupBy("product_id", "ingredient_id").agg(F.min("sequence").cast("int").alias("sequence"))
    written(dropped_mentions(t, mentioned), folder, "dropped")
    return written(bridge, folder, "bridge")


def bridge_drop_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mention rows lost on the way to product–ingredient links."""
    t = Tables(spark, root)
    return dropped_mentions(t, report_mentions(t))


def dropped_mentions(t: Tables, mentioned: DataFrame) -> DataFrame:
    """Mention rows lost to unknown products, unknown ingredients and
    duplicate links, computed from per-report counts."""
    known = F.size(F.filter("mentions", lambda m: m["name"].isNotNull()))
    r = mentioned.select("report_no", "items", F.size("mentions").alias("m_all"), known.alias("m_known"))
    live = _live_products(t).groupBy("report_no").agg(F.count(F.lit(1)).alias("products"))
    j = r.join(live, "report_no", "left").withColumn("products", F.coalesce("products", F.lit(0)))
    has = F.col("products") > 0
    agg = j.agg(
        F.sum(F.col("items") * F.col("m_all")).alias("mentions"),
        F.sum(F.when(~has, F.col("items") * F.col("m_all")).otherwise(0)).alias("unknown_product"),
        F.sum(F.when(has, F.col("items") * (F.col("m_all") - F.col("m_known"))).otherwise(0)).alias(
            "unknown_ingredient"
        ),
        F.sum(F.col("products") * F.col("m_known") * (F.col("items") - 1)).alias("duplicate"),
        F.sum(F.col("products") * F.col("m_known")).alias("kept"),
    )
    return agg.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in agg.columns])


def reformulation_report(spark: SparkSession, root: str) -> DataFrame:
    """Filings whose watch-list ingredients differ from the same report's previous
    filing, with the codes that came and went.

    Filings without text tell nothing and are passed over. They are ordered by change
    date, ordinal and text; a date that is not eight digits counts as unknown and
    comes first. A recipe that returns is a change again.
    """
    t = Tables(spark, root)
    folder = output_dir(spark, "reformulation_report", root)
    date = strip_ws(F.col("changed_on"))
    filings = normalize_report_keys(t.raw_materials).filter(strip_ws(F.col("raw_text")) != "")
    # Exactly repeated filings change nothing; they are dropped before the shuffle.
    filings = filings.select(
        "report_no",
        F.when(date.rlike("^[0-9]{8}$"), date).cast("int").alias("changed_on"),
        plain_double(F.col("ordinal")).alias("ordinal"),
        "raw_text",
    ).distinct()
    texts = dictionary(t).spans(filings.select("raw_text").distinct(), "raw_text")
    codes = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["code"])))
    coded = filings.join(texts.select("raw_text", codes.alias("codes")), "raw_text")
    compared = with_previous(coded, "report_no", ("changed_on", "ordinal", "raw_text"), "codes", folder)
    return compared.filter(F.col("codes") != F.col("previous")).select(
        "report_no",
        "changed_on",
        F.array_except("codes", "previous").alias("added"),
        F.array_except("previous", "codes").alias("removed"),
    )


def sweetener_shares(t: Tables) -> DataFrame:
    """Share of the reports filed in a year that declare each sweetener.

    Filings without a real date belong to no year. A report counts once a year,
    however often it was filed. Sweeteners that nothing declares get a share of 0.
    """
    date = strip_ws(F.col("changed_on"))
    year = F.when(date.rlike("^[0-9]{8}$"), F.year(F.try_to_timestamp(date, F.lit("yyyyMMdd"))))
    filings = normalize_report_keys(t.raw_materials).select("report_no", year.alias("year"), "raw_text")
    filings = filings.filter(F.col("year").isNotNull()).distinct()
    years = filings.select("year", "report_no").distinct().groupBy("year").agg(F.count(F.lit(1)).alias("all_reports"))
    texts = dictionary(t).spans(filings.select("raw_text").distinct(), "raw_text")
    codes = texts.select("raw_text", F.explode(F.array_distinct(F.col("spans.code"))).alias("ingredient_code"))
    declared = filings.join(codes, "raw_text").select("year", "report_no", "ingredient_code").distinct()
    declared = declared.groupBy("year", "ingredient_code").agg(F.count(F.lit(1)).alias("reports"))
    sweeteners = t.ingredient_master.filter(F.col("ingredient_type").isin("SWEETENER", "SUGAR_ALCOHOL"))
    listed = sweeteners.agg(F.collect_list(F.struct("code", "name"))).scalar()
    every = years.select("*", F.explode(listed).alias("s")).select(
        "year", F.col("s.code").alias("ingredient_code"), F.col("s.name").alias("ingredient_name"), "all_reports"
    )
    reports = F.coalesce("reports", F.lit(0).cast("long"))
    return every.join(declared, ["year", "ingredient_code"], "left").select(
        "year",
        "ingredient_code",
        "ingredient_name",
        reports.alias("reports"),
        "all_reports",
        (reports / F.col("all_reports")).alias("share"),
    )


def sweetener_trend(spark: SparkSession, root: str) -> DataFrame:
    """How the use of each sweetener develops over the filing years."""
    return sweetener_shares(Tables(spark, root))


def undeclared_sweeteners(spark: SparkSession, root: str) -> DataFrame:
    """Items with a measured sweetener that their report's ingredient text does not
    declare, one row per item and sweetener. Reports without text tell nothing."""
    t = Tables(spark, root)
    measured = coerced_nutrition(t.food_nutrition).select(
        "food_code",
        "food_name",
        normalize_key(F.col("report_no")).alias("report_no"),
        "allulose",
        "erythritol",
        "sugar_alcohol",
    )
    measured = measured.filter("report_no IS NOT NULL AND (allulose > 0 OR erythritol > 0 OR sugar_alcohol > 0)")
    texts = rollup_materials(t.raw_materials, measured.select("report_no")).filter(strip_ws(F.col("raw_text")) != "")
    spans = dictionary(t).spans(texts, "raw_text")
    declared = {
        "allulose": F.exists("spans", lambda s: s["code"] == "ALLULOSE"),
        "erythritol": F.exists("spans", lambda s: s["code"] == "ERYTHRITOL"),
        "sugar_alcohol": F.exists("spans", lambda s: s["ingredient_type"] == "SUGAR_ALCOHOL"),
    }
    missing = spans.select(
        "report_no", *[(~F.coalesce(found, F.lit(False))).alias(f"no_{name}") for name, found in declared.items()]
    )
    checks = F.array(
        *[
            F.struct(F.lit(name).alias("substance"), F.col(name).alias("amount"), F.col(f"no_{name}").alias("undeclared"))
            for name in declared
        ]
    )
    found = measured.join(missing, "report_no").select("food_code", "food_name", "report_no", F.inline(checks))
    return found.filter("amount > 0 AND undeclared").drop("undeclared")

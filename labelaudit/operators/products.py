"""Product columns, keyed deduplication and the category dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelaudit.functions import contains_any, plain_double, repair_key
from labelaudit.operators.ids import dense_ids

# Caramel colour in its two spellings, matched literally in the raw text.
ADDITIVE_SPELLINGS = ("카라멜색소", "캐러멜색소")


def additive_flag(text: Column, spellings=ADDITIVE_SPELLINGS) -> Column:
    return contains_any(text, spellings)


def product_projection(nutrition: DataFrame) -> DataFrame:
    """Items with calories, as product columns; calories rounded half-even."""
    cal = plain_double(F.col("calories"))
    return nutrition.filter(cal.isNotNull()).select(
        "food_code",
        repair_key(F.col("report_no")).alias("external_code"),
        F.col("food_name").alias("name"),
        F.col("category").alias("category_name"),
        F.bround(cal, 0).try_cast("int").alias("calories"),
        plain_double(F.col("sugar")).alias("sugar"),
        plain_double(F.col("sodium")).alias("sodium"),
    )


def longest_name_dedup(df: DataFrame, key: str, name: str, tie: str) -> DataFrame:
    """One row per non-null ``key``: longest ``name`` (null as 0 characters),
    then smallest ``tie``, then smallest ``name``. Null-key rows all stay.

    The choice is a ``min`` over a struct, an aggregate Spark combines per map
    task, so a key held by millions of rows costs one partial row per task.
    """
    cols = [c for c in df.columns]
    pick = F.struct(
        (-F.coalesce(F.length(F.col(name)), F.lit(0))).alias("_len"),
        F.col(tie).alias("_tie"),
        F.col(name).alias("_name"),
        *[F.col(c).alias(f"_c_{c}") for c in cols if c not in (key,)],
    )
    keyed = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(pick).alias("_p"))
    keyed = keyed.select(*[F.col(key) if c == key else F.col(f"_p._c_{c}").alias(c) for c in cols])
    return keyed.unionByName(df.filter(F.col(key).isNull()))


def category_upsert(existing: DataFrame, names: DataFrame) -> DataFrame:
    """Existing categories plus unseen non-null names with ids after the
    current maximum, in code-point order of name. Rerunning adds nothing."""
    incoming = names.select(F.col("name")).filter(F.col("name").isNotNull()).distinct()
    new = incoming.join(existing.select("name"), "name", "left_anti")
    max_id = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    numbered = dense_ids(new, [F.col("name").asc()], "id", start=int(max_id) + 1)
    return existing.select("id", "name").unionByName(numbered.select("id", "name"))


def category_lookup(df: DataFrame, categories: DataFrame, name_col: str = "category") -> DataFrame:
    """Replace category names by ids; unknown or null names are dropped."""
    c = categories.select(F.col("name").alias(name_col), F.col("id").alias("category_id"))
    # The planner broadcasts the dimension when its measured size allows.
    return df.join(c, name_col, "inner")

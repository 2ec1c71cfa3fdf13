"""Key normalisation, key repair and nutrient coercion (row-local, no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit.functions import normalize_key, plain_double, repair_key
from labelaudit.schemas import NUTRIENTS, NUTRITION_TEXT_COLUMNS


def normalize_report_keys(df: DataFrame, key: str = "report_no") -> DataFrame:
    """Normalise ``key`` in place and drop rows without one."""
    return df.withColumn(key, normalize_key(F.col(key))).filter(F.col(key).isNotNull())


def with_normalized_key(df: DataFrame, key: str = "report_no") -> DataFrame:
    """Normalise ``key`` in place, keeping rows whose key becomes null."""
    return df.withColumn(key, normalize_key(F.col(key)))


def repair_numeric_keys(df: DataFrame, key: str = "report_no", raw_name: str | None = None) -> DataFrame:
    """Replace ``key`` by its exact integer repair; optionally keep the raw text."""
    if raw_name:
        df = df.withColumn(raw_name, F.col(key))
    return df.withColumn(key, repair_key(F.col(key)))


def coerce_nutrients(df: DataFrame, columns: tuple[str, ...] = NUTRIENTS) -> DataFrame:
    """Turn nutrient text into doubles; unparseable text becomes null."""
    return df.withColumns({c: plain_double(F.col(c)) for c in columns})


def coerced_nutrition(nutrition: DataFrame) -> DataFrame:
    """The nutrition registry with typed nutrients and untouched text columns."""
    return coerce_nutrients(nutrition).select(*NUTRITION_TEXT_COLUMNS, *NUTRIENTS)


def key_audit(df: DataFrame, key: str = "report_no") -> DataFrame:
    """One row of key statistics after normalisation.

    ``surplus_nonnull`` is the number of rows beyond the first per non-null
    key; it must be 0 before a keyed publish.
    """
    k = normalize_key(F.col(key))
    stats = df.select(k.alias("k")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("k").isNull()).alias("null_keys"),
        F.count("k").alias("present_keys"),
        F.count_distinct("k").alias("distinct_keys"),
    )
    return stats.select(
        "row_count",
        "null_keys",
        "present_keys",
        "distinct_keys",
        (
            F.col("row_count")
            - F.col("distinct_keys")
            - F.when(F.col("null_keys") > 0, F.lit(1)).otherwise(F.lit(0))
        ).alias("surplus_with_nulls"),
        (F.col("present_keys") - F.col("distinct_keys")).alias("surplus_nonnull"),
    )


def assert_unique_keys(df: DataFrame, key: str) -> None:
    """Fail when a non-null ``key`` value occurs twice (one aggregate job)."""
    row = df.select(F.col(key).alias("k")).agg(
        F.count("k").alias("present"), F.count_distinct("k").alias("distinct")
    ).first()
    if row is not None and row["present"] != row["distinct"]:
        raise ValueError(f"{row['present'] - row['distinct']} duplicate non-null values of {key}")

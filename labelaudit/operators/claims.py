"""Marketing-claim flags on food names and their test against measurements."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelaudit.functions import contains_any, plain_double

# Claim keywords by flag, matched as literal, case-sensitive substrings of the
# food name: calorie, sugar, general ("zero") and low claims.
CLAIM_KEYWORDS: Mapping[str, Sequence[str]] = {
    "cal": ("0kcal", "영칼로리", "제로칼로리", "무열량"),
    "sug": ("슈가프리", "무설탕", "제로슈거", "무당", "무가당"),
    "gen": ("제로",),
    "low": ("저당", "로우슈거", "저칼로리", "라이트"),
}

CLAIM_FLAGS = ("cal", "sug", "gen", "low")


@dataclass(frozen=True)
class Limits:
    """Strict per-serving limits a zero claim must meet."""

    sugar: float = 0.5
    calories: float = 5.0


def claim_columns(name: Column, keywords: Mapping[str, Sequence[str]] = CLAIM_KEYWORDS) -> dict[str, Column]:
    return {flag: contains_any(name, keywords.get(flag, ())) for flag in CLAIM_FLAGS}


def with_claims(df: DataFrame, name_col: str = "food_name", keywords=CLAIM_KEYWORDS) -> DataFrame:
    """Add the four claim flags (false for null names)."""
    return df.withColumns(claim_columns(F.col(name_col), keywords))


def any_claim() -> Column:
    return F.col("cal") | F.col("sug") | F.col("gen") | F.col("low")


def claim_filter(df: DataFrame, name_col: str = "food_name", keywords=CLAIM_KEYWORDS) -> DataFrame:
    """Rows whose name makes at least one claim, with the flags."""
    return with_claims(df, name_col, keywords).filter(any_claim())


def with_violation_flags(
    df: DataFrame,
    sugar: Column | None = None,
    calories: Column | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Add ``sugar_ok``, ``calories_ok`` and ``fake_zero``.

    Expects the claim flags. A missing measurement fails its limit; a sugar
    claim ignores calories.
    """
    sugar = plain_double(F.col("sugar")) if sugar is None else sugar
    calories = plain_double(F.col("calories")) if calories is None else calories
    ps = F.coalesce(sugar < limits.sugar, F.lit(False))
    pc = F.coalesce(calories < limits.calories, F.lit(False))
    df = df.withColumns({"sugar_ok": ps, "calories_ok": pc})
    cal, sug, gen, low = (F.col(c) for c in CLAIM_FLAGS)
    ps, pc = F.col("sugar_ok"), F.col("calories_ok")
    fake = ((cal | (gen & ~sug & ~low)) & ~(ps & pc)) | (sug & ~ps)
    return df.withColumn("fake_zero", fake)

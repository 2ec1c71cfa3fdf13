"""Ingredient statistics, saturation, band scores, summaries and conflicts.

Per-product statistics are computed inside each row from its mention array
(no shuffle). The only aggregate is the per-grade saturation, whose result
(one row per grade 1–3) is broadcast back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Score band (lo, hi) per grade; bands 2 and 3 overlap.
BANDS = {1: (70, 100), 2: (40, 69), 3: (0, 59)}

WEIGHT_EXPONENT = 1.75
SATURATION_QUANTILE = 0.95
SATURATION_FLOOR = 1e-6
ADDITIVE_PENALTY = 0.3
APPROX_ACCURACY = 10_000

REASONS = (
    "premium_with_warning",
    "premium_with_additive",
    "additive",
    "warning",
    "over_limit",
    "premium_but_flagged",
    "premium",
    "flagged_by_rule",
    "plain",
)


@dataclass(frozen=True)
class SummaryTemplates:
    """Replaceable wording of the product explanations.

    ``{names}`` is replaced by the cited ingredient names and ``{verdict}`` by
    the grade's verdict; reasons 1 and 2 carry their own caution.
    """

    verdicts: dict = field(
        default_factory=lambda: {
            1: "consistent with its zero claim",
            2: "partly consistent with its zero claim",
            3: "not consistent with its zero claim",
        }
    )
    reasons: dict = field(
        default_factory=lambda: {
            "premium_with_warning": "Premium sweeteners, but also {names}; check the label before trusting the claim",
            "premium_with_additive": "Premium sweeteners, but also caramel colour; check the label before trusting the claim",
            "additive": "Contains caramel colour, {verdict}",
            "warning": "Contains {names}, which can raise blood sugar, {verdict}",
            "over_limit": "Sugar or calories exceed the zero limits, {verdict}",
            "premium_but_flagged": "Sweetened mainly with {names} but flagged by the rules, {verdict}",
            "premium": "Sweetened mainly with {names}, {verdict}",
            "flagged_by_rule": "Flagged by the grading rules, {verdict}",
            "plain": "No notable sweeteners or warning ingredients, {verdict}",
        }
    )
    unknown_verdict: str = "not graded"


def position_weight(seq: Column) -> Column:
    """seq^-1.75 for seq >= 1, else 0 (null included)."""
    return F.when(seq >= 1, F.pow(seq.cast("double"), -WEIGHT_EXPONENT)).otherwise(F.lit(0.0))


def is_premium(m: Column) -> Column:
    return F.coalesce(m["risk_level"] == "PREMIUM", F.lit(False))


def is_warning(m: Column) -> Column:
    return F.coalesce(
        (m["risk_level"] == "WARNING") & ~m["ingredient_type"].isin("COLOR", "ALLERGEN"), F.lit(False)
    )


def known_links(mentions: Column) -> Column:
    """Mentions whose code is in the master (they carry its name)."""
    return F.filter(mentions, lambda m: m["name"].isNotNull())


def stats_columns(mentions_col: str = "mentions") -> dict[str, Column]:
    links = known_links(F.col(mentions_col))
    prem = F.filter(links, is_premium)
    warn = F.filter(links, is_warning)

    def weight(arr: Column) -> Column:
        return F.aggregate(arr, F.lit(0.0), lambda acc, m: acc + position_weight(m["sequence"]))

    return {
        "premium_count": F.size(prem).cast("long"),
        "warning_count": F.size(warn).cast("long"),
        "premium_weight": weight(prem),
        "warning_weight": weight(warn),
        "premium_names": F.transform(prem, lambda m: m["name"]),
        "warning_names": F.transform(warn, lambda m: m["name"]),
    }


STATS_COLUMNS = (
    "product_id",
    "grade",
    "warning_additive",
    "sugar",
    "calories",
    "premium_count",
    "warning_count",
    "premium_weight",
    "warning_weight",
    "premium_names",
    "warning_names",
)


def product_stats(products_with_mentions: DataFrame) -> DataFrame:
    return products_with_mentions.withColumns(stats_columns()).select(*STATS_COLUMNS)


def grade_saturation(stats: DataFrame, approximate: bool = False) -> DataFrame:
    """95th-percentile weights per grade, floored at 1e-6.

    Exact mode uses ``percentile`` (linear interpolation between closest
    ranks); its buffer holds one count per distinct weight and merges
    map-side. Approximate mode uses a quantile sketch whose rank error is at
    most n / 10,000.
    """
    q = SATURATION_QUANTILE
    if approximate:
        p = F.percentile_approx("premium_weight", q, APPROX_ACCURACY)
        w = F.percentile_approx("warning_weight", q, APPROX_ACCURACY)
    else:
        p = F.percentile("premium_weight", F.lit(q))
        w = F.percentile("warning_weight", F.lit(q))
    agg = stats.groupBy("grade").agg(p.alias("_p"), w.alias("_w"))
    return agg.select(
        "grade",
        F.greatest(F.col("_p"), F.lit(SATURATION_FLOOR)).alias("premium_sat"),
        F.greatest(F.col("_w"), F.lit(SATURATION_FLOOR)).alias("warning_sat"),
    )


def _band(grade: Column, pick: int) -> Column:
    expr = None
    for g, b in BANDS.items():
        expr = F.when(grade == g, F.lit(b[pick])) if expr is None else expr.when(grade == g, F.lit(b[pick]))
    return expr


def with_saturation(stats: DataFrame, saturation: DataFrame) -> DataFrame:
    """Attach each row's grade saturation; only grades with a band join, so
    the broadcast side has at most one row per band."""
    sat = saturation.filter(F.col("grade").isin(*BANDS.keys()))
    return stats.join(F.broadcast(sat), "grade", "inner")


def score_column() -> Column:
    lo, hi = _band(F.col("grade"), 0).cast("double"), _band(F.col("grade"), 1).cast("double")
    width = hi - lo
    half = width / 2
    mid = lo + half
    ratio_p = F.log1p(F.col("premium_weight")) / F.log1p(F.col("premium_sat"))
    ratio_w = F.log1p(F.col("warning_weight")) / F.log1p(F.col("warning_sat"))
    adj = half * ratio_p - half * ratio_w
    adj = F.least(F.greatest(adj, -half), half)
    raw = mid + adj - F.when(F.col("warning_additive"), ADDITIVE_PENALTY * width).otherwise(F.lit(0.0))
    return F.least(F.greatest(F.bround(raw, 0), lo), hi).cast("short")


def reason_columns(templates: SummaryTemplates = SummaryTemplates()) -> dict[str, Column]:
    g = F.col("grade")
    add = F.coalesce(F.col("warning_additive"), F.lit(False))
    has_warn = F.size("warning_names") > 0
    has_prem = F.size("premium_names") > 0
    saturated = F.coalesce(F.col("premium_weight") >= F.col("premium_sat"), F.lit(False))
    over = F.coalesce(F.col("sugar") >= 0.5, F.lit(False)) | F.coalesce(F.col("calories") >= 5, F.lit(False))
    reason = (
        F.when((g == 1) & has_warn, F.lit(REASONS[0]))
        .when((g == 1) & add, F.lit(REASONS[1]))
        .when(add, F.lit(REASONS[2]))
        .when(has_warn, F.lit(REASONS[3]))
        .when((g == 3) & over, F.lit(REASONS[4]))
        .when((g == 3) & has_prem & saturated, F.lit(REASONS[5]))
        .when(has_prem & saturated, F.lit(REASONS[6]))
        .when(g == 3, F.lit(REASONS[7]))
        .otherwise(F.lit(REASONS[8]))
    )
    top_warn = F.array_join(F.slice("warning_names", 1, 2), ", ")
    top_prem = F.array_join(F.slice("premium_names", 1, 2), ", ")
    names = F.when(reason.isin(REASONS[0], REASONS[3]), top_warn).when(reason.isin(REASONS[5], REASONS[6]), top_prem)
    verdict = None
    for grade, text in templates.verdicts.items():
        verdict = F.when(g == grade, F.lit(text)) if verdict is None else verdict.when(g == grade, F.lit(text))
    verdict = verdict.otherwise(F.lit(templates.unknown_verdict))
    summary = None
    for r in REASONS:
        fmt = templates.reasons[r].replace("{names}", "%1$s").replace("{verdict}", "%2$s")
        rendered = F.format_string(fmt, F.coalesce(names, F.lit("")), verdict)
        summary = F.when(reason == r, rendered) if summary is None else summary.when(reason == r, rendered)
    return {"reason": reason, "names": names, "summary": summary}


def top_evidence(stats: DataFrame) -> DataFrame:
    return stats.select(
        "product_id",
        F.array_join(F.slice("warning_names", 1, 2), ", ").alias("top_warning"),
        F.array_join(F.slice("premium_names", 1, 2), ", ").alias("top_premium"),
    )


def conflict_type() -> Column:
    g, p, w = F.col("grade"), F.col("premium_count"), F.col("warning_count")
    return F.when((g == 1) & (w > 0), F.lit("grade1_but_has_warning")).when(
        (g == 3) & (p > 0) & (w == 0), F.lit("grade3_but_only_premium")
    )


def band_edge_counts(scored: DataFrame) -> DataFrame:
    """Products per grade at the band ceiling and floor; every band appears."""
    bands = scored.sparkSession.createDataFrame(
        [(g, lo, hi) for g, (lo, hi) in BANDS.items()], "grade int, lo int, hi int"
    )
    counts = scored.groupBy("grade").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("score") == _band(F.col("grade"), 1)).alias("at_ceiling"),
        F.count_if(F.col("score") == _band(F.col("grade"), 0)).alias("at_floor"),
    )
    out = bands.join(counts, "grade", "left")
    return out.select(
        "grade",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("at_ceiling", F.lit(0)).cast("long").alias("at_ceiling"),
        F.coalesce("at_floor", F.lit(0)).cast("long").alias("at_floor"),
    )

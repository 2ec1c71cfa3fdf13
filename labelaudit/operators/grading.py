"""Rule grading of claim-making items and the grade labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelaudit.functions import strip_ws
from labelaudit.operators.claims import Limits, with_violation_flags
from labelaudit.operators.watchlist import Watchlist, with_watchlist_flags

# Grade → (rating label, product type); any other grade is unknown.
GRADE_LABELS = {1: ("Good", "Type S"), 2: ("보통", "Type A"), 3: ("Bad", "Type B")}
UNKNOWN_LABEL = ("보통", "미상")

# Rating label → grade; unknown or missing labels count as grade 3.
LABEL_GRADES = {"Good": 1, "보통": 2, "Bad": 3}
DEFAULT_LABEL_GRADE = 3


def rule_grade_columns() -> dict[str, Column]:
    """Grade and evidence flags from claim, measurement and group flags."""
    cal, sug, gen, low = (F.col(c) for c in ("cal", "sug", "gen", "low"))
    ps, pc, fake = F.col("sugar_ok"), F.col("calories_ok"), F.col("fake_zero")
    blood, additive = F.col("blood"), F.col("additive")
    trap = blood | additive
    no_claim = ~(cal | sug | gen | low)
    natural = ps & pc & no_claim & ~F.col("any_sweetener")
    premium_only = F.col("premium") & ~F.col("synthetic")
    grade = (
        F.when(trap, F.lit(3))
        .when(~fake & (natural | (premium_only & ps & (sug | low | (pc & (cal | gen))))), F.lit(1))
        .when(ps | low | (fake & ~trap), F.lit(2))
        .otherwise(F.lit(3))
    )
    return {
        "grade": grade.cast("int"),
        "fake_zero_only": fake & ~trap,
        "natural_zero": natural,
        "blood_sugar_trap": blood,
        "additive_trap": additive,
    }


def rule_grade(
    df: DataFrame,
    text_col: str,
    watchlist: Watchlist,
    sugar: Column | None = None,
    calories: Column | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Grade rows that carry the claim flags; ``text_col`` is searched for
    watch-list names. Works on unfiltered rows too."""
    df = with_violation_flags(df, sugar, calories, limits)
    df = with_watchlist_flags(df, text_col, watchlist)
    return df.withColumns(rule_grade_columns())


def label_columns(grade: Column) -> dict[str, Column]:
    label = F.lit(UNKNOWN_LABEL[0])
    typ = F.lit(UNKNOWN_LABEL[1])
    lab_expr, typ_expr = None, None
    for g, (lab, zt) in GRADE_LABELS.items():
        lab_expr = (F.when(grade == g, F.lit(lab)) if lab_expr is None else lab_expr.when(grade == g, F.lit(lab)))
        typ_expr = (F.when(grade == g, F.lit(zt)) if typ_expr is None else typ_expr.when(grade == g, F.lit(zt)))
    return {"grade_label": lab_expr.otherwise(label), "zero_type": typ_expr.otherwise(typ)}


def with_grade_labels(df: DataFrame, grade_col: str = "grade") -> DataFrame:
    return df.withColumns(label_columns(F.col(grade_col)))


def grade_from_label(label: Column) -> Column:
    """Numeric grade of a rating label (stripped, exact); else 3."""
    s = strip_ws(label)
    expr = None
    for lab, g in LABEL_GRADES.items():
        expr = F.when(s == lab, F.lit(g)) if expr is None else expr.when(s == lab, F.lit(g))
    return expr.otherwise(F.lit(DEFAULT_LABEL_GRADE)).cast("int")

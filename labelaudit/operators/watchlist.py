"""The watch-list: ingredient master, its groups and the matching dictionary.

The master and its synonyms are small dimension tables. Grading turns the
group names into literal substring tests, so the names are read once on the
driver, behind an explicit size bound.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelaudit.functions import contains_any, found_names

GROUPS = ("premium", "synthetic", "blood", "additive")


def group_membership(master: DataFrame) -> DataFrame:
    """(grp, name, code) rows; a name may belong to two groups.

    premium: risk PREMIUM; synthetic: GENERAL; blood: WARNING except types
    COLOR and ALLERGEN; additive: type COLOR at any risk.
    """
    risk, typ = F.col("risk_level"), F.col("ingredient_type")
    groups = F.array_compact(
        F.array(
            F.when(risk == "PREMIUM", F.lit("premium")),
            F.when(risk == "GENERAL", F.lit("synthetic")),
            F.when((risk == "WARNING") & ~typ.isin("COLOR", "ALLERGEN"), F.lit("blood")),
            F.when(typ == "COLOR", F.lit("additive")),
        )
    )
    return master.select(F.explode(groups).alias("grp"), "name", "code")


def watchlist_groups(master: DataFrame) -> DataFrame:
    """One row per (grp, name), as published for review."""
    return group_membership(master).groupBy("grp", "name").agg(F.min("code").alias("code"))


@dataclass(frozen=True)
class Watchlist:
    """Group name lists, resolved once from the master table."""

    premium: tuple[str, ...]
    synthetic: tuple[str, ...]
    blood: tuple[str, ...]
    additive: tuple[str, ...]

    @classmethod
    def from_master(cls, master: DataFrame) -> Watchlist:
        rows = group_membership(master).filter(F.col("name").isNotNull()).collect()
        by = {g: sorted({r["name"] for r in rows if r["grp"] == g}) for g in GROUPS}
        return cls(*(tuple(by[g]) for g in GROUPS))

    def flag_columns(self, text: Column) -> dict[str, Column]:
        cols = {g: contains_any(text, getattr(self, g)) for g in GROUPS}
        cols["any_sweetener"] = cols["premium"] | cols["synthetic"] | cols["blood"]
        return cols

    def trap_names(self, text: Column) -> Column:
        return found_names(text, self.blood + self.additive)


def with_watchlist_flags(df: DataFrame, text_col: str, watchlist: Watchlist) -> DataFrame:
    """Add premium, synthetic, blood, additive and any_sweetener flags."""
    return df.withColumns(watchlist.flag_columns(F.col(text_col)))


def matching_dictionary(synonyms: DataFrame, master: DataFrame, known_only: bool = True) -> DataFrame:
    """Synonyms with master attributes, ranked longest first, then priority.

    ``known_only`` drops synonyms whose code is not in the master; otherwise
    they keep null attributes (they still block shorter matches). Both tables
    are fixed-size dimensions, so the global rank runs in one task.
    """
    m = master.select("code", "risk_level", "ingredient_type", "name")
    d = synonyms.join(m, "code", "inner" if known_only else "left")
    d = d.withColumn("length", F.length("surface"))
    w = Window.orderBy(F.col("length").desc(), F.col("priority").asc(), F.col("surface"), F.col("code"))
    return d.withColumn("match_rank", F.row_number().over(w)).select(
        "surface", "code", "priority", "length", "match_rank", "risk_level", "ingredient_type", "name"
    )


def validate_master(master: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Fail when master codes repeat; return synonyms whose code is unknown."""
    dup = master.groupBy("code").count().filter(F.col("count") > 1).limit(5).collect()
    if dup:
        raise ValueError("ingredient master repeats codes: " + ", ".join(str(r["code"]) for r in dup))
    return synonyms.join(master.select("code"), "code", "left_anti")

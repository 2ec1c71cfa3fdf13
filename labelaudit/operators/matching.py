"""Longest-first, non-overlapping dictionary matching and label-order mentions.

Greedy matching is sequential within one text and parallel across texts:

1. Rank synonyms by length descending, then priority.
2. For each synonym in rank order take every occurrence, left to right,
   overlapping occurrences included.
3. Accept a span unless it overlaps an already accepted span; touching spans
   do not overlap and a rejected span blocks nothing.

A regex alternation would prefer the leftmost match and an overlap anti-join
would let rejected spans block others, so the fold is explicit.

Small dictionaries (bounded by ``MAX_LITERAL_ENTRIES``) ship with the task
and each text is folded by an Arrow-batched pandas UDF: a per-text helper
with no shuffle. (The same fold as Spark higher-order functions over a literal
dictionary compiles to a method too large for code generation and then runs
interpreted, orders of magnitude slower.) Larger dictionaries are matched by
an equi-join of text substrings on the surface form, whose candidates are
folded with higher-order functions, so nothing unbounded is held by the
driver or a single task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelaudit.operators.watchlist import matching_dictionary

MAX_LITERAL_ENTRIES = 10_000

SPAN_TYPE = T.StructType(
    [
        T.StructField("start", T.IntegerType()),
        T.StructField("stop", T.IntegerType()),
        T.StructField("surface", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("ingredient_type", T.StringType()),
    ]
)

_SPAN_FIELDS = [f.name for f in SPAN_TYPE.fields]
_SPAN_DDL = "array<struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in SPAN_TYPE.fields) + ">>"


def _span(start: Column, entry: Column) -> Column:
    return F.struct(
        start.cast("int").alias("start"),
        (start + entry["length"]).cast("int").alias("stop"),
        entry["surface"].alias("surface"),
        entry["code"].alias("code"),
        entry["name"].alias("name"),
        entry["risk_level"].alias("risk_level"),
        entry["ingredient_type"].alias("ingredient_type"),
    )


def greedy_accept(candidates: Column) -> Column:
    """Fold candidate spans (in rank order, then start) into accepted spans."""
    empty = F.array().cast(_SPAN_DDL)

    def step(acc: Column, c: Column) -> Column:
        overlaps = F.exists(acc, lambda a: (a["start"] < c["stop"]) & (c["start"] < a["stop"]))
        return F.when(overlaps, acc).otherwise(F.concat(acc, F.array(c)))

    return F.aggregate(candidates, empty, step)


def by_position(spans: Column) -> Column:
    """Accepted spans sorted by start (struct order starts with ``start``)."""
    return F.array_sort(spans)


def first_per_code(sorted_spans: Column) -> Column:
    """Keep the earliest span of each code."""
    return F.filter(
        sorted_spans,
        lambda s, i: ~F.exists(F.slice(sorted_spans, F.lit(1), i), lambda p: p["code"] == s["code"]),
    )


def greedy_spans(text: str | None, entries: list[tuple]) -> list[dict]:
    """Accepted spans of one text, sorted by start.

    ``entries`` are (surface, length, code, name, risk_level,
    ingredient_type) in rank order. Every occurrence of each surface is tried
    left to right, overlapping occurrences included.
    """
    if not text:
        return []
    taken = bytearray(len(text))
    accepted = []
    for surface, length, code, name, risk, typ in entries:
        i = text.find(surface)
        while i >= 0:
            stop = i + length
            if not any(taken[i:stop]):
                taken[i:stop] = b"\x01" * length
                accepted.append(
                    {
                        "start": i,
                        "stop": stop,
                        "surface": surface,
                        "code": code,
                        "name": name,
                        "risk_level": risk,
                        "ingredient_type": typ,
                    }
                )
            i = text.find(surface, i + 1)
    accepted.sort(key=lambda s: s["start"])
    return accepted


def _greedy_spans_udf(entries: list[tuple]):
    @F.pandas_udf(T.ArrayType(SPAN_TYPE))
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([greedy_spans(t, entries) for t in texts])

    return spans


class Dictionary:
    """A ranked synonym dictionary with master attributes."""

    def __init__(self, synonyms: DataFrame, master: DataFrame):
        self.frame = matching_dictionary(synonyms, master, known_only=False).filter(F.col("length") > 0)
        rows = self.frame.orderBy("match_rank").limit(MAX_LITERAL_ENTRIES + 1).collect()
        self.literal_rows = rows if len(rows) <= MAX_LITERAL_ENTRIES else None

    def spans(self, df: DataFrame, text_col: str, out: str = "spans") -> DataFrame:
        """Add ``out``: accepted spans of ``text_col`` sorted by start."""
        if self.literal_rows is not None:
            return df.withColumn(out, self._udf_spans(F.col(text_col)))
        return self._joined_spans(df, text_col, out)

    def _udf_spans(self, text: Column) -> Column:
        entries = [
            (r["surface"], int(r["length"]), r["code"], r["name"], r["risk_level"], r["ingredient_type"])
            for r in self.literal_rows
        ]
        return _greedy_spans_udf(entries)(text)

    def _joined_spans(self, df: DataFrame, text_col: str, out: str) -> DataFrame:
        """Match each distinct text once through an equi-join of its
        substrings (of the dictionary's lengths) with the surface forms."""
        lengths = sorted(r["length"] for r in self.frame.select("length").distinct().collect())
        texts = df.select(F.col(text_col).alias("_t")).filter(F.col("_t").isNotNull()).distinct()
        grams = texts.select("_t", F.explode(F.sequence(F.lit(0), F.length("_t") - 1)).alias("_i")).select(
            "_t", "_i", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("_l")
        )
        grams = grams.filter(F.col("_i") + F.col("_l") <= F.length("_t")).select(
            "_t", "_i", F.substring("_t", F.col("_i") + 1, F.col("_l")).alias("surface")
        )
        d = self.frame.select("surface", "match_rank", "length", "code", "name", "risk_level", "ingredient_type")
        cands = grams.join(d, "surface", "inner")
        entry = F.struct(*[F.col(c) for c in d.columns])
        ranked = F.struct(F.col("match_rank"), F.col("_i"), _span(F.col("_i"), entry).alias("s"))
        per_text = cands.groupBy("_t").agg(F.array_sort(F.collect_list(ranked)).alias("_c"))
        per_text = per_text.select(
            F.col("_t").alias(text_col), by_position(greedy_accept(F.transform("_c", lambda x: x["s"]))).alias(out)
        )
        joined = df.join(per_text, text_col, "left")
        return joined.withColumn(out, F.coalesce(F.col(out), F.array().cast(_SPAN_DDL)))


def with_mentions(df: DataFrame, spans_col: str = "spans", out: str = "mentions") -> DataFrame:
    """Add ``out``: the earliest span of each code, in label order, with its
    ``sequence`` (1-based rank among matched codes)."""
    kept = first_per_code(F.col(spans_col))
    numbered = F.transform(
        kept,
        lambda s, i: F.struct(*[s[f].alias(f) for f in _SPAN_FIELDS], (i + 1).cast("int").alias("sequence")),
    )
    return df.withColumn(out, numbered)


def explode_spans(df: DataFrame, keys: list[str], spans_col: str = "spans") -> DataFrame:
    return df.select(*keys, F.explode(spans_col).alias("_s")).select(*keys, "_s.*")

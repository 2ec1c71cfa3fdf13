"""Reports filed very often and texts shared by many items are worked on once."""

from __future__ import annotations

from pyspark.sql import functions as F

from labelaudit.operators import tokens
from labelaudit.operators.matching import Dictionary
from labelaudit.plans.jobs import graded_claims, mention_rows
from labelaudit.plans.registry import joined_items
from labelaudit.sources.tables import Tables

from table_checks import data_root


def _tables(spark):
    """Three items of one report with five filings of two texts."""
    t = Tables(spark, f"{data_root()}/sf0.001")
    items = [{"food_code": str(i), "food_name": "제로 콜라", "report_no": "7"} for i in range(3)]
    filings = [{"report_no": "7", "raw_text": text, "ordinal": str(i)} for i, text in enumerate(("우유", "물엿", "우유", "우유", "물엿"))]

    def frame(rows, schema):
        return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)

    return Tables(
        spark, t.root, food_nutrition=frame(items, t.food_nutrition.schema), raw_materials=frame(filings, t.raw_materials.schema)
    )


def test_filings_are_reduced_before_they_meet_the_items(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = joined_items(_tables(spark))
        plan = joined._jdf.queryExecution().optimizedPlan().toString()
        assert [r["raw_text"] for r in joined.collect()] == ["우유, 물엿"] * 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    nodes = [line.strip(" :+-") for line in plan.splitlines()]
    below = nodes[next(i for i, n in enumerate(nodes) if n.startswith("Join LeftSemi")) + 1 :]
    assert next(n for n in below if not n.startswith(("Project", "Filter"))).startswith("Aggregate")


def test_a_text_is_standardised_once_per_report(spark, monkeypatch):
    seen = []
    standardized = tokens.with_standardized

    def counting(df, *args, **named):
        seen.append(df.count())
        return standardized(df, *args, **named)

    monkeypatch.setattr(tokens, "with_standardized", counting)
    assert graded_claims(_tables(spark)).count() == 3
    assert seen == [1]


def test_a_shared_text_is_matched_once(spark):
    t = _tables(spark)
    matched = spark.sparkContext.accumulator(0)

    class Counting(Dictionary):
        def spans(self, df, text_col, out="spans"):
            @F.udf("string")
            def counted(text):
                matched.add(1)
                return text

            return super().spans(df.withColumn("_counted", counted(text_col)), "_counted", out).drop("_counted")

    rows = [("1", "물엿, 우유", "물엿, 우유"), ("2", "물엿, 우유", "물엿, 우유"), ("2", "물엿, 우유", " "), ("3", None, None), ("4", "x", "x")]
    graded = spark.createDataFrame(rows, "report_no string, raw_text string, std_text string")
    found = mention_rows(graded, Counting(t.ingredient_synonym, t.ingredient_master)).collect()
    expected = [(code, name, i) for code in ("1", "2", "2") for i, name in ((1, "물엿"), (2, "우유"))]
    assert sorted((r[0], r[2], r[3]) for r in found) == sorted(expected)
    assert matched.value == 2

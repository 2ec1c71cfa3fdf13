"""Changed grades, makers' claims and sweeteners against plain readings of the rows."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from labelaudit.operators.cleaning import coerced_nutrition, normalize_report_keys
from labelaudit.operators.tokens import spelling_gaps
from labelaudit.plans import audits, mentions, vocabulary
from labelaudit.plans.jobs import graded_claims
from labelaudit.plans.registry import joined_items
from labelaudit.sources.tables import Tables

from table_checks import data_root

ITEM = "food_code string, food_name string, report_no string, calories double, sugar double, grade int"


def _codes(t, texts):
    """The codes and ingredient types found in each text."""
    found = mentions.dictionary(t).spans(texts.select("raw_text").distinct(), "raw_text").collect()
    return {r["raw_text"]: {x for s in r["spans"] for x in (s["code"], s["ingredient_type"])} for r in found}


def test_changed_grades_of_repeated_and_incomplete_items(spark):
    same, worse, new = ("a", "x", "1", 1.0, None), ("a", "x", "1", 2.0, None), (None, None, "2", None, None)
    before = spark.createDataFrame([(*same, 2), (*worse, 1), (*worse, 1)], ITEM)
    after = spark.createDataFrame([(*same, 2), (*worse, 3), (*worse, 3), (*new, 2)], ITEM)
    found = sorted(map(tuple, audits.changed_grades(before, after).collect()), key=repr)
    assert found == [("a", "x", "1", 1, 3), ("a", "x", "1", 1, 3), (None, None, "2", None, 2)]


def test_new_filings_change_only_the_grades_they_touch(spark):
    t = Tables(spark, f"{data_root()}/sf0.001")
    before = graded_claims(t).collect()
    report = next(r["report_no"] for r in before if r["grade"] < 3)
    trap = t.ingredient_master.filter("code = 'MALTITOL'").first()["name"]
    # A made-up filing that declares an ingredient which raises blood sugar.
    filing = spark.createDataFrame([(report, None, None, None, trap, "1", "20991231")], t.raw_materials.schema)
    changed = audits.regrade(t, filing, tempfile.mkdtemp(prefix="regrade-")).collect()
    expected = Counter((r["food_code"], r["food_name"], report, r["grade"], 3) for r in before if r["report_no"] == report and r["grade"] < 3)
    assert expected and Counter(map(tuple, changed)) == expected
    assert audits.regrade(t, filing.limit(0), tempfile.mkdtemp(prefix="regrade-")).isEmpty()


def test_makers_are_counted_over_distinct_items(spark):
    schema = "food_code string, maker string, grade int, fake_zero boolean, blood_sugar_trap boolean, additive_trap boolean"
    rows = [
        ("1", "A", 3, True, True, True),
        ("1", "A", 3, True, True, True),
        ("2", "A", 1, False, False, False),
        ("3", "a", 2, True, False, False),
        ("4", None, 3, False, False, True),
    ]
    found = {r["maker"]: tuple(r)[1:] for r in audits.audit_makers(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"A": (2, 1, 1, 1, 0, 1, 0.5), "a": (1, 1, 0, 0, 1, 0, 1.0), None: (1, 0, 1, 0, 0, 1, 0.0)}
    assert audits.audit_makers(spark.createDataFrame([], schema)).isEmpty()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sweetener_shares_equal_a_plain_count(spark, name):
    t = Tables(spark, f"{data_root()}/{name}")
    # Dates that do not exist or are cut short belong to no year.
    broken = [("1", None, None, None, "설탕", "1", date) for date in ("20230230", "2023", "2023-1-1", "", None, " 20230131 ")]
    filings = t.raw_materials.unionByName(spark.createDataFrame(broken, t.raw_materials.schema))
    codes = _codes(t, filings)
    every, declaring = defaultdict(set), defaultdict(set)
    for r in normalize_report_keys(filings).collect():
        date = (r["changed_on"] or "").strip()
        try:
            year = datetime.strptime(date, "%Y%m%d").year if len(date) == 8 and date.isdigit() else None
        except ValueError:
            year = None
        if year is not None:
            every[year].add(r["report_no"])
            for code in codes.get(r["raw_text"], ()):
                declaring[year, code].add(r["report_no"])
    sweeteners = t.ingredient_master.filter(F.col("ingredient_type").isin("SWEETENER", "SUGAR_ALCOHOL")).collect()
    expected = {
        (year, s["code"], s["name"], len(declaring[year, s["code"]]), len(reports), len(declaring[year, s["code"]]) / len(reports))
        for year, reports in every.items()
        for s in sweeteners
    }
    found = mentions.sweetener_shares(Tables(spark, t.root, raw_materials=filings)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_undeclared_sweeteners_equal_a_plain_reading(spark, name):
    root = f"{data_root()}/{name}"
    t = Tables(spark, root)
    items = joined_items(t, coerced_nutrition(t.food_nutrition))
    codes = _codes(t, items)
    needed = {"allulose": "ALLULOSE", "erythritol": "ERYTHRITOL", "sugar_alcohol": "SUGAR_ALCOHOL"}
    expected = Counter(
        (r["food_code"], r["food_name"], r["report_no"], substance, r[substance])
        for r in items.collect()
        if (r["raw_text"] or "").strip()
        for substance, need in needed.items()
        if (r[substance] or 0) > 0 and need not in codes[r["raw_text"]]
    )
    assert expected
    assert Counter(map(tuple, mentions.undeclared_sweeteners(spark, root).collect())) == expected


def test_known_spellings_are_frequent_then_short_then_first(spark):
    rows = [
        ("솔비톨", "c", 5, ["S"]),
        ("솔비톨액", "c", 5, ["S"]),
        ("가비톨", "c", 5, ["S", "G"]),
        ("솔 비톨", "c", 0, []),
        ("alone", "d", 9, ["S"]),
        ("x", "e", 1, []),
        ("y", "e", 1, []),
    ]
    coded = spark.createDataFrame(rows, "token string, cluster string, n long, codes array<string>")
    assert sorted(map(tuple, spelling_gaps(coded).collect())) == [
        ("솔 비톨", "G", 0, "가비톨"),
        ("솔 비톨", "S", 0, "가비톨"),
        ("솔비톨", "G", 5, "가비톨"),
        ("솔비톨액", "G", 5, "가비톨"),
    ]


def test_synonym_gaps_equal_a_plain_reading(spark):
    root = f"{data_root()}/odd"
    t = Tables(spark, root)
    clusters = {r["token"]: r["cluster"] for r in vocabulary.cluster_tokens(spark, root).collect()}
    counts = {r["token"]: r["n"] for r in vocabulary.token_frequencies(spark, root).collect()}
    alone = spark.createDataFrame([(token,) for token in clusters], "raw_text string")
    codes = {r["raw_text"]: {s["code"] for s in r["spans"]} for r in mentions.dictionary(t).spans(alone, "raw_text").collect()}
    members = defaultdict(list)
    for token, cluster in clusters.items():
        members[cluster].append(token)
    expected = set()
    for token, cluster in clusters.items():
        for code in set().union(*(codes[m] for m in members[cluster])) - codes[token]:
            known = min((m for m in members[cluster] if code in codes[m]), key=lambda m: (-counts.get(m, 0), len(m), m))
            expected.add((token, code, counts.get(token, 0), known))
    found = vocabulary.synonym_gaps(spark, root).collect()
    assert expected and len(found) == len(expected) and {tuple(r) for r in found} == expected

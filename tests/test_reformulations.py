"""Reformulations against a plain reading of all filings, and the comparison with the
row before where one key spans many ranges."""

from __future__ import annotations

import random
import re
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from labelaudit.operators.changes import with_previous
from labelaudit.operators.cleaning import normalize_report_keys
from labelaudit.functions import plain_double
from labelaudit.plans.mentions import dictionary, reformulation_report
from labelaudit.sources.tables import Tables

from table_checks import data_root


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_previous_rows_cross_ranges(spark, ranges):
    rng = random.Random(ranges)
    rows = [("hot", i if i > 2 else None, f"t{i}", [str(rng.randrange(3))]) for i in range(500)]
    rows += [(f"k{i % 9}", i, "t", []) for i in range(60)]
    df = spark.createDataFrame(rows, "key string, at int, text string, value array<string>").repartition(5)
    folder = tempfile.mkdtemp(prefix="changes-")
    found = {tuple(r)[:3]: r["previous"] for r in with_previous(df, "key", ("at", "text"), "value", folder, ranges=ranges).collect()}
    before, expected = {}, {}
    for key, at, text, value in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2])):
        expected[key, at, text] = before.get(key)
        before[key] = value
    assert found == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_report_equals_a_plain_reading(spark, name):
    root = f"{data_root()}/{name}"
    t = Tables(spark, root)
    rows = normalize_report_keys(t.raw_materials).withColumn("number", plain_double(F.col("ordinal")))
    spans = dictionary(t).spans(rows.select("raw_text").distinct(), "raw_text").collect()
    codes = {r["raw_text"]: {s["code"] for s in r["spans"]} for r in spans}
    reports = defaultdict(list)
    for r in rows.collect():
        if r["raw_text"] is not None and r["raw_text"].strip():
            date = (r["changed_on"] or "").strip()
            date = int(date) if re.fullmatch("[0-9]{8}", date) else None
            order = (date is not None, date or 0, r["number"] is not None, r["number"] or 0, r["raw_text"])
            reports[r["report_no"]].append((order, date))
    expected = []
    for report, filings in reports.items():
        filings.sort(key=lambda f: f[0])
        for (before, _), (now, date) in zip(filings, filings[1:]):
            old, new = codes[before[-1]], codes[now[-1]]
            if old != new:
                expected.append((report, date, sorted(new - old), sorted(old - new)))
    assert expected
    assert sorted(map(tuple, reformulation_report(spark, root).collect()), key=repr) == sorted(expected, key=repr)

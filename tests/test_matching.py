"""Greedy longest-first dictionary matching: the per-text fold against a
brute-force statement of the rule, and the task-local and join-based plans
against each other."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from labelaudit.operators import matching
from labelaudit.operators.matching import greedy_spans


def brute_force(text, entries):
    """Try every (entry, position) candidate in rank order, then position."""
    if not text:
        return []
    cands = []
    for rank, (surface, length, code, *_rest) in enumerate(entries):
        for i in range(len(text) - length + 1):
            if text[i : i + length] == surface:
                cands.append((rank, i, i + length, surface, code))
    cands.sort()
    kept = []
    for _rank, start, stop, surface, code in cands:
        if all(stop <= a or b <= start for a, b, _s, _c in kept):
            kept.append((start, stop, surface, code))
    return sorted(kept)


def as_tuples(spans):
    return [(s["start"], s["stop"], s["surface"], s["code"]) for s in spans]


ENTRIES = [
    ("땅콩버터", 4, "C1", "땅콩버터", "WARNING", "ALLERGEN"),
    ("콩버터", 3, "C9", "콩버터", "GENERAL", "SWEETENER"),
    ("버터", 2, "C2", "버터", "WARNING", "ALLERGEN"),
    ("당", 1, "C3", "당", "WARNING", "SUGAR"),
    ("aa", 2, "C4", "aa", "PREMIUM", "SWEETENER"),
]


def test_nested_and_overlapping_surfaces():
    text = "땅콩버터,버터,aaa,설탕당"
    got = as_tuples(greedy_spans(text, ENTRIES))
    assert got == [(0, 4, "땅콩버터", "C1"), (5, 7, "버터", "C2"), (8, 10, "aa", "C4"), (14, 15, "당", "C3")]


def test_empty_and_missing_text():
    assert greedy_spans(None, ENTRIES) == []
    assert greedy_spans("", ENTRIES) == []
    assert greedy_spans("물", ENTRIES) == []


def test_random_texts_match_brute_force():
    rng = random.Random(7)
    alphabet = "ab땅콩버터당, "
    entries = [
        ("aba", 3, "X1", None, None, None),
        ("ab", 2, "X2", None, None, None),
        ("ba", 2, "X3", None, None, None),
        ("땅콩", 2, "X4", None, None, None),
        ("콩버", 2, "X5", None, None, None),
        ("a", 1, "X6", None, None, None),
        ("당", 1, "X7", None, None, None),
    ]
    for _ in range(500):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30)))
        assert as_tuples(greedy_spans(text, entries)) == [tuple(x) for x in brute_force(text, entries)]


@pytest.fixture(scope="module")
def dictionary_tables(spark):
    synonyms = spark.createDataFrame(
        [(s, c, p) for p, (s, _n, c, *_r) in enumerate(ENTRIES)] + [("미등록", "C404", 99)],
        "surface string, code string, priority int",
    )
    master = spark.createDataFrame(
        [(c, n, t, r) for _s, _n, c, n, r, t in ENTRIES],
        "code string, name string, ingredient_type string, risk_level string",
    )
    return synonyms, master


def test_udf_and_join_plans_agree(spark, dictionary_tables):
    synonyms, master = dictionary_tables
    texts = spark.createDataFrame(
        [
            (1, "땅콩버터(국산),버터,당"),
            (2, "땅콩버터(국산),버터,당"),  # repeated text
            (3, None),
            (4, ""),
            (5, "aaaa 미등록 콩버터"),
            (6, "물"),
        ],
        T.StructType([T.StructField("id", T.IntegerType()), T.StructField("text", T.StringType())]),
    )
    d = matching.Dictionary(synonyms, master)
    assert d.literal_rows is not None
    by_udf = {r["id"]: r["spans"] for r in d.spans(texts, "text").collect()}
    d.literal_rows = None
    by_join = {r["id"]: r["spans"] for r in d.spans(texts, "text").collect()}
    assert by_udf == by_join
    assert [s["code"] for s in by_udf[5]] == ["C4", "C4", "C404", "C9"]
    assert by_udf[3] == [] and by_udf[4] == [] and by_udf[6] == []


def test_mentions_keep_first_span_per_code(spark, dictionary_tables):
    synonyms, master = dictionary_tables
    texts = spark.createDataFrame([(1, "버터,당,버터,땅콩버터")], "id int, text string")
    d = matching.Dictionary(synonyms, master)
    row = matching.with_mentions(d.spans(texts, "text")).collect()[0]
    assert [(m["code"], m["sequence"]) for m in row["mentions"]] == [("C2", 1), ("C3", 2), ("C1", 3)]

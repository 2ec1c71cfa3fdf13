"""Scores, explanations, links and vocabulary over small made-up tables, with
results worked out by hand."""

from __future__ import annotations

import datetime
import tempfile

import pytest

from labelaudit.plans import mentions, products, scoring, vocabulary
from labelaudit.schemas import TABLES
from table_checks import row_multiset

#: ln and powers below are rounded to six places, as ``row_multiset`` does.
SECOND = 0.297302  # weight of the second place on a label: 2 ** -1.75

ROWS = {
    "ingredient_master": [
        {"code": "A1", "name": "stevia", "ingredient_type": "SWEETENER", "risk_level": "PREMIUM"},
        {"code": "B1", "name": "maltitol", "ingredient_type": "SWEETENER", "risk_level": "WARNING"},
        {"code": "C1", "name": "caramel", "ingredient_type": "COLOR", "risk_level": "WARNING"},
        {"code": "D1", "name": "milk", "ingredient_type": "ALLERGEN", "risk_level": "WARNING"},
    ],
    "ingredient_synonym": [
        {"surface": s, "code": c, "priority": 1}
        for s, c in (("stevia", "A1"), ("maltitol", "B1"), ("caramel", "C1"), ("milk", "D1"), ("ghost", "Z9"))
    ],
    "product_snapshot": [
        {"product_id": 1, "external_code": "100", "grade": 1, "raw_materials": "stevia, maltitol"},
        {"product_id": 2, "grade": 2, "raw_materials": "water"},
        {"product_id": 3, "grade": 3, "raw_materials": "milk, stevia", "sugar": 0.0, "calories": 0},
        {"product_id": 4, "grade": 3, "raw_materials": "ghost", "sugar": 1.0},
        {"product_id": 5, "external_code": "200", "grade": 1, "raw_materials": "stevia", "deleted_at": datetime.datetime(2024, 1, 1)},
        {"product_id": 6, "grade": 2, "raw_materials": "caramel", "warning_additive": True},
        {"product_id": 7, "raw_materials": "stevia"},
    ],
    "food_nutrition": [{"report_no": "100"}, {"report_no": "100"}, {"report_no": "200"}, {"report_no": None}],
    "raw_materials": [
        {"report_no": "100", "raw_text": "stevia, ghost, maltitol"},
        {"report_no": "200", "raw_text": "stevia"},
        {"report_no": "300", "raw_text": "salt, sugar"},
        {"report_no": "301", "raw_text": "salt, sugar"},
        {"report_no": "302", "raw_text": "sea salt,, new"},
        {"report_no": "303", "raw_text": " , "},
    ],
    "token_vectors": [
        {"token": "salt", "vector": [1.0, 0.0]},
        {"token": "sea salt", "vector": [0.99, 0.1]},
        {"token": "sugar", "vector": [0.0, 1.0]},
    ],
}


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="small-tables-")
    for name, rows in ROWS.items():
        schema = TABLES[name]
        defaults = {"score": 7, "summary": "old", "warning_additive": False}
        full = [tuple(r.get(c, defaults.get(c)) for c in schema.fieldNames()) for r in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    scoring.product_ingredient_detail: [
        (1, 1, False, "A1", "PREMIUM", "SWEETENER", "stevia", 1),
        (1, 1, False, "B1", "WARNING", "SWEETENER", "maltitol", 2),
        (2, 2, False, None, None, None, None, None),
        (3, 3, False, "D1", "WARNING", "ALLERGEN", "milk", 1),
        (3, 3, False, "A1", "PREMIUM", "SWEETENER", "stevia", 2),
        (4, 3, False, None, None, None, None, None),
        (6, 2, True, "C1", "WARNING", "COLOR", "caramel", 1),
        (7, None, False, "A1", "PREMIUM", "SWEETENER", "stevia", 1),
    ],
    scoring.product_ingredient_stats: [
        (1, 1, False, None, None, 1, 1, 1, SECOND, ("stevia",), ("maltitol",)),
        (2, 2, False, None, None, 0, 0, 0, 0, (), ()),
        (3, 3, False, 0, 0, 1, 0, SECOND, 0, ("stevia",), ()),
        (4, 3, False, 1, None, 0, 0, 0, 0, (), ()),
        (6, 2, True, None, None, 0, 0, 0, 0, (), ()),
        (7, None, False, None, None, 1, 0, 1, 0, ("stevia",), ()),
    ],
    scoring.grade_saturation: [
        (1, 1, SECOND),
        (2, 1e-06, 1e-06),
        (3, 0.282437, 1e-06),  # 0.95 of the way from 0 to SECOND
        (None, 1, 1e-06),
    ],
    # 85: both ratios are 1; 54: 54.5 to even; 59: held at the ceiling; 30: 29.5
    # to even; 46: 54.5 less 0.3 * 29.
    scoring.band_score: [(1, 1, 85), (2, 2, 54), (3, 3, 59), (4, 3, 30), (6, 2, 46)],
    scoring.top_evidence_names: [
        (1, "maltitol", "stevia"),
        (2, "", ""),
        (3, "", "stevia"),
        (4, "", ""),
        (6, "", ""),
        (7, "", "stevia"),
    ],
    scoring.grade_conflicts: [(1, 1, 85, 1, 1, "grade1_but_has_warning"), (3, 3, 59, 1, 0, "grade3_but_only_premium")],
    scoring.conflict_counts: [("grade1_but_has_warning", 1), ("grade3_but_only_premium", 1)],
    scoring.band_edge_counts: [(1, 1, 0, 0), (2, 2, 0, 0), (3, 2, 1, 0)],
    mentions.product_allergens: [(3, ("D1",))],
    mentions.bridge_dedup: [("100", "A1", 1), ("100", "Z9", 2), ("100", "B1", 3), ("200", "A1", 1)],
    mentions.bridge_resolve: [(1, 1, 1), (1, 2, 3)],
    # Seven mentions: one of a deleted product, two of an unknown code, two repeats.
    mentions.bridge_drop_counts: [(7, 1, 2, 2, 2)],
    vocabulary.alias_table: [("salt", "salt"), ("seasalt", "salt"), ("sugar", "sugar")],
    vocabulary.standardize_text: [
        ("stevia, ghost, maltitol", "stevia, ghost, maltitol"),
        ("stevia", "stevia"),
        ("salt, sugar", "salt, sugar"),
        ("sea salt,, new", "salt, new"),
        (" , ", ""),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_values(spark, tables, query):
    assert row_multiset(query(spark, tables).toPandas()) == sorted(EXPECTED[query], key=repr)


def test_explanations(spark, tables):
    found = scoring.summary_text(spark, tables).orderBy("product_id").collect()
    assert [(r.product_id, r.reason, r.names) for r in found] == [
        (1, "premium_with_warning", "maltitol"),
        (2, "plain", None),
        (3, "premium_but_flagged", "stevia"),
        (4, "over_limit", None),
        (6, "additive", None),
        (7, "premium", "stevia"),
    ]
    assert "maltitol" in found[0].summary and "stevia" in found[2].summary


def test_canonical_names(spark, tables):
    found = {r.token: r.canonical for r in vocabulary.canonical_names(spark, tables).collect()}
    assert found == {"salt": "salt", "sea salt": "salt", "sugar": "sugar"}


def test_rescoring_leaves_other_rows(spark, tables):
    found = products.score_update(spark, tables).orderBy("product_id").collect()
    assert [(r.product_id, r.score) for r in found] == [(1, 85), (2, 54), (3, 59), (4, 30), (5, 7), (6, 46), (7, 7)]
    assert [r.product_id for r in found if r.summary == "old"] == [5, 7]

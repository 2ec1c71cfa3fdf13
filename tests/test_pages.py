"""Landed API pages: status, records, gaps and resuming. All payloads are made up
for these tests."""

from __future__ import annotations

import datetime
import tempfile

import pytest

from labelaudit.plans import collection
from labelaudit.schemas import REGISTRY_PAGES
from labelaudit.sources import pages
from labelaudit.sources.batches import read_batches

XML = "<response><body><totalCount>{total}</totalCount><items>{items}</items></body></response>"
ITEM = "<item><FOOD_CD>F1</FOOD_CD><FOOD_NM_KR> a &amp; b</FOOD_NM_KR><AMT_NUM1>12</AMT_NUM1><SERVING_SIZE></SERVING_SIZE></item>"
GOOD_XML = XML.format(total=120, items=ITEM * 2)
GOOD_JSON = (
    '{"C002":{"total_count":"250","row":[{"PRDLST_NM":"x\\u0041","CHNG_DT":"1"},{"RAWMTRL_NM":"salt"}],'
    '"RESULT":{"CODE":"INFO-000","MSG":""}}}'
)


def landed(spark, rows):
    """Pages from (source, category, start, end, payload), numbered from 1."""
    at = datetime.datetime(2024, 1, 1)
    full = [(i, "run", s, c, a, b, at, p) for i, (s, c, a, b, p) in enumerate(rows, 1)]
    return spark.createDataFrame(full, REGISTRY_PAGES)


def test_xml_page_status(spark):
    expected = [
        (GOOD_XML, ("ok", 2, 120)),
        ("<?xml version='1.0'?><!-- c -->" + GOOD_XML + "\n<!-- </response> -->\n", ("ok", 2, 120)),
        (GOOD_XML.replace("</response>", "</response >"), ("ok", 2, 120)),
        (XML.format(total="x", items=ITEM), ("ok", 1, None)),
        (XML.format(total=7, items=""), ("empty", 0, 7)),
        (GOOD_XML + " trailing", ("corrupt", 0, None)),
        (GOOD_XML + "<more/>", ("corrupt", 0, None)),
        (GOOD_XML + GOOD_XML, ("corrupt", 0, None)),
        (GOOD_XML[:-20], ("corrupt", 0, None)),
        ("<html><body>busy</body></html>", ("error", 0, None)),
        ("<div><div>busy</div><div>later</div></div>", ("error", 0, None)),
        ("<busy/>", ("error", 0, None)),
        ("busy", ("corrupt", 0, None)),
        ("", ("corrupt", 0, None)),
        (None, ("corrupt", 0, None)),
    ]
    df = landed(spark, [(pages.XML_SOURCE, "c", 1, 50, p) for p, _ in expected])
    found = [(r.status, r.records, r.total_count) for r in pages.audit(df).orderBy("page_id").collect()]
    assert found == [e for _, e in expected]


def test_json_page_status(spark):
    expected = [
        (GOOD_JSON, ("ok", 2, 250)),
        (GOOD_JSON + "\n", ("ok", 2, 250)),
        ('{"C002":{"total_count":"5","RESULT":{"CODE":"INFO-000"}}}', ("empty", 0, 5)),
        ('{"C002":{"total_count":"5","RESULT":{"CODE":"INFO-200"}}}', ("error", 0, None)),
        ('{"RESULT":{"CODE":"INFO-000"}}', ("error", 0, None)),
        ("503", ("error", 0, None)),
        ("null", ("error", 0, None)),
        ('"maintenance"', ("error", 0, None)),
        ("[1]", ("error", 0, None)),
        (GOOD_JSON + " trailing", ("corrupt", 0, None)),
        (GOOD_JSON + "]", ("corrupt", 0, None)),
        (GOOD_JSON.replace('"', "'"), ("corrupt", 0, None)),
        ("NaN", ("corrupt", 0, None)),
        (GOOD_JSON + "," + GOOD_JSON, ("corrupt", 0, None)),
        (GOOD_JSON[:-5], ("corrupt", 0, None)),
        ("", ("corrupt", 0, None)),
        (None, ("corrupt", 0, None)),
    ]
    df = landed(spark, [(pages.JSON_SOURCE, None, 1, 100, p) for p, _ in expected])
    found = [(r.status, r.records, r.total_count) for r in pages.audit(df).orderBy("page_id").collect()]
    assert found == [e for _, e in expected]


def test_record_values(spark):
    df = pages.parse_pages(landed(spark, [(pages.XML_SOURCE, "c", 1, 50, GOOD_XML), (pages.JSON_SOURCE, None, 1, 100, GOOD_JSON)]))
    items = pages.nutrition_records(df).orderBy("item_pos").collect()
    assert [(r.page_id, r.item_pos, r.requested_category, r.total_count) for r in items] == [(1, 1, "c", 120), (1, 2, "c", 120)]
    assert (items[0].food_code, items[0].food_name, items[0].calories, items[0].serving_size, items[0].sugar) == (
        "F1",
        " a & b",
        "12",
        None,
        None,
    )
    rows = pages.materials_records(df).orderBy("row_pos").collect()
    assert [(r.page_id, r.row_pos, r.total_count, r.product_name, r.raw_text, r.changed_on) for r in rows] == [
        (2, 1, 250, "xA", None, "1"),
        (2, 2, 250, None, "salt", None),
    ]


def test_gaps(spark):
    empty = XML.format(total=120, items="")
    df = landed(
        spark,
        [
            (pages.XML_SOURCE, "c", 1, 50, GOOD_XML),
            (pages.XML_SOURCE, "c", 51, 100, empty),
            (pages.XML_SOURCE, "other", 1, 50, "busy"),
            (pages.JSON_SOURCE, None, 101, 200, GOOD_JSON),
            (pages.JSON_SOURCE, None, 201, 300, GOOD_JSON),
        ],
    )
    found = {tuple(r) for r in pages.page_gaps(pages.parse_pages(df)).collect()}
    assert found == {
        (pages.XML_SOURCE, "c", 51, 100, "bad"),
        (pages.XML_SOURCE, "c", 101, 120, "missing"),
        (pages.JSON_SOURCE, None, 1, 100, "missing"),
        (pages.JSON_SOURCE, None, 201, 250, "missing"),
    }


@pytest.mark.parametrize("late_payload", [GOOD_JSON, "503"])
def test_collection_resumes_from_its_gaps(spark, late_payload):
    first = (pages.JSON_SOURCE, None, 1, 100, GOOD_JSON)
    rest = [(pages.JSON_SOURCE, None, 101, 200, late_payload), (pages.JSON_SOURCE, None, 201, 250, GOOD_JSON)]
    folder = tempfile.mkdtemp(prefix="materials-")
    assert collection.load_materials_pages(landed(spark, [first]), folder).count() == 2
    late = 4 if late_payload == GOOD_JSON else 2
    assert collection.load_materials_pages(landed(spark, [first, *rest]), folder, resume=True).count() == late
    table = read_batches(spark, folder, "records")
    assert table.count() == table.distinct().count() == 2 + late
    again = collection.load_materials_pages(landed(spark, [first, *rest]), folder, resume=True)
    assert again.count() == 0


@pytest.mark.parametrize("first_payload", ["503", GOOD_JSON])
def test_resuming_loads_ranges_unknown_at_the_stop(spark, first_payload):
    # The first run saw no valid page, or a registry that has grown since.
    before = [(pages.JSON_SOURCE, None, 1, 100, first_payload)]
    grown = GOOD_JSON.replace("250", "400")
    after = [*before, *((pages.JSON_SOURCE, None, i, i + 99, grown) for i in (1, 101, 201, 301))]
    folder = tempfile.mkdtemp(prefix="materials-")
    first = collection.load_materials_pages(landed(spark, before), folder).count()
    resumed = collection.load_materials_pages(landed(spark, after), folder, resume=True).count()
    assert (first, resumed) == ((0, 8) if first_payload == "503" else (2, 6))
    assert collection.load_materials_pages(landed(spark, after), folder, resume=True).count() == 0

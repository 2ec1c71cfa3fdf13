"""Collection in sessions: every range loaded once, also when a session is stopped
between any two of its writes. The pages are made up for the test."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from labelaudit.plans.collection import load_materials_pages
from labelaudit.plans.sessions import collected_ranges, load_session
from labelaudit.sources import pages
from labelaudit.sources.batches import read_batches

from test_pages import GOOD_JSON, GOOD_XML, landed

FIRST = [
    (pages.JSON_SOURCE, None, 1, 100, "503"),
    (pages.JSON_SOURCE, None, 101, 200, GOOD_JSON),
    (pages.XML_SOURCE, "c", 1, 50, GOOD_XML),
]
SECOND = [
    (pages.JSON_SOURCE, None, 101, 200, GOOD_JSON),
    (pages.JSON_SOURCE, None, 1, 100, GOOD_JSON),
    (pages.JSON_SOURCE, None, 1, 100, GOOD_JSON),
]


def _stop_after(monkeypatch, writes):
    """Let this many tables be written, then fail, as if the job were killed."""
    write, left = DataFrameWriter.parquet, [writes]

    def parquet(self, path, *args, **kwargs):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)


@pytest.mark.parametrize("writes", [0, 1, 4, 6])
def test_a_stop_neither_loses_nor_doubles_records(spark, monkeypatch, writes):
    folder = tempfile.mkdtemp(prefix="sessions-")
    load_session(landed(spark, FIRST), folder)
    later = landed(spark, FIRST + SECOND).filter(f"page_id > {len(FIRST)}")
    with monkeypatch.context() as m:
        _stop_after(m, writes)
        with pytest.raises(RuntimeError, match="stopped"):
            load_session(later, folder)
    assert read_batches(spark, folder, "materials").count() == 2
    load_session(later, folder)
    assert read_batches(spark, folder, "materials").count() == 4
    ranges = {tuple(r)[2:]: None for r in collected_ranges(spark, folder).filter("source = 'materials_json'").collect()}
    assert set(ranges) == {(1, 100, 5, 2, 2), (101, 200, 2, 1, 2), (201, 250, None, None, 0)}
    load_session(later, folder)
    assert read_batches(spark, folder, "materials").count() == 4


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_a_stopped_materials_load_is_repeated_whole(spark, monkeypatch, writes):
    folder = tempfile.mkdtemp(prefix="materials-")
    with monkeypatch.context() as m:
        _stop_after(m, writes)
        with pytest.raises(RuntimeError, match="stopped"):
            load_materials_pages(landed(spark, SECOND[:2]), folder)
    assert load_materials_pages(landed(spark, SECOND[:2]), folder, resume=True).count() == 4
    assert read_batches(spark, folder, "records").count() == 4

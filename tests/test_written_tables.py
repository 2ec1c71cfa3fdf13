"""Tables that queries write beside their result, and inputs of unusual shape."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from labelaudit.functions import repair_key
from labelaudit.operators.watchlist import Watchlist
from labelaudit.plans import collection, grading, mentions, scoring
from labelaudit.session import output_dir
from labelaudit.sources.csv import read_csv_folder, scan_registry_csv, write_csv_folder
from labelaudit.sources.tables import read_table
from table_checks import data_root, row_multiset


def _small():
    return os.path.join(data_root(), "sf0.001")


def test_page_stream_reads_a_table_of_many_parts(spark):
    whole = collection.page_stream_ingest(spark, _small())
    folder = tempfile.mkdtemp(prefix="parts-")
    read_table(spark, _small(), "registry_pages").repartition(5).write.parquet(folder + "/registry_pages.parquet")
    parts = collection.page_stream_ingest(spark, folder)
    assert whole.count() > 0
    assert row_multiset(parts.toPandas()) == row_multiset(whole.toPandas())


def test_long_keys_are_repaired(spark):
    # Made-up keys: 72 digits with leading zeros, and an exponent of 70.
    df = spark.createDataFrame([("00" + "7" * 70,), ("1E+70",)], "key string")
    assert [r[0] for r in df.select(repair_key(F.col("key"))).collect()] == ["7" * 70, "1" + "0" * 70]


def test_csv_folder_keeps_outer_spaces(spark):
    df = spark.createDataFrame([(" a ",), ("",), (None,), ("b\n ",)], "name string")
    folder = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv_folder(df, folder)
    assert row_multiset(read_csv_folder(spark, folder, df.schema).toPandas()) == row_multiset(df.toPandas())


def test_each_file_of_an_extract_has_its_own_charset(spark):
    # Made-up extract: the same product name in two charsets.
    folder = tempfile.mkdtemp(prefix="extract-")
    for name, charset in (("one.csv", "utf-8"), ("two.csv", "cp949")):
        with open(os.path.join(folder, name), "w", encoding=charset) as f:
            f.write("PRDLST_NM\n땅콩버터\n")
    rows = scan_registry_csv(spark, folder, (("PRDLST_NM", "product_name"),)).collect()
    assert [r[0] for r in rows] == ["땅콩버터"] * 2


def test_long_watchlists_are_matched(spark):
    # Made-up names, more than any real watch-list has.
    rows = [(str(i), f"name{i};", "COLOR", "WARNING") for i in range(5500)]
    master = spark.createDataFrame(rows, "code string, name string, ingredient_type string, risk_level string")
    names = Watchlist.from_master(master)
    text = spark.createDataFrame([("x name5499; y",), ("none",)], "text string")
    assert [r[0] for r in text.select(F.size(names.trap_names(F.col("text")))).collect()] == [1, 0]


def test_side_tables_are_written(spark):
    root = _small()
    candidates = grading.blacklist_candidates(spark, root)
    folder = os.path.join(output_dir(spark, "blacklist_candidates", root), "blacklist")
    assert row_multiset(read_csv_folder(spark, folder, candidates.schema).toPandas()) == row_multiset(candidates.toPandas())
    conflicts = scoring.grade_conflicts(spark, root)
    folder = os.path.join(output_dir(spark, "grade_conflicts", root), "conflicts")
    assert read_csv_folder(spark, folder, conflicts.schema).count() == conflicts.count()
    bridge = mentions.bridge_resolve(spark, root)
    folder = output_dir(spark, "bridge_resolve", root)
    assert spark.read.parquet(folder + "/bridge").count() == bridge.count()
    assert spark.read.parquet(folder + "/dropped").count() == 1

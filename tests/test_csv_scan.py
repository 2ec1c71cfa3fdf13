"""Registry CSV scan: charset fallback, trimmed headers, quoted multi-line
fields and the missing-column check, on small files built here."""

from __future__ import annotations

import os
import tempfile

import pytest

from labelaudit.plans.registry import reload_materials
from labelaudit.sources.csv import MATERIALS_HEADERS, read_csv_folder, scan_registry_csv, write_csv_folder
from labelaudit.sources.files import POINTER_SPEC, audit_landing_files

MATERIALS_SCHEMA = ", ".join(f"{name} string" for _, name in MATERIALS_HEADERS)

# Made-up registry rows for the test, including a multi-line quoted field,
# an empty field and a doubled quote.
ROWS = [
    ("20190000000001", "제로 사이다", "가나식품", "탄산음료", "정제수, 수크랄로스(감미료)", "1", "20200101"),
    ("20190000000002", '"오리지널" 콜라', "다라식품", "", "정제수,\n설탕", "2", "20210315"),
]


def _write(path, encoding, headers, bom=False):
    with open(path, "w", encoding=encoding, newline="") as fh:
        if bom:
            fh.write("﻿")
        fh.write(",".join(f" {h} " for h in headers) + "\n")
        for r in ROWS:
            fh.write(",".join('"' + v.replace('"', '""') + '"' for v in r) + "\n")


@pytest.mark.parametrize("encoding,bom", [("utf-8", True), ("cp949", False)])
def test_scan_reads_both_charsets(spark, encoding, bom):
    folder = tempfile.mkdtemp(prefix="scan-")
    path = os.path.join(folder, "extract.csv")
    _write(path, encoding, [h for h, _ in MATERIALS_HEADERS], bom=bom)
    got = sorted(tuple(r) for r in scan_registry_csv(spark, path).collect())
    want = sorted(tuple(v if v != "" else None for v in r) for r in ROWS)
    assert got == want
    audit = audit_landing_files(spark, folder).collect()
    assert [(r["status"], r["encoding"]) for r in audit] == [
        ("ok", "UTF-8" if encoding == "utf-8" else "x-windows-949")
    ]


def test_scan_fails_on_missing_required_column(spark):
    folder = tempfile.mkdtemp(prefix="scan-")
    path = os.path.join(folder, "extract.csv")
    _write(path, "utf-8", [h for h, _ in MATERIALS_HEADERS[:-1]] + ["OTHER"])
    with pytest.raises(ValueError, match="CHNG_DT"):
        scan_registry_csv(spark, path)


def _folder_of(files):
    folder = tempfile.mkdtemp(prefix="reload-")
    for name, (encoding, headers, rows) in files.items():
        with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as fh:
            for r in [headers, *rows]:
                fh.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in r) + "\n")
    return folder


def test_reload_of_many_files_in_mixed_charsets_and_layouts(spark):
    headers = [h for h, _ in MATERIALS_HEADERS]
    rows = [(str(i), f" 제로 {i % 50}\n\"x\", ", None, "음료", "당", "1", None) for i in range(900)]
    turned = [tuple(reversed(r)) for r in rows]
    files = {}
    for i in range(300):
        part = slice(3 * i, 3 * i + 3)
        files[f"{i}.csv"] = [("utf-8-sig", headers, rows[part]), ("cp949", headers, rows[part]), ("cp949", headers[::-1], turned[part])][i % 3]
    table = spark.createDataFrame([*rows[:-1], (rows[-1][0], *rows[-1][1:2], "", *rows[-1][3:])], MATERIALS_SCHEMA)
    compared = reload_materials(table, _folder_of(files), tempfile.mkdtemp(prefix="reloaded-"))
    assert sorted(tuple(r) for r in compared.drop("maker", "changed_on").collect()) == sorted(
        (*r[:2], *r[3:6], 1, 1) for r in rows
    )
    with pytest.raises(ValueError, match="2 distinct rows differ"):
        changed = [("0", *rows[1][1:]), *rows[1:]]
        reload_materials(spark.createDataFrame(changed, MATERIALS_SCHEMA), _folder_of(files), tempfile.mkdtemp(prefix="reloaded-"))


def test_reload_refuses_stubs_and_incomplete_files(spark):
    headers = [h for h, _ in MATERIALS_HEADERS]
    good = ("utf-8", headers, [("1",) * 7])
    folder = _folder_of({"a.csv": good, "b.csv": ("utf-8", headers[1:], [("1",) * 6])})
    with pytest.raises(ValueError, match="PRDLST_REPORT_NO in .*b.csv"):
        scan_registry_csv(spark, folder)
    folder = _folder_of({"a.csv": good})
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write(POINTER_SPEC + "\nsize 1\n")
    with pytest.raises(ValueError, match="pointer stubs.*b.csv"):
        scan_registry_csv(spark, folder)


def test_exported_texts_come_back_exactly(spark):
    texts = ["\\N", "\\\\N", "N", "\\", "", None, " a ", '"', "x\ny", "\\N "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    folder = tempfile.mkdtemp(prefix="export-")
    write_csv_folder(df, folder)
    assert [r["text"] for r in read_csv_folder(spark, folder, df.schema).orderBy("id").collect()] == texts

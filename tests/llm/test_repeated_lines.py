"""Removal of repeated lines against a plain version, over small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from labelaudit.llm.repeated_lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, lines string, digest string, mark string"


def _key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def _plain(rows, min_documents, min_length):
    split = [(i, (t or "").split("\n")) for i, t in rows]
    held = Counter(k for _, lines in split for k in {_key(x) for x in lines})
    out = []
    for doc_id, lines in split:
        kept = [x for x in lines if len(_key(x)) < min_length or held[_key(x)] < min_documents]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    lines = ["Home", " HOME\t", "home\r", "", "  ", "É accueil", "é accueil", " home", "İ", "x" * 50, "a.b|c"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 9)))) for i in range(40)]
    rows += [(None, "Home\nx"), (None, None), (3, "Home\nother"), (3, None), (50, ""), (51, "\n\n"), rows[0], rows[0]]
    return rows + [(60, "\n".join(f"own {i}\nHome" for i in range(30_000)))]


@pytest.mark.parametrize("min_documents, min_length", [(10, 1), (1, 1), (5, 7), (10, 0)])
def test_lines_equal_a_plain_version(spark, rows, min_documents, min_length):
    docs = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA)
    found = drop_repeated_lines(docs, min_documents, min_length).collect()
    assert sorted(map(tuple, found), key=repr) == _plain(rows, min_documents, min_length)


def test_an_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []

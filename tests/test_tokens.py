"""Token splitting and text standardisation on small texts built here,
including blank and separator-only texts."""

from __future__ import annotations

from labelaudit.operators import tokens


def test_standardize_keeps_order_repeats_and_empty_texts(spark):
    texts = spark.createDataFrame(
        [
            ("설탕, 정 제 수,설탕",),
            ("정제수/물엿・기타",),
            (",,",),
            ("   ",),
            ("",),
            (None,),
            ("설탕, 정 제 수,설탕",),  # repeated row
        ],
        "raw_text string",
    )
    aliases = spark.createDataFrame(
        [("정제수", "정제수"), ("물엿", "물엿(국산)"), ("설탕", "백설탕")], "alias_key string, canonical string"
    )
    got = {r["raw_text"]: r["std_text"] for r in tokens.standardize(texts, aliases).collect()}
    assert got == {
        "설탕, 정 제 수,설탕": "백설탕, 정제수, 백설탕",
        "정제수/물엿・기타": "정제수, 물엿(국산), 기타",
        ",,": "",
        "   ": "",
        "": "",
    }


def test_token_frequencies_count_repeated_rows(spark):
    texts = spark.createDataFrame(
        [("a, b",), ("a, b",), ("b/c",), (None,), (",",)], "raw_text string"
    )
    got = {r["token"]: r["n"] for r in tokens.token_frequencies(texts).collect()}
    assert got == {"a": 2, "b": 3, "c": 1}

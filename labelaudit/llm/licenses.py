"""License scans by diagonal voting.

Every pair of consecutive words of every text is joined, by hash, with the
places where that pair stands in a set of templates. Hits that belong to one
copy of a template share the difference between their place in the text and
their place in the template, their diagonal; inserted or dropped words move it
a little. Votes are counted per diagonal, neighbouring diagonals are merged,
and a span is reported where enough different places of its template were hit.

Short phrases are templates too: one is found where its diagonal has every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelaudit.llm.words import NOT_ALPHANUMERIC, shingles, word_slices

#: Phrases that name a license by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: One-line notices, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
}

#: Share of a template's word pairs that a reported span has.
MIN_COVERAGE = 0.75
#: Words that may be inserted or dropped between neighbouring diagonals.
MAX_SHIFT = 3
#: Words that may interrupt a license text, such as a page header or a holder's name.
#: Templates of fewer word pairs than ``LONG`` are notices, which nothing interrupts.
MAX_INTERRUPTION = 40
LONG = 16


def license_templates() -> list[tuple[str, str, bool]]:
    """``(label, text, whole)``; ``whole`` templates must be found entire."""
    texts = [
        (p.name.removesuffix(".txt"), p.read_text(encoding="utf-8"), False)
        for p in sorted(files("labelaudit.llm").joinpath("license_texts").iterdir(), key=lambda p: p.name)
        if p.name.endswith(".txt")
    ]
    return [(v, k, True) for k, v in PHRASES.items()] + [(v, k, False) for k, v in NOTICES.items()] + texts


def _template_pairs(spark: SparkSession, templates: list[tuple[str, str, bool]]) -> DataFrame:
    rows = []
    for number, (label, text, whole) in enumerate(templates):
        words = next(word_slices(pa.array([text]), NOT_ALPHANUMERIC)).hashes
        if len(words) < 2:
            raise ValueError(f"a license template needs two words: {text!r}")
        pairs = shingles(words, 2).view(np.int64).tolist()
        rows += [(pair, number, place, len(pairs), label, whole) for place, pair in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "pair long, template int, place int, pairs int, label string, whole boolean"
    )


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row its word count and, in word order, the hashes of its word pairs;
    a null in front stands for the row itself."""
    for batch in batches:
        for words in word_slices(batch.column(1), NOT_ALPHANUMERIC):
            counts = np.diff(words.bounds)
            n_pairs = np.maximum(counts - 1, 0)
            ends = np.zeros(len(words) + 1, dtype=np.int32)
            np.cumsum(n_pairs + 1, out=ends[1:])
            values = np.zeros(ends[-1], dtype=np.uint64)
            itself = np.zeros(ends[-1], dtype=bool)
            itself[ends[:-1]] = True
            if len(words.hashes) > 1:
                pairs = shingles(words.hashes, 2)
                inside = np.ones(len(pairs), dtype=bool)
                across = words.bounds[1:-1]
                inside[across[(across > 0) & (across <= len(pairs))] - 1] = False
                values[~itself] = pairs[inside]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(words.first_row, len(words)),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64), mask=itself)),
                ],
                names=["doc_id", "n_words", "pairs"],
            )


def scan_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str, bool]] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """License spans of every text.

    Returns a row per input row: ``doc_id``, ``n_words`` and ``spans``, an array
    of ``(label, whole, first_word, coverage)`` that is empty where nothing was
    found. Null and empty texts have no words and no spans; rows that repeat an
    id are scanned separately.
    """
    spark = docs.sparkSession
    pairs = _template_pairs(spark, templates or license_templates())
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    words = rows.mapInArrow(_word_pairs, "doc_id long, n_words long, pairs array<long>").withColumn(
        "row", F.monotonically_increasing_id()
    )
    # The templates are a few hundred rows of this module, whatever the input.
    hits = (
        words.select("row", "doc_id", "n_words", F.posexplode("pairs").alias("at", "pair"))
        .join(F.broadcast(pairs.withColumnRenamed("pairs", "size")), "pair", "left")
        .where("template is not null or at = 0")
        .withColumn("diagonal", F.col("at") - 1 - F.col("place"))
    )
    keys = ["row", "doc_id", "n_words", "template", "label", "whole", "size"]
    votes = hits.groupBy(*keys, "diagonal").agg(F.collect_set("place").alias("places"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(order)
    # An interruption parts a text into diagonals that hold different places of the
    # template; those of two copies hold the same ones.
    before, first, last = F.lag("places").over(order), F.array_min("places"), F.array_max("places")
    goes_on = (first > F.array_max(before)) | (last < F.array_min(before))
    apart = F.when(F.col("whole"), shift > 0).otherwise(
        (shift > MAX_SHIFT) & ~((F.col("size") >= LONG) & (shift <= MAX_INTERRUPTION) & goes_on)
    )
    merged = (
        votes.where(
            # A phrase needs every pair. On a long template's diagonal a single
            # pair is chance.
            f"template is null or if(whole, size(places) = size, size(places) > 1 or size < {LONG})"
        )
        .withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
        .groupBy(*keys, "span")
        .agg(
            F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("hit"),
        )
        .withColumn("coverage", F.col("hit") / F.col("size"))
    )
    found = F.when(
        F.col("coverage") >= F.when(F.col("whole"), 1.0).otherwise(MIN_COVERAGE),
        F.struct("label", "whole", F.col("first_word").cast("long").alias("first_word"), "coverage"),
    )
    return merged.groupBy("row", "doc_id", "n_words").agg(F.collect_list(found).alias("spans")).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of the whole ``documents`` table.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases, ``labels`` of phrases, notices and license texts together; ``score``
    is the best coverage of any span.
    """
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    phrases = F.filter("spans", lambda s: s["whole"])
    starts = F.transform(phrases, lambda s: s["first_word"])
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(phrases).alias("base_labels"),
        names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )

"""Removal of lines that many documents share.

Menus, notices and signatures repeat line by line across a corpus. Every text is
cut into lines, each line reduced to a digest of its normalised form, and the
documents that hold a digest are counted. Lines whose digest reaches the
threshold go; the others are put together again by their position. All steps are
DataFrame operations, and only digests and positions are shuffled for the count.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.llm.exact_duplicates import WHITE_SPACE
from labelaudit.llm.storage import run_folder, saved

#: Documents that must hold a line before it goes.
MIN_DOCUMENTS = 10


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z lower-cased."""
    return F.translate(F.trim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, text)``, a row per input row.

    A line goes, from every document, if its key has at least ``min_length``
    characters and at least ``min_documents`` rows hold it; a row that holds it
    several times counts once. Null and empty texts are one empty line. Rows that
    repeat an id, or have none, are documents of their own. Other columns are
    ignored.
    """
    folder = run_folder(docs.sparkSession, "repeated_lines")
    lines = F.split(F.coalesce(F.col(text_column), F.lit("")), "\n", -1)
    # Rows equal in id and text lose the same lines, so they may share a mark.
    mark = F.unhex(F.md5(F.concat_ws(":", F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.col(text_column))))
    rows = docs.select(mark.alias("mark"), F.col(id_column).cast("long").alias("doc_id"), lines.alias("lines"))

    def digest(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.char_length(key) >= min_length, F.substring(F.unhex(F.sha2(key, 256)), 1, 16))

    digests = saved(rows.select("mark", F.transform("lines", digest).alias("digests")), folder, "digests")
    # One entry per document and digest, so a plain count is a count of documents
    # and is combined before the shuffle however common a line is.
    frequent = saved(
        digests.select(F.explode(F.array_distinct("digests")).alias("digest"))
        .where("digest is not null")
        .groupBy("digest")
        .count()
        .where(F.col("count") >= min_documents)
        .select("digest"),
        folder,
        "frequent",
    )
    dropped = saved(
        digests.select("mark", F.posexplode("digests").alias("place", "digest"))
        .join(frequent, "digest", "left_semi")
        .groupBy("mark")
        .agg(F.collect_set("place").alias("dropped")),
        folder,
        "dropped",
    )
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(places, F.col("dropped")), lambda place: F.get(F.col("lines"), place))
    return rows.join(dropped, "mark", "left").select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept), "\n").alias("text"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and digests of what stays of every text of ``documents``."""
    cleaned = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

"""Exact deduplication against a persistent digest index.

Texts are equal when they are identical without ASCII white space. The index
is a Parquet table bucketed and sorted by digest; each new batch is reduced to
one row per digest, compared with the index by a sort-merge anti-join that
leaves the index unshuffled, and what is new is appended. Only digests are
shuffled, never texts, and everything runs as DataFrame operations.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.llm.storage import run_folder, saved

WHITE_SPACE = " \t\n\x0b\x0c\r"
INDEX_COLUMNS = "digest STRING, keep_id BIGINT, n_chars BIGINT"


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text without white space; null counts as
    empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


class DigestIndex:
    """Digests of all texts seen so far, stored at ``location``.

    An existing index is opened again by naming its location and its number of
    buckets, also from a new session.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 64):
        self.spark = spark
        self.location = location
        self.table = "digest_index_" + hashlib.sha1(location.encode("utf-8")).hexdigest()[:16]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({INDEX_COLUMNS}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, representatives: DataFrame) -> None:
        """Append the digests that the index lacks."""
        known = self.entries().select("digest")
        new = representatives.join(known.hint("merge"), "digest", "left_anti").select("digest", "keep_id", "n_chars")
        new.write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def deduplicate(self, docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Add ``docs`` to the index and judge each of its rows.

        Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``, a row per
        input row. Of equal texts the longest original stays, then the smallest
        id; a text that an earlier batch brought keeps that batch's row.
        ``group_size`` counts the rows of this batch. Rows without an id stay
        only where nothing with an id has their text, with a null ``keep_id``.
        """
        text = F.col(text_column)
        rows = saved(
            docs.select(
                F.col(id_column).cast("long").alias("doc_id"),
                F.coalesce(F.char_length(text), F.lit(0)).cast("long").alias("n_chars"),
                text_digest(text).alias("digest"),
            ),
            folder,
            "digests",
        )
        # A combinable maximum: a text held by a third of all rows costs one
        # partial row per task.
        best = F.max(F.struct(F.col("doc_id").isNotNull(), "n_chars", (-F.col("doc_id")).alias("order")))
        groups = saved(
            rows.groupBy("digest")
            .agg(best.alias("best"), F.count("*").alias("group_size"))
            .select("digest", (-F.col("best.order")).alias("keep_id"), "best.n_chars", "group_size"),
            folder,
            "groups",
        )
        self.append_new(groups)
        stays = self.entries().select("digest", F.col("keep_id").alias("index_id"))
        groups = saved(
            groups.join(stays, "digest").select("digest", F.col("index_id").alias("keep_id"), "group_size"),
            folder,
            "judged",
        )
        return rows.join(groups, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table, through a new
    index."""
    work = run_folder(spark, "exact_duplicates")
    index = DigestIndex(spark, work + "/index")
    return index.deduplicate(spark.read.parquet(f"{folder}/documents.parquet"), work)

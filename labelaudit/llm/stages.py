"""The operators as steps of a corpus pipeline: documents in, the documents that
stay out, with the same columns.

Every step first numbers its rows, lets its operator judge the numbers in place
of document ids, and joins the decisions back by number. Rows that repeat a
document id are therefore judged one by one, rows without an id too, and of
equal rows exactly one stays.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.llm.exact_duplicates import DigestIndex
from labelaudit.llm.near_duplicates import near_duplicate_groups
from labelaudit.llm.packing import pack_documents
from labelaudit.llm.quality import score_quality, train_quality
from labelaudit.llm.storage import run_folder
from labelaudit.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity

#: Documents scoring below this for quality go.
MIN_QUALITY = 0.5
#: Documents linked by this similarity or more are near duplicates.
SIMILAR_PERCENT = 80

NUMBER = "_row_number"


def _numbered(docs: DataFrame) -> DataFrame:
    """Number the rows by their file and place in it. The numbers are the same
    each time the written table is read, whatever columns are read."""
    place = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return docs.withColumn(NUMBER, F.xxhash64(place))


def _keep(docs: DataFrame, judged: DataFrame, stays: Column) -> DataFrame:
    """The rows of ``docs`` whose number is not among the rejected ones. These
    are fewer than those that stay, so they are what is joined."""
    rejected = judged.where(~stays).select(F.col("doc_id").alias(NUMBER))
    return _numbered(docs).join(rejected, NUMBER, "left_anti").select(*docs.columns)


def _texts(docs: DataFrame) -> DataFrame:
    return _numbered(docs).select(F.col(NUMBER).alias("doc_id"), "text")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = train_quality(docs, _labels(spark, folder))
    return _keep(docs, score_quality(_texts(docs), weights), F.col("score") >= MIN_QUALITY)


def keep_harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    weights = train_toxicity(docs, _labels(spark, folder))
    return _keep(docs, score_toxicity(_texts(docs), weights), F.col("score") < THRESHOLD)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts that are equal but for white space, keep the longest."""
    work = run_folder(spark, "exact_duplicates")
    judged = DigestIndex(spark, work + "/index").deduplicate(_texts(docs), work)
    return _keep(docs, judged, F.col("kept"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates keep one document."""
    return _keep(docs, near_duplicate_groups(_texts(docs), min_percent=SIMILAR_PERCENT), F.col("kept"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every token of every document goes; the vocabulary is in the folder
    that ``TOKENIZER_DIR`` names."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

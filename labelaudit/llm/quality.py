"""Text quality by logistic regression on hashed word n-grams.

The n-grams are runs of one and two words, both as written and reduced to
their shape (which kinds of characters a word has, and whether it repeats the
word before), so junk is recognised in words never seen in training. The model
is trained with follow-the-regularised-leader updates and a text's score is the
sparse dot product of its n-gram shares with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.llm.training import (
    MAX_TRAINING_DOCUMENTS,
    WEIGHTS,
    Leader,
    fit_in_one_task,
    id_remainder,
    labelled_sample,
    sigmoid,
)
from labelaudit.llm.words import WordSlice, mix, word_slices

#: Factor on n-gram shares, which sum to one for each kind of n-gram.
SCALE = 10.0
ROUNDS = 6
#: Of three parts of the labelled documents, the one kept out of training.
HELD_OUT = (3, 1)

_KIND = np.zeros(256, dtype=np.uint8)
_KIND[33:128] = 32
_KIND[[44, 46]] = 16
_KIND[48:58] = 4
_KIND[65:91] = 1
_KIND[97:123] = 2
_KIND[128:] = 8


def ngrams(words: WordSlice) -> np.ndarray:
    """The weight that each n-gram falls on: a row per kind, a column per word."""
    if not len(words.hashes):
        return np.zeros((4, 0), dtype=np.int64)
    shape = np.bitwise_or.reduceat(_KIND[words.raw], words.starts).astype(np.uint64)
    previous = np.append(np.uint64(0), words.hashes[:-1])
    shape_before = np.append(np.uint64(0), shape[:-1])
    first = words.bounds[:-1][np.diff(words.bounds) > 0]
    previous[first] = 0
    shape_before[first] = 0
    shape = shape + np.uint64(64) * (previous == words.hashes)
    keys = [
        mix(words.hashes + np.uint64(1)),
        mix(words.hashes + mix(previous + np.uint64(2))),
        mix(shape + np.uint64(3 << 20)),
        mix(shape + (shape_before << np.uint64(8)) + np.uint64(5 << 20)),
    ]
    return (np.stack(keys) % np.uint64(WEIGHTS)).astype(np.int64)


def _fit(sample: pa.Table) -> np.ndarray:
    labels = sample["label"].to_numpy()
    documents = []
    for chunk in sample["text"].chunks:
        for words in word_slices(chunk):
            keys = ngrams(words)
            for a, b in zip(words.bounds, words.bounds[1:]):
                at, counts = np.unique(keys[:, a:b], return_counts=True)
                documents.append((np.append(at, WEIGHTS), np.append(SCALE * counts / max(1, b - a), 1.0)))
    model = Leader(WEIGHTS + 1, rate=0.5, l1=0.02, l2=0.01)
    for _ in range(ROUNDS):
        for (at, values), label in zip(documents, labels):
            weights = model.weights(at)
            model.update(at, weights, (sigmoid(weights @ values) - label) * values)
    return model.weights()


def train_quality(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights of the model, the last one its constant. ``labels.quality`` is 1
    for good texts."""
    return fit_in_one_task(labelled_sample(docs, labels, "quality", max_documents), _fit)


def score_quality(docs: DataFrame, weights: np.ndarray, text_column: str = "text") -> DataFrame:
    """``docs`` ids with a ``score`` from 0 to 1, a row per input row. Texts
    without words, null ones among them, get the model's constant."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(1)):
                sums = np.append(0.0, np.cumsum(weights[ngrams(words)].sum(axis=0)))
                counts = np.diff(words.bounds)
                total = SCALE * (sums[words.bounds[1:]] - sums[words.bounds[:-1]]) / np.maximum(counts, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first_row, len(words)), pa.array(sigmoid(total + weights[-1]))],
                    names=["doc_id", "score"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, from a model that never
    saw the held-out third of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), HELD_OUT[0]) == HELD_OUT[1], F.lit(False))
    weights = train_quality(docs, labels.where(~held_out))
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

"""Toxicity by multiple-instance learning over sentences.

Only documents are labelled. Every sentence gets a probability from the words
and word beginnings it holds (insults are inflected), and a document is toxic if any sentence is: its score
is the noisy-or of its sentences. Only words that toxic documents hold far more
often than chance would have it take part; sentences without any add nothing,
so a text does not become toxic by its length. Trained on document labels alone, the model
then tells which sentences give offence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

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
from labelaudit.llm.words import NOT_ALPHANUMERIC, WordSlice, beginnings, mix, word_slices

ROUNDS = 8
#: Bytes of a word's beginning that count besides the word.
BEGINNINGS = (4, 5, 6)
#: Standard deviations by which a word's count in toxic documents must exceed
#: its expected count.
MIN_EXCESS = 5.0
#: The constant of a sentence with telling words: harmless at first.
CALM = -10.0
THRESHOLD = 0.3
#: Of four parts of the labelled documents, the one kept out of training.
HELD_OUT = (4, 2)

_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[10, 33, 46, 63]] = True


@dataclass
class Sentences:
    """Sentences that have words: ``words[i]`` is the first word of sentence i,
    ``bounds[d]`` the first sentence of text d."""

    keys: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def sentences(words: WordSlice) -> Sentences:
    breaks = np.flatnonzero(_ENDS_SENTENCE[words.raw]) + 1
    breaks = np.union1d(breaks, words.edges)
    number = np.searchsorted(breaks, words.starts, side="right")
    first = np.flatnonzero(np.diff(number, prepend=-1))
    keys = np.stack([words.hashes, *(mix(beginnings(words, n) + np.uint64(n)) for n in BEGINNINGS)])
    place = number[first]
    return Sentences(
        (keys % np.uint64(WEIGHTS)).astype(np.int64),
        first,
        np.searchsorted(first, words.bounds),
        breaks[place - 1],
        breaks[np.minimum(place, len(breaks) - 1)],
    )


def telling_words(held: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Which weights belong to words that toxic documents hold unusually often;
    ``held`` has the distinct weights of each document."""
    among = [
        np.bincount(np.concatenate([h for h, label in zip(held, labels) if label == k] or [[]]).astype(int), minlength=WEIGHTS)
        for k in (0, 1)
    ]
    total, share = among[0] + among[1], labels.mean()
    spread = np.sqrt(np.maximum(total * share * (1 - share), 1e-12))
    return (total > 0) & (among[1] - total * share >= MIN_EXCESS * spread)


def _fit(sample: pa.Table) -> np.ndarray:
    labels = sample["label"].to_numpy()
    documents = []
    for chunk in sample["text"].chunks:
        for words in word_slices(chunk, NOT_ALPHANUMERIC):
            parts = sentences(words)
            owner = np.repeat(np.arange(len(parts.words)), np.diff(np.append(parts.words, len(words.hashes))))
            for a, b, s in zip(words.bounds, words.bounds[1:], parts.bounds):
                at, which = np.unique(parts.keys[:, a:b], return_inverse=True)
                documents.append((at, which.reshape(len(parts.keys), -1), owner[a:b] - s))
    telling = telling_words([d[0] for d in documents], labels)
    for i, (at, which, owner) in enumerate(documents):
        rank = np.where(telling[at], np.cumsum(telling[at]) - 1, -1)[which]
        kind, word = np.nonzero(rank >= 0)
        # Numbers the sentences that have telling words.
        owner = np.unique(owner[word], return_inverse=True)[1]
        documents[i] = at[telling[at]], rank[kind, word], owner
    model = Leader(WEIGHTS, rate=2.0, l1=0.05, l2=0.01)
    for _ in range(ROUNDS):
        for (at, which, owner), label in zip(documents, labels):
            if not len(at):
                continue
            weights = model.weights(at)
            p = sigmoid(CALM + np.bincount(owner, weights[which]))
            toxic = -np.expm1(np.log1p(-p).sum())
            slope = p * ((1 - label) - label * (1 - toxic) / max(toxic, 1e-12))
            model.update(at, weights, np.bincount(which, slope[owner], len(at)))
    return np.append(model.weights(), CALM)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights of the sentence model. ``labels.toxic`` is 1 for toxic texts."""
    return fit_in_one_task(labelled_sample(docs, labels, "toxic", max_documents), _fit)


def score_toxicity(docs: DataFrame, weights: np.ndarray, text_column: str = "text") -> DataFrame:
    """A row per input row: ``doc_id``, the document's ``score`` from 0 to 1 and
    ``offending``, its sentences scoring ``THRESHOLD`` or more in text order.
    Texts without words, null ones among them, score 0."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(1), NOT_ALPHANUMERIC):
                parts = sentences(words)
                if len(parts.words):
                    held = weights[parts.keys]
                    telling = np.logical_or.reduceat(held.any(axis=0), parts.words)
                    p = np.where(telling, sigmoid(CALM + np.add.reduceat(held.sum(axis=0), parts.words)), 0.0)
                else:
                    p = np.zeros(0)
                calm = np.append(0.0, np.cumsum(np.log1p(-p)))
                total = -np.expm1(calm[parts.bounds[1:]] - calm[parts.bounds[:-1]])
                loud = np.flatnonzero(p >= THRESHOLD)
                found = [
                    words.raw[a:b].tobytes().decode("utf-8").strip() for a, b in zip(parts.starts[loud], parts.ends[loud])
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first_row, len(words)),
                        pa.array(np.clip(total, 0.0, 1.0)),
                        pa.ListArray.from_arrays(
                            pa.array(np.searchsorted(loud, parts.bounds).astype(np.int32)), pa.array(found, pa.string())
                        ),
                    ],
                    names=["doc_id", "score", "offending"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double, offending array<string>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table, from a model that never
    saw the held-out quarter of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), HELD_OUT[0]) == HELD_OUT[1], F.lit(False))
    weights = train_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, weights).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )

"""What the text classifiers share: labelled samples, the follow-the-
regularised-leader learner, and training in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weights per model; hashed features share them.
WEIGHTS = 1 << 18
#: About how many labelled documents a model is fitted on.
MAX_TRAINING_DOCUMENTS = 8000


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """The remainder by which labelled documents are held out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, max_documents: int) -> DataFrame:
    """``(doc_id, text, label)`` of about ``max_documents`` labelled documents,
    chosen by a hash of their id: the same ones however the tables are split.
    Of an id's several labels the larger counts."""
    known = (
        labels.where(F.col(target).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(target).cast("int").alias("label"))
    )
    share = min(1.0, max_documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id")


class Leader:
    """Per-coordinate follow-the-regularised-leader (FTRL-Proximal)."""

    def __init__(self, size: int, rate: float, l1: float, l2: float):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.sums, self.squares = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[at]
        strength = (1.0 + np.sqrt(self.squares[at])) / self.rate + self.l2
        return np.where(np.abs(sums) <= self.l1, 0.0, (np.sign(sums) * self.l1 - sums) / strength)

    def update(self, at: np.ndarray, weights: np.ndarray, gradient: np.ndarray) -> None:
        """``at`` holds each coordinate once."""
        before = self.squares[at]
        after = before + gradient * gradient
        self.sums[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[at] = after


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Table], np.ndarray]) -> np.ndarray:
    """Run ``fit`` over the whole bounded ``sample``, ordered by a hash of the
    id, in one executor task; only the weights come back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            weights = fit(pa.Table.from_batches(held))
            yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()])], names=["weights"])

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    found = ordered.mapInArrow(run, "weights binary").collect()
    if not found:
        return np.zeros(WEIGHTS + 1)
    return np.frombuffer(found[0]["weights"], dtype="<f4").astype(float)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))

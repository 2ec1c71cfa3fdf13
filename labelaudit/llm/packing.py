"""Packing of tokenised documents into sequences by cutting-stock column
generation.

A document longer than a sequence gives full sequences and one remainder; a
remainder is cut once more, behind its last multiple of ``UNIT`` tokens, so only
a few hundred lengths occur and short pieces can fill every gap. The pieces are
counted by length; that histogram is all that reaches the driver. A linear program looks for the fewest sequences
that use up the histogram, where each column is a pattern (how many pieces of
which lengths share a sequence); a knapsack over lengths, valued by the
program's prices, finds the next pattern worth adding. The counts of the
patterns are rounded down, what is left is packed by best fit, and the pieces,
ranked within their length, take their places from the patterns.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelaudit.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from labelaudit.llm.storage import run_folder, saved
from labelaudit.llm.words import row_slices, text_bytes

SEQUENCE_TOKENS = 1024
#: Remainders of documents are cut behind their last multiple of this many.
UNIT = 128
#: The id that closes every document.
END_ID = 0
#: The linear program stops this close to the least possible number.
TOLERANCE = 0.0005


def best_pattern(prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each length (index 0: length 1) fit a sequence at the
    highest total price."""
    worth = np.concatenate([[0.0], np.maximum(prices, 0.0)])
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        longest = min(room, len(prices))
        totals = worth[: longest + 1] + best[room - longest : room + 1][::-1]
        totals[0] = best[room - 1]
        choice[room] = totals.argmax()
        best[room] = totals[choice[room]]
    pattern, room = np.zeros(len(prices), dtype=np.int64), capacity
    while room > 0:
        if choice[room]:
            pattern[choice[room] - 1] += 1
        room -= max(1, int(choice[room]))
    return pattern


def solve_patterns(counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often the linear program uses each.

    ``counts[i]`` pieces have length ``i + 1``. The simplex method keeps one
    pattern per length that occurs, starting with sequences of equal pieces.
    """
    lengths = np.flatnonzero(counts) + 1
    demand = counts[lengths - 1].astype(float)
    fits = capacity // lengths
    patterns = np.zeros((len(lengths), len(counts)), dtype=np.int64)
    patterns[np.arange(len(lengths)), lengths - 1] = fits
    inverse = np.diag(1.0 / fits)
    amounts = demand / fits
    least = float(lengths @ demand) / capacity
    # A bound on the turns only: any basis is a whole packing of all pieces.
    for _ in range(20 * len(lengths)):
        if amounts.sum() <= least * (1 + TOLERANCE):
            break
        prices = np.zeros(len(counts))
        prices[lengths - 1] = inverse.sum(axis=0)
        pattern = best_pattern(prices, capacity)
        # No packing can be shorter than this one divided by that value.
        if prices @ pattern <= 1 + TOLERANCE:
            break
        column = inverse @ pattern[lengths - 1]
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(column > 1e-9, amounts / column, np.inf)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        amounts = np.maximum(amounts - step * column, 0.0)
        amounts[leaves] = step
        pivot = inverse[leaves] / column[leaves]
        inverse -= np.outer(column, pivot)
        inverse[leaves] = pivot
        patterns[leaves] = pattern
    return list(zip(patterns, amounts))


def best_fit(counts: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Pack every counted piece, the longest first, filling each sequence with
    the longest pieces that still fit."""
    counts, out = counts.copy(), []
    while counts.any():
        pattern, room = np.zeros(len(counts), dtype=np.int64), capacity
        while room and len(fitting := np.flatnonzero(counts[:room])):
            length = int(fitting[-1]) + 1
            take = min(int(counts[length - 1]), room // length)
            pattern[length - 1] += take
            counts[length - 1] -= take
            room -= take * length
        out.append(pattern)
    return out


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns with whole numbers of sequences that use up ``counts`` exactly."""
    left, plan = counts.copy(), []
    ranked = sorted(solve_patterns(counts, capacity), key=lambda x: x[1] % 1, reverse=True) if counts.any() else []
    for pattern, amount in ranked:
        if times := int(amount + 1e-6):
            plan.append((pattern, times))
            left -= pattern * times
    for pattern, _ in ranked:
        if pattern.any() and (left >= pattern).all():
            plan.append((pattern, 1))
            left -= pattern
    return plan + [(pattern, 1) for pattern in best_fit(left, capacity)]


def _places(plan: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """``(length, first_rank, last_rank, sequence, times, offset)`` per pattern
    and length: ranks fill the pattern's sequences one slot after another."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for length in (np.flatnonzero(pattern) + 1).tolist():
            pieces = int(pattern[length - 1])
            first = used.get(length, 0)
            used[length] = first + pieces * times
            rows.append((length, first, used[length] - 1, sequence, times, offset))
            offset += pieces * length
        sequence += times
    return rows


PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, nth long"
)


def cut_points(tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document start, and its end."""
    points = list(range(0, tokens, capacity))
    if tokens > (last := tokens // UNIT * UNIT) > points[-1]:
        points.append(last)
    return [*points, tokens]


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, id_column: str, text_column: str) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most ``capacity``.

    ``nth`` numbers the pieces of one length within a task."""
    ranks = read_ranks(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = tiktoken.Encoding(
            "vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        task = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            names = batch.column(0).to_pylist()
            for first, last in row_slices(offsets):
                out = []
                for i in range(first, last):
                    text = raw[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8")
                    ids = np.array([*encoded(text), END_ID], dtype="<u4")
                    points = cut_points(len(ids), capacity)
                    for start, end in zip(points, points[1:]):
                        piece, n = ids[start:end], end - start
                        out.append((names[i], start, n, zlib.crc32(piece.tobytes()), len(ids), task, seen[n]))
                        seen[n] += 1
                kinds = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"],
                )

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Where every token of every document goes.

    Returns a row per piece: ``doc_id``, ``start`` (tokens before it in its
    document), ``length``, ``ids_crc32`` (of little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there, without
    gaps). A document is its text's ids and a closing ``END_ID``, so null and
    empty texts are one token. Rows that repeat an id are packed separately.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    pieces = saved(cut_documents(docs, vocabulary, capacity, id_column, text_column), folder, "pieces")
    by_task = saved(
        pieces.groupBy("length", "task").agg(F.count("*").alias("pieces")), folder, "counts"
    )
    # At most one row per length, whatever the input.
    histogram = np.zeros(capacity, dtype=np.int64)
    for row in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        histogram[row["length"] - 1] = row["pieces"]
    full, histogram[-1] = int(histogram[-1]), 0
    plan = plan_sequences(histogram, capacity)
    if full:
        plan.append((np.eye(1, capacity, capacity - 1, dtype=np.int64)[0], full))
    places = spark.createDataFrame(
        _places(plan), "length long, first_rank long, last_rank long, sequence long, times long, slot long"
    )
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("nth") + F.col("before"))
    # A few rows per length and pattern: bounded by the sequence length.
    placed = ranked.join(F.broadcast(places), "length").where("rank between first_rank and last_rank")
    turn = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (F.col("sequence") + turn % F.col("times")).alias("sequence_id"),
        (F.col("slot") + F.floor(turn / F.col("times")) * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 1024 tokens.
    ``vocabulary`` defaults to the English byte-level BPE in the folder that
    ``TOKENIZER_DIR`` names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)

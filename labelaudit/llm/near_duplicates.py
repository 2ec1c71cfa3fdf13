"""Near-duplicate documents by MinHash with tensored banding.

A document's set holds its distinct runs of five words. Two small collections
of MinHash signatures are made per set; every pair of one signature from each
collection is a table key, so ``m * m`` keys cost only ``2 * m`` signatures.
Documents sharing a key fall into one candidate family; inside a family every
link is confirmed on the full sets.

* Equal sets are one class from the start, whatever their number.
* A key's documents are tied to the smallest of them, a combinable minimum, so
  a key shared by a third of all rows is no oversized group.
* Families are compared in blocks of bounded size, a task per pair of blocks,
  and only the links that join so far separate documents leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.llm.components import connected_components
from labelaudit.llm.storage import run_folder, saved
from labelaudit.llm.words import mix, shingle_slices

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 85
#: Probability with which two sets that are just similar enough share a key.
MIN_RECALL = 0.9965
#: Signatures that each of the two collections has at most, where this allows
#: that recall.
MAX_COLLECTION_SIZE = 13
#: Shingles that one block of a family holds, about 16 MB.
BLOCK_SHINGLES = 2_000_000


def signature_plan(min_percent: int) -> tuple[int, int]:
    """Signatures in a collection and MinHash values in a signature. The more
    values, the fewer unlike sets share a key: 11 and 5 for a similarity of 0.85,
    where sets of similarity 0.3 share one with probability 0.0007; 13 and 4 for
    0.80, where they do with probability 0.01."""

    def size(hashes: int) -> int:
        missed = 1 - (min_percent / 100) ** hashes
        return math.ceil(math.log(1 - math.sqrt(MIN_RECALL)) / math.log(missed)) if missed else 1

    hashes = 1
    while hashes < 5 and size(hashes + 1) <= MAX_COLLECTION_SIZE:
        hashes += 1
    return size(hashes), hashes


def _signatures(sets, size: int, hashes: int) -> np.ndarray:
    """Both collections' signatures, one row per signature."""
    seeds = mix(np.arange(1, 2 * 2 * size * hashes + 1, dtype=np.uint64))
    out = np.zeros((2 * size, len(sets)), dtype=np.uint64)
    for i in range(len(seeds) // 2):
        hashed = (sets.values ^ seeds[2 * i]) * (seeds[2 * i + 1] | np.uint64(1))
        row = i // hashes
        out[row] = mix(out[row] + sets.reduce(np.minimum, hashed) + np.uint64(row))
    return out


def _describe(batches: Iterator[pa.RecordBatch], size: int, hashes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sets in shingle_slices(batch.column(1), SHINGLE_WORDS):
            signatures = _signatures(sets, size, hashes)
            keys = mix(signatures[:size, None, :] + np.uint64(3) * signatures[None, size:, :])
            keys = keys.reshape(size**2, len(sets)).T
            # Keys at the same place only may meet: the place is part of the key.
            keys = mix(keys + np.arange(size**2, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(sets.first_row, len(sets)),
                    pa.array(np.diff(sets.bounds)),
                    *_set_ids(sets),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sets) + 1, dtype=np.int32) * size**2),
                        pa.array(np.ascontiguousarray(keys).reshape(-1).view(np.int64)),
                    ),
                ],
                names=["doc_id", "n_shingles", "set_1", "set_2", "keys"],
            )


def _set_ids(sets) -> list[pa.Array]:
    """A 128-bit identity of each set, as two integers."""
    return [
        pa.array(sets.reduce(np.add, mix(sets.values + np.uint64(salt))).view(np.int64)) for salt in (0x51ED27, 0xA3B195)
    ]


def similar_links(
    bounds: np.ndarray,
    values: np.ndarray,
    block: np.ndarray | None = None,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> np.ndarray:
    """For each set the smallest index it is linked with through sets that are
    similar enough; ``block`` (0 or 1 per set) limits comparison to sets of
    different blocks. Sets already joined are not compared again."""
    n = len(bounds) - 1
    sizes = np.diff(bounds)
    root = np.arange(n)
    _, ids = np.unique(values, return_inverse=True)
    own = np.zeros(len(values) + 1, dtype=bool)
    for i in range(n - 1):
        later = np.arange(i + 1, n)
        fits = (root[later] != root[i]) & (
            100 * np.minimum(sizes[later], sizes[i]) >= min_percent * np.maximum(sizes[later], sizes[i])
        )
        if block is not None:
            fits &= block[later] != block[i]
        later = later[fits]
        if not len(later):
            continue
        mine = ids[bounds[i] : bounds[i + 1]]
        own[mine] = True
        if len(later) == n - i - 1:
            hits = own[ids[bounds[i + 1] :]]
            starts = bounds[later] - bounds[i + 1]
        else:
            starts = np.zeros(len(later), dtype=np.int64)
            np.cumsum(sizes[later][:-1], out=starts[1:])
            place = np.arange(sizes[later].sum()) + np.repeat(bounds[later] - starts, sizes[later])
            hits = own[ids[place]]
        shared = np.add.reduceat(hits, starts, dtype=np.int64)
        own[mine] = False
        linked = later[100 * shared >= min_percent * (sizes[later] + sizes[i] - shared)]
        if len(linked):
            joined = np.unique(np.append(root[linked], root[i]))
            root[np.isin(root, joined)] = joined[0]
    return root


def _confirm(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    """Links inside each run of rows with the same (family, left, right)."""
    held: list[pa.Table] = []
    key = None

    def links(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        nodes = rows["node"].to_numpy()
        order = np.argsort(nodes, kind="stable")
        rows, nodes = rows.take(pa.array(order)), nodes[order]
        parts = [
            (s, _set_ids(s)[0].to_numpy()) for c in rows["text"].chunks for s in shingle_slices(c, SHINGLE_WORDS)
        ]
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(s.bounds) for s, _ in parts]))]).astype(np.int64)
        values = np.concatenate([s.values for s, _ in parts])
        # Rows that repeat a document id with another text are not this class.
        right = np.concatenate([i for _, i in parts]) == rows["set_1"].to_numpy()
        keep = np.flatnonzero(right & np.append(True, (nodes[1:] != nodes[:-1]) | ~right[:-1]))
        values = np.concatenate([values[bounds[i] : bounds[i + 1]] for i in keep] or [values[:0]])
        bounds = np.concatenate([[0], np.cumsum(np.diff(bounds)[keep])]).astype(np.int64)
        nodes = nodes[keep]
        left, last = key[1], key[2]
        block = None if left == last else (rows["block"].to_numpy()[keep] == last).astype(np.int8)
        root = similar_links(bounds, values, block, min_percent)
        other = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[other]), pa.array(nodes[root[other]])], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = np.stack([table[c].to_numpy() for c in ("family", "left", "right")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)]):
            if key is not None and key != tuple(keys[start]):
                yield links(pa.concat_tables(held))
                held = []
            key = tuple(keys[start])
            held.append(table.slice(start, end - start))
    if held:
        yield links(pa.concat_tables(held))


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of similarity
    ``min_percent`` % or more, ``kept`` marks the row that carries it. Null, empty and blank
    texts have no shingles and are linked with nothing; texts under five words
    have one shingle. Rows repeating an id are judged by their own text; rows
    without an id get the component of their text class, null if it has no id.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    size, hashes = signature_plan(min_percent)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    described = saved(
        texts.mapInArrow(
            lambda batches: _describe(batches, size, hashes),
            "doc_id long, n_shingles long, set_1 long, set_2 long, keys array<long>",
        ),
        folder,
        "described",
    )
    same_set = ["n_shingles", "set_1", "set_2"]
    classes = saved(
        described.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("node")), folder, "classes"
    )
    # Equal sets have equal keys, so all rows may take part: copies collapse in
    # the partial minimum.
    keyed = described.where("n_shingles > 0 and doc_id is not null").select("doc_id", F.explode("keys").alias("key"))
    centres = saved(
        keyed.groupBy("key").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).where("centre < last"),
        folder,
        "centres",
    )
    near = keyed.join(centres, "key").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
    families = connected_components(near, folder + "/families")
    members = classes.join(families, "node").select("node", "set_1", "n_shingles", F.col("component").alias("family"))
    sizes = (
        members.groupBy("family")
        .agg(F.count("*").alias("nodes"), F.sum("n_shingles").alias("shingles"))
        .where("nodes > 1")
        .select("family", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    )
    members = members.join(saved(sizes, folder, "sizes"), "family").withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks").cast("int")
    )
    compared = (
        members.join(texts.withColumnRenamed("doc_id", "node"), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "family",
            F.least("block", "other").alias("left"),
            F.greatest("block", "other").alias("right"),
            "block",
            "node",
            "set_1",
            "text",
        )
        .repartition("family", "left", "right")
        .sortWithinPartitions("family", "left", "right")
    )
    links = compared.mapInArrow(lambda batches: _confirm(batches, min_percent), "a long, b long")
    components = connected_components(links, folder + "/links")
    named = saved(
        classes.join(components, "node", "left").select(
            *same_set, F.coalesce("component", "node").alias("component_id")
        ),
        folder,
        "named",
    )
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return described.join(named, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate texts over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicate_groups(docs, min_percent=MIN_SIMILARITY_PERCENT)

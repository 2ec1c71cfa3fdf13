"""Nearest neighbours by multi-index hashing.

Learned rotations turn every vector into a binary code. Codes are cut into
substrings and each substring has an index of its own. Two codes that differ in
at most ``r`` of all bits differ in at most ``r / m`` bits of one of their ``m``
substrings, so probing every substring index that far finds every code within
the radius. Those are ranked by their inner product with the query.

The radius is no setting: for each query it is what vectors as near as the
present last neighbour are expected to differ by, with a margin. Queries and
vectors meet in blocks; a task holds one block of each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelaudit.llm.storage import run_folder, saved

NEIGHBOURS = 20
#: Bits of a substring, and substrings of a code.
SUBSTRING_BITS, SUBSTRINGS = 16, 16
BITS = SUBSTRING_BITS * SUBSTRINGS
#: Standard deviations added to the expected number of differing bits.
MARGIN = 1.5
#: The rotations are learned from about this many vectors.
MAX_TRAINING_VECTORS = 20_000
TRAINING_TURNS = 15
#: Rows of a block of vectors and of a block of queries.
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 8_192


def learn_rotations(sample: np.ndarray, seed: int = 11) -> np.ndarray:
    """Columns that give one bit each. Every rotation starts at random and is
    turned, step by step, to bring the sample closer to the corners of the cube
    (iterative quantisation)."""
    dimensions = sample.shape[1]
    random, columns = np.random.default_rng(seed), []
    while dimensions * len(columns) < BITS:
        rotation = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0]
        for _ in range(TRAINING_TURNS if len(sample) > dimensions else 0):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
            rotation = left @ right
        columns.append(rotation)
    return np.concatenate(columns, axis=1)[:, :BITS]


def binary_codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Codes as rows of 16-bit substrings."""
    return np.packbits(vectors @ rotations > 0, axis=1).view(np.uint16)


class MultiIndex:
    """The substring indexes of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, rotations: np.ndarray):
        self.ids, self.vectors, self.longest, self.rotations = ids, vectors, longest, rotations
        # One more component makes all vectors equally long, so the largest inner
        # product is the smallest angle.
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0.0))
        self.codes = binary_codes(np.column_stack([vectors, rest]), rotations)
        #: Where a search starts: the radius that the one before it needed.
        self.radius = 2 * SUBSTRINGS - 1
        #: Per substring: the values that occur, and the bucket of each vector.
        self.buckets = [np.unique(self.codes[:, i], return_inverse=True) for i in range(SUBSTRINGS)]

    def within(self, code: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Every vector whose code differs in at most ``radius`` bits, and by how
        many it does."""
        found = np.zeros(len(self.ids), dtype=bool)
        for (values, bucket), part in zip(self.buckets, code):
            found |= (np.bitwise_count(values ^ part) <= radius // SUBSTRINGS)[bucket]
        at = np.flatnonzero(found)
        differing = np.bitwise_count(self.codes[at] ^ code).sum(axis=1)
        inside = differing <= radius
        return at[inside], differing[inside]

    def search(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest vectors but the query's
        own, nearest first, ties to the smaller id."""
        code = binary_codes(np.append(query, 0.0)[None, :], self.rotations)[0]
        length = np.sqrt(query @ query) * self.longest
        radius = self.radius
        while True:
            at, differing = self.within(code, radius)
            at, differing = at[self.ids[at] != own_id], differing[self.ids[at] != own_id]
            if radius >= BITS:
                break
            if len(at) < k:
                radius = min(BITS, 2 * radius)
                continue
            closest = at[np.argpartition(differing, k - 1)[: 4 * k]] if len(at) > 4 * k else at
            last = np.partition(self.vectors[closest] @ query, len(closest) - k)[len(closest) - k]
            share = np.arccos(np.clip(last / length, -1.0, 1.0)) / np.pi
            needed = min(BITS, int(np.ceil(BITS * share + MARGIN * np.sqrt(BITS * share * (1 - share)))))
            self.radius = needed
            if needed <= radius:
                at = at[differing <= needed] if (differing <= needed).sum() >= k else at
                break
            radius = needed
        scores = np.einsum("ij,j->i", self.vectors[at], query)
        order = np.lexsort((self.ids[at], -scores))[:k]
        return self.ids[at][order], scores[order]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    flat = table["embedding"].combine_chunks()
    flat = flat.flatten() if isinstance(flat, pa.Array) else pa.concat_arrays([c.flatten() for c in flat.chunks])
    return ids, flat.to_numpy().astype(np.float64).reshape(len(ids), -1)


def _search_blocks(rotations: np.ndarray, longest: float, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(vectors):
            index = MultiIndex(*_matrix(vectors), longest, rotations)
            for own_id, query in zip(*_matrix(queries)):
                ids, scores = index.search(query, own_id, k)
                found.append((np.full(len(ids), own_id), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def nearest_neighbours(vectors: DataFrame, is_query, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors of largest inner
    product for every row of ``vectors (vec_id, embedding)`` that ``is_query``
    holds for.

    Null, zero and incomplete vectors, those with components that are no finite
    numbers, and those of another length than most take no part. Of rows that
    repeat an id one takes part. With fewer than ``k`` others, all are returned.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "neighbours")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    rows = saved(
        vectors.where(F.col("vec_id").isNotNull() & usable)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumns({"length": length, "size": F.size("embedding")}),
        folder,
        "vectors",
    )
    usual = rows.groupBy("size").agg(F.count("*").alias("n"), F.max("length").alias("longest")).orderBy(F.desc("n"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, longest = rows.where(F.col("size") == usual["size"]), usual["longest"]
    share = min(1.0, MAX_TRAINING_VECTORS / usual["n"])
    chosen = F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = _matrix(rows.where(chosen).select("vec_id", "embedding").orderBy("vec_id").toArrow())[1]
    rest = np.sqrt(np.maximum(longest**2 - (sample**2).sum(axis=1), 0.0))
    rotations = learn_rotations(np.column_stack([sample, rest]))

    queries = rows.where(is_query)
    vector_blocks = -(-usual["n"] // VECTOR_BLOCK)
    query_blocks = -(-max(1, queries.count()) // QUERY_BLOCK)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("vec_id", "embedding", block(query_blocks).alias("q"), every(vector_blocks).alias("v"))
    held = rows.select("vec_id", "embedding", every(query_blocks).alias("q"), block(vector_blocks).alias("v"))
    found = (
        asked.groupBy("q", "v")
        .cogroup(held.groupBy("q", "v"))
        .applyInArrow(_search_blocks(rotations, longest, k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all rows of ``embeddings`` for each row whose id is
    divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)

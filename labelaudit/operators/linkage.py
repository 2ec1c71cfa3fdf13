"""Exact average-linkage clustering of sparse vectors, in blocks.

Similar vectors are many in a large vocabulary, so no list of pairs is kept. Clusters lie
in blocks of limited size, and every round has two steps:

* Pairs of blocks are multiplied with NumPy, by the features both have. Each cluster
  learns only how near the nearest cluster of the other blocks is.
* Each block merges its mutual nearest neighbours until the next one would have to wait
  for a cluster of another block.

Average linkage is reducible: a merged cluster is never nearer to a third one than the
nearer of its parts. Mutual nearest neighbours may thus merge in any order, and the mean of
what the members knew of other blocks stays a bound for their cluster. The result is that
of merging one closest pair at a time, up to exact ties.

Clusters without a neighbour under the threshold are finished and leave. The others are
put next to their nearest neighbour for the following round. Once they fit into one block,
it makes all merges that are left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit.session import ensure_checkpoint_dir

# Clusters a block: the products of two blocks take 128 MB.
BLOCK_SIZE = 4096
# Features multiplied at once.
FEATURE_STEP = 4096
# Similarities this close are ties.
TIE = 1e-12

CLUSTER = "cluster string, n long, features array<string>, weights array<double>"
BLOCK = (
    "block int, clusters array<string>, n array<long>, features array<string>, "
    "row array<int>, feature array<int>, weight array<double>"
)
NEAREST = "block int, similarity array<double>, near array<string>"
MERGED = f"{CLUSTER}, similarity double, near string, open boolean, absorbed array<string>"


def _dense(rows: int, row: np.ndarray, column: np.ndarray, weight: np.ndarray, start: int, end: int) -> np.ndarray:
    out = np.zeros((rows, end - start))
    kept = (column >= start) & (column < end)
    out[row[kept], column[kept] - start] = weight[kept]
    return out


def _products(x: tuple, y: tuple, columns: int) -> np.ndarray:
    """Inner products of all rows of two sparse matrices (rows, row, column, weight)."""
    out = np.zeros((x[0], y[0]))
    for start in range(0, columns, FEATURE_STEP):
        end = min(columns, start + FEATURE_STEP)
        a = _dense(*x, start, end)
        out += a @ (a if y is x else _dense(*y, start, end)).T
    return out


def _as_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row with all clusters of the partition, in the order of their names. ``row``,
    ``feature`` and ``weight`` are the entries of their mean vectors."""
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    c = pd.concat(parts).sort_values("cluster")
    feature, names = pd.factorize(np.concatenate(c["features"].to_list()))
    lengths = c["features"].map(len).to_numpy()
    n = c["n"].to_numpy()
    yield pd.DataFrame(
        {
            "block": [TaskContext.get().partitionId()],
            "clusters": [c["cluster"].to_numpy()],
            "n": [n],
            "features": [names],
            "row": [np.repeat(np.arange(len(c), dtype=np.int32), lengths)],
            "feature": [feature.astype(np.int32)],
            "weight": [np.concatenate(c["weights"].to_list()) / np.repeat(n, lengths)],
        }
    )


def _common_part(block, columns: np.ndarray, shared: int) -> tuple[tuple, np.ndarray]:
    """The block's entries in the shared columns, and the length of each row there."""
    column = columns[block.feature]
    kept = column >= 0
    row, weight = block.row[kept], block.weight[kept]
    return (len(block.clusters), row, column[kept], weight), np.sqrt(np.bincount(row, weight**2, len(block.clusters)))


def _rows_only(part: tuple, rows: np.ndarray) -> tuple:
    place = np.full(part[0], -1)
    place[rows] = np.arange(len(rows))
    kept = place[part[1]] >= 0
    return len(rows), place[part[1][kept]], part[2][kept], part[3][kept]


def _nearest_outside(limit: float):
    """For the clusters of each block, the nearest one of the task's other blocks, if it
    is more similar than ``limit``."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = [b for batch in batches for b in batch.itertuples(index=False)]
        best = {b.block: (np.full(len(b.clusters), limit), np.full(len(b.clusters), None, dtype=object)) for b in blocks}
        for i, x in enumerate(blocks):
            for y in blocks[i + 1 :]:
                if (x.side == y.side) != (x.low == x.high):
                    continue
                _, in_x, in_y = np.intersect1d(x.features, y.features, assume_unique=True, return_indices=True)
                parts = []
                for block, found in ((x, in_x), (y, in_y)):
                    columns = np.full(len(block.features), -1)
                    columns[found] = np.arange(len(found))
                    parts.append(_common_part(block, columns, len(found)))
                (px, length_x), (py, length_y) = parts
                # No product is larger than that of the lengths.
                rows_x = np.flatnonzero(length_x * length_y.max() > limit - TIE)
                rows_y = np.flatnonzero(length_y * length_x.max() > limit - TIE)
                if not len(rows_x) or not len(rows_y):
                    continue
                products = _products(_rows_only(px, rows_x), _rows_only(py, rows_y), len(found))
                for block, rows, other, others, axis in ((x, rows_x, y, rows_y, 1), (y, rows_y, x, rows_x, 0)):
                    similarity, near = best[block.block]
                    top = products.max(axis)
                    nearer = top > similarity[rows]
                    similarity[rows[nearer]] = top[nearer]
                    near[rows[nearer]] = other.clusters[others[products.argmax(axis)[nearer]]]
        for block, (similarity, near) in best.items():
            yield pd.DataFrame({"block": [block], "similarity": [similarity], "near": [near]})

    return compute


def merge_mutual_neighbours(similar: np.ndarray, n: np.ndarray, outside: np.ndarray, limit: float) -> np.ndarray:
    """Merge clusters that are each other's nearest neighbour, and more similar than
    ``limit``, until none are left; returns the row that each row ended in.

    ``similar`` has the mean similarities of all pairs, ``n`` the sizes and ``outside`` the
    greatest similarity to any cluster that is not here. All three are brought up to date.
    A cluster whose nearest neighbour is not here waits, and so does one nearest to it.
    """
    np.fill_diagonal(similar, -np.inf)
    into = np.arange(len(n))
    ready = np.ones(len(n), dtype=bool)
    while ready.any():
        # Each cluster of the chain is followed by its nearest neighbour.
        chain = [int(ready.argmax())]
        while chain:
            a = chain[-1]
            b = int(similar[a].argmax())
            if len(chain) > 1 and similar[a, chain[-2]] >= similar[a, b] - TIE:
                b = chain[-2]
            if similar[a, b] <= limit or similar[a, b] < outside[a] - TIE or not ready[b]:
                # Then nobody else in the chain can merge either.
                ready[chain] = False
                break
            if len(chain) > 1 and b == chain[-2]:
                del chain[-2:]
                a, b = min(a, b), max(a, b)
                both = n[a] + n[b]
                similar[a] = (n[a] * similar[a] + n[b] * similar[b]) / both
                similar[a, a] = -np.inf
                similar[:, a] = similar[a]
                similar[b] = similar[:, b] = -np.inf
                outside[a] = (n[a] * outside[a] + n[b] * outside[b]) / both
                n[a] = both
                into[b] = a
                ready[b] = False
            else:
                chain.append(b)
    # Rows only ever end in earlier ones.
    for row in range(len(into)):
        into[row] = into[into[row]]
    return into


def _merge_block(limit: float):
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                yield _merged_rows(b, limit)

    return compute


def _merged_rows(b, limit: float) -> pd.DataFrame:
    """The clusters that the block's merges leave, with the names of those they absorbed."""
    rows = len(b.clusters)
    outside, near = np.full(rows, limit), np.full(rows, None, dtype=object)
    for found, names in zip(b.similarity, b.near):
        nearer = found > outside
        outside[nearer], near[nearer] = found[nearer], names[nearer]
    matrix = (rows, b.row, b.feature, b.weight)
    similar, n = _products(matrix, matrix, len(b.features)), b.n.copy()
    into = merge_mutual_neighbours(similar, n, outside, limit)
    left = np.flatnonzero(into == np.arange(rows))
    inside = similar[left].max(1)
    nearest = np.where(inside >= outside[left], b.clusters[similar[left].argmax(1)], near[left])
    similarity = np.maximum(inside, outside[left])
    # Sums of the members' vectors: entries of the same cluster and feature are added.
    entry, place = np.unique(into[b.row].astype(np.int64) * len(b.features) + b.feature, return_inverse=True)
    sums = np.bincount(place, b.weight * b.n[b.row])
    cuts = np.searchsorted(entry // len(b.features), left[1:])
    absorbed = pd.Series(b.clusters).groupby(into).agg(lambda names: names.to_numpy()[1:])
    out = pd.DataFrame(
        {
            "cluster": b.clusters[left],
            "n": n[left],
            "features": np.split(b.features[entry % len(b.features)], cuts),
            "weights": np.split(sums, cuts),
            "similarity": similarity,
            "near": nearest,
            "open": similarity > limit,
            "absorbed": absorbed.to_list(),
        }
    )
    return out[out["open"] | (out["absorbed"].map(len) > 0)]


def _merge_round(clusters: DataFrame, blocks: int, limit: float) -> DataFrame:
    """Lay ``clusters`` out in ``blocks`` blocks and merge in each what can be merged."""
    # Neighbours that are each other's nearest stand side by side.
    order = [F.least("cluster", "near"), F.desc("similarity"), F.col("cluster")]
    laid = clusters.repartition(1) if blocks == 1 else clusters.repartitionByRange(blocks, *order)
    packed = laid.select("cluster", "n", "features", "weights").mapInPandas(_as_block, BLOCK).checkpoint()
    # Every two sides meet in one task, which compares their blocks.
    sides = min(blocks, max(8, math.ceil(blocks / 8)))
    side = F.pmod("block", F.lit(sides)).cast("int")
    met = packed.select("*", side.alias("side"), F.explode(F.sequence(F.lit(0), F.lit(sides - 1))).alias("_other"))
    met = met.withColumns({"low": F.least("side", "_other"), "high": F.greatest("side", "_other")}).drop("_other")
    task = (F.col("high") * (F.col("high") + 1) / 2 + F.col("low")).cast("int")
    nearest = met.repartitionById(sides * (sides + 1) // 2, task).mapInPandas(_nearest_outside(limit), NEAREST)
    outside = nearest.groupBy("block").agg(F.collect_list("similarity").alias("similarity"), F.collect_list("near").alias("near"))
    known = packed.join(outside, "block").repartitionById(blocks, F.col("block"))
    return known.mapInPandas(_merge_block(limit), MERGED).checkpoint()


def average_linkage(unit: DataFrame, threshold: float, block_size: int = BLOCK_SIZE) -> DataFrame:
    """(token, cluster) by average-linkage merging below the cosine distance ``threshold``
    (under 1), for unit vectors ``v`` that map features to weights.

    Clusters are named by their smallest member token.
    """
    ensure_checkpoint_dir(unit.sparkSession)
    members = unit.select("token", F.col("token").alias("cluster"))
    clusters = unit.select(
        F.col("token").alias("cluster"),
        F.lit(1).cast("long").alias("n"),
        F.map_keys("v").alias("features"),
        F.map_values("v").alias("weights"),
        F.lit(0.0).alias("similarity"),
        F.col("token").alias("near"),
    )
    left, idle = clusters.count(), 0
    while left:
        # Two numbers of blocks in a row have no bound in common, so the closest pair of
        # all is together in one of two rounds: this ends.
        merged = _merge_round(clusters, math.ceil(left / block_size) + idle, 1.0 - threshold)
        mapping = merged.select(F.explode("absorbed").alias("old"), F.col("cluster").alias("new"))
        renamed = members.join(mapping.withColumnRenamed("old", "cluster"), "cluster", "left")
        members = renamed.select("token", F.coalesce("new", "cluster").alias("cluster")).checkpoint()
        moved = merged.filter("open").join(mapping.select(F.col("old").alias("near"), F.col("new").alias("_near")), "near", "left")
        clusters = moved.withColumn("near", F.coalesce("_near", "near")).drop("_near", "open", "absorbed")
        state = merged.agg(F.count_if("open").alias("open"), F.sum(F.size("absorbed")).alias("absorbed")).first()
        left, idle = state["open"], 0 if state["absorbed"] else idle + 1
    return members

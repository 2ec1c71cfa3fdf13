"""Cosine similarity joins and average-linkage clustering of token vectors.

Exact average linkage (textbook agglomerative clustering, merging while the
smallest cluster distance is below a threshold) runs as rounds of
DataFrame operations:

* A cluster is one row ``(cluster, n, s)``: its smallest member token, its
  size and the sum of its unit vectors. The average cosine distance of two
  clusters is ``1 - dot(sA, sB) / (nA * nB)``.
* Candidate edges are the token pairs under the threshold, found by a blocked
  similarity join: tokens are hashed into blocks, block pairs meet through an
  equi-join on (block, block), and each task multiplies its two blocks with
  NumPy, returning only the pairs under the threshold.
* Each round computes every edge's distance from the cluster sums, keeps the
  edges below the threshold, finds each cluster's nearest neighbour and
  merges all mutual nearest pairs at once. Average linkage is reducible, so
  this gives the same clusters as merging one pair at a time (up to exact
  ties). A merged pair's distance to a third cluster is an average of the
  old distances, so no edge outside the candidate set can fall below the
  threshold later.
* Clusters, edges and memberships are checkpointed every round.
* Late rounds merge only a few pairs each. Once at most ``LAST_EDGES`` edges are
  left below the threshold, one task makes the remaining merges, closest first.

The approximate variant takes candidate edges from random-hyperplane LSH
bands instead of the blocked join, comparing only tokens that share a band.

Vectors may also be sparse maps of named features, which ``operators.linkage`` clusters
without a list of edges.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from labelaudit.operators import linkage, sparse
from labelaudit.session import ensure_checkpoint_dir

PAIR_SCHEMA = "token_a string, token_b string, similarity double"

BLOCK_SIZE = 2048

# Edges, with the vector sums of their clusters, that one task surely holds.
LAST_EDGES = 10_000


def unit_vectors(vectors: DataFrame, token_col: str = "token", vector_col: str = "vector") -> DataFrame:
    """(token, v) with v the vector scaled to unit length in double; zero or
    null vectors are dropped from the similarity search."""
    v = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))
    out = vectors.select(F.col(token_col).alias("token"), v.alias("_v"), norm.alias("_n"))
    out = out.filter(F.col("_n") > 0)
    return out.select("token", F.transform("_v", lambda x: x / F.col("_n")).alias("v"))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def vector_sum(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _block_pairs(min_sim: float, strict: bool):
    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        bi = int(pdf["_bi"].iloc[0])
        bj = int(pdf["_bj"].iloc[0])
        left = pdf[pdf["_b"] == bi]
        right = pdf[pdf["_b"] == bj]
        if left.empty or right.empty:
            return pd.DataFrame({"token_a": [], "token_b": [], "similarity": []})
        lm = np.stack(left["v"].to_numpy())
        rm = np.stack(right["v"].to_numpy())
        sims = lm @ rm.T
        hit = sims > min_sim if strict else sims >= min_sim
        ii, jj = np.nonzero(hit)
        lt = left["token"].to_numpy()[ii]
        rt = right["token"].to_numpy()[jj]
        s = sims[ii, jj]
        if bi == bj:
            keep = lt < rt
        else:
            keep = lt != rt
        lt, rt, s = lt[keep], rt[keep], s[keep]
        a = np.where(lt < rt, lt, rt)
        b = np.where(lt < rt, rt, lt)
        return pd.DataFrame({"token_a": a, "token_b": b, "similarity": s.astype("float64")})

    return compute


def exact_similar_pairs(unit: DataFrame, min_sim: float, strict: bool = False, block_size: int = BLOCK_SIZE) -> DataFrame:
    """All token pairs (a < b) with cosine similarity >= ``min_sim`` (or >
    when ``strict``), with that similarity.

    Tokens are hashed into ``B = ceil(V / block_size)`` blocks; each token is
    sent to the B block pairs it belongs to, so a task sees at most two
    blocks and returns only qualifying pairs.
    """
    count = unit.count()
    blocks = max(1, math.ceil(count / block_size))
    b = unit.withColumn("_b", F.pmod(F.xxhash64("token"), F.lit(blocks)).cast("int"))
    rep = b.select("token", "v", "_b", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_o"))
    rep = rep.select(
        "token", "v", "_b", F.least("_b", "_o").alias("_bi"), F.greatest("_b", "_o").alias("_bj")
    )
    return rep.groupBy("_bi", "_bj").applyInPandas(_block_pairs(min_sim, strict), PAIR_SCHEMA)


def _simhash_bands(planes: np.ndarray, bands: int, bits: int):
    weights = (1 << np.arange(bits, dtype=np.int64)).astype(np.int64)

    def compute(batches):
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({"token": [], "band": [], "key": []})
                continue
            m = np.stack(pdf["v"].to_numpy())
            signs = (m @ planes.T) >= 0
            signs = signs.reshape(len(pdf), bands, bits)
            keys = (signs.astype(np.int64) * weights).sum(axis=2)
            yield pd.DataFrame(
                {
                    "token": np.repeat(pdf["token"].to_numpy(), bands),
                    "band": np.tile(np.arange(bands, dtype=np.int32), len(pdf)),
                    "key": keys.reshape(-1),
                }
            )

    return compute


def band_shape(tokens: int, similarity: float) -> tuple[int, int]:
    """(bands, bits a band) for a vocabulary of ``tokens``.

    Up to 65,536 tokens these are 32 bands of 12 bits. Each doubling adds a bit, so
    that about as many tokens share a band's value as before, and as many bands as keep
    the chance that two vectors of this ``similarity`` meet.
    """
    bits = 12 + max(0, math.ceil(math.log2(max(tokens, 1) / 65_536)))
    agree = 1.0 - math.acos(similarity) / math.pi
    return math.ceil(32 * math.log1p(-(agree**12)) / math.log1p(-(agree**bits))), bits


def lsh_candidate_pairs(unit: DataFrame, similarity: float, seed: int = 17) -> DataFrame:
    """Token pairs (a < b) sharing at least one random-hyperplane band, among them
    most pairs of at least this ``similarity``.

    Two vectors at angle θ agree on one hyperplane with probability
    1 - θ/π; a band of hyperplanes must agree completely and any band suffices.
    """
    sizes = unit.agg(F.count(F.lit(1)).alias("tokens"), F.max(F.size("v")).alias("dim")).first()
    if not sizes["tokens"]:
        return unit.sparkSession.createDataFrame([], "token_a string, token_b string")
    bands, bits = band_shape(sizes["tokens"], similarity)
    planes = np.random.default_rng(seed).standard_normal((bands * bits, sizes["dim"]))
    keyed = unit.mapInPandas(_simhash_bands(planes, bands, bits), "token string, band int, key long")
    a = keyed.select(F.col("token").alias("token_a"), "band", "key")
    b = keyed.select(F.col("token").alias("token_b"), "band", "key")
    pairs = a.join(b, ["band", "key"]).filter(F.col("token_a") < F.col("token_b"))
    return pairs.select("token_a", "token_b").distinct()


def verified_pairs(unit: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates with their exact cosine similarity."""
    va = unit.select(F.col("token").alias("token_a"), F.col("v").alias("va"))
    vb = unit.select(F.col("token").alias("token_b"), F.col("v").alias("vb"))
    j = candidates.join(va, "token_a").join(vb, "token_b")
    return j.select("token_a", "token_b", dot(F.col("va"), F.col("vb")).alias("similarity"))


def _closest_first(threshold: float):
    """Merge the closest two clusters until none are closer than ``threshold``."""

    def merge(edges: pd.DataFrame, clusters: pd.DataFrame) -> pd.DataFrame:
        size = dict(zip(clusters["cluster"], clusters["n"]))
        total = dict(zip(clusters["cluster"], clusters["s"]))
        near = defaultdict(set)
        for a, b in zip(edges["a"], edges["b"]):
            near[a].add(b)
            near[b].add(a)
        heap = list(zip(edges["d"], edges["a"], edges["b"]))
        heapq.heapify(heap)
        current = {(a, b): d for d, a, b in heap}
        into = {}
        while heap:
            d, a, b = heapq.heappop(heap)
            # Distances from before a merge of either cluster no longer count.
            if current.get((a, b)) != d:
                continue
            into[b] = a
            size[a] += size.pop(b)
            total[a] = total[a] + total.pop(b)
            around = (near[a] | near.pop(b)) - {a, b}
            near[a] = around
            del current[a, b]
            for c in around:
                current.pop((min(b, c), max(b, c)), None)
                near[c].discard(b)
                near[c].add(a)
                pair = (min(a, c), max(a, c))
                current[pair] = 1.0 - float(total[a] @ total[c]) / (size[a] * size[c])
                if current[pair] < threshold:
                    heapq.heappush(heap, (current[pair], *pair))
        # Names only ever become smaller, so each is looked up after the one it leads to.
        for old in sorted(into):
            into[old] = into.get(into[old], into[old])
        return pd.DataFrame({"old": list(into), "new": list(into.values())}, dtype=object)

    return merge


def average_linkage(unit: DataFrame, edges: DataFrame, threshold: float, last_edges: int = LAST_EDGES) -> DataFrame:
    """(token, cluster) by average-linkage merging below ``threshold``. From
    ``last_edges`` edges on, one task makes the rest of the merges.

    ``edges`` are candidate token pairs (token_a < token_b) that contain
    every pair closer than the threshold. Clusters are named by their
    smallest member token.
    """
    spark = unit.sparkSession
    ensure_checkpoint_dir(spark)
    members = unit.select("token", F.col("token").alias("cluster")).checkpoint()
    clusters = unit.select(F.col("token").alias("cluster"), F.lit(1).cast("long").alias("n"), F.col("v").alias("s")).checkpoint()
    e = edges.select(F.col("token_a").alias("a"), F.col("token_b").alias("b")).distinct().checkpoint()
    # Every turn merges at least the closest pair, so this ends.
    while True:
        ca = clusters.select(F.col("cluster").alias("a"), F.col("n").alias("na"), F.col("s").alias("sa"))
        cb = clusters.select(F.col("cluster").alias("b"), F.col("n").alias("nb"), F.col("s").alias("sb"))
        d = 1.0 - dot(F.col("sa"), F.col("sb")) / (F.col("na") * F.col("nb"))
        live = e.join(ca, "a").join(cb, "b").select("a", "b", d.alias("d")).filter(F.col("d") < threshold)
        live = live.checkpoint()
        left = live.count()
        if left == 0:
            break
        if left <= last_edges:
            ends = live.select(F.explode(F.array("a", "b")).alias("cluster")).distinct()
            together = F.lit(0).alias("_task")
            open_clusters = clusters.join(ends, "cluster", "left_semi").select("*", together)
            rest = live.select("*", together).groupBy("_task").cogroup(open_clusters.groupBy("_task"))
            mapping = rest.applyInPandas(_closest_first(threshold), "old string, new string")
            members = members.join(mapping.withColumnRenamed("old", "cluster"), "cluster", "left")
            return members.select("token", F.coalesce("new", "cluster").alias("cluster")).checkpoint()
        both = live.select(F.col("a").alias("x"), F.col("b").alias("y"), "d").unionByName(
            live.select(F.col("b").alias("x"), F.col("a").alias("y"), "d")
        )
        near = both.groupBy("x").agg(
            F.min(F.struct("d", F.least("x", "y").alias("lo"), F.greatest("x", "y").alias("hi"), "y"))["y"].alias("nn")
        )
        na = near.select(F.col("x").alias("a"), F.col("nn").alias("nn_a"))
        nb = near.select(F.col("x").alias("b"), F.col("nn").alias("nn_b"))
        mutual = live.join(na, "a").join(nb, "b").filter((F.col("nn_a") == F.col("b")) & (F.col("nn_b") == F.col("a")))
        mapping = mutual.select(F.col("b").alias("old"), F.col("a").alias("new")).checkpoint()
        merged = (
            mapping.join(clusters.select(F.col("cluster").alias("new"), F.col("n").alias("n1"), F.col("s").alias("s1")), "new")
            .join(clusters.select(F.col("cluster").alias("old"), F.col("n").alias("n2"), F.col("s").alias("s2")), "old")
            .select(
                F.col("new").alias("cluster"),
                (F.col("n1") + F.col("n2")).alias("n"),
                vector_sum(F.col("s1"), F.col("s2")).alias("s"),
            )
        )
        touched = mapping.select(F.col("old").alias("cluster")).unionByName(mapping.select(F.col("new").alias("cluster")))
        clusters = clusters.join(touched, "cluster", "left_anti").unionByName(merged).checkpoint()
        relabel = F.coalesce(F.col("new"), F.col("cluster"))
        members = (
            members.join(mapping.select(F.col("old").alias("cluster"), "new"), "cluster", "left")
            .select("token", relabel.alias("cluster"))
            .checkpoint()
        )
        ma = mapping.select(F.col("old").alias("a"), F.col("new").alias("na2"))
        mb = mapping.select(F.col("old").alias("b"), F.col("new").alias("nb2"))
        moved = live.join(ma, "a", "left").join(mb, "b", "left").select(
            F.coalesce("na2", "a").alias("x"), F.coalesce("nb2", "b").alias("y")
        )
        e = (
            moved.filter(F.col("x") != F.col("y"))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
            .checkpoint()
        )
    return members


def cluster_tokens(vectors: DataFrame, threshold: float, approximate: bool = False) -> DataFrame:
    """(token, cluster) for every token of ``vectors``; tokens without a
    usable vector stay alone."""
    ensure_checkpoint_dir(vectors.sparkSession)
    if isinstance(vectors.schema["vector"].dataType, MapType):
        if approximate:
            raise ValueError("sparse vectors are compared exactly")
        members = linkage.average_linkage(sparse.unit_vectors(vectors).checkpoint(), threshold)
    else:
        unit = unit_vectors(vectors).checkpoint()
        # A hair below the limit, so rounding cannot lose a boundary pair; the merge
        # rounds apply the strict threshold to exact cluster distances.
        least = 1.0 - threshold - 1e-9
        edges = lsh_candidate_pairs(unit, 1.0 - threshold) if approximate else exact_similar_pairs(unit, least)
        members = average_linkage(unit, edges.select("token_a", "token_b"), threshold)
    every = vectors.select("token").distinct()
    return every.join(members, "token", "left").select("token", F.coalesce("cluster", "token").alias("cluster"))


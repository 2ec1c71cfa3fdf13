"""The sparse similarity join against all pairs, and the laws of rebuilt clusters."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from labelaudit.operators import embedding, linkage, sparse
from labelaudit.operators.clustering import cluster_tokens
from labelaudit.plans import vocabulary

from table_checks import data_root
from test_clustering import brute_force_average_linkage


def _vector(token):
    marked = "^" + "".join(token.split()) + "$"
    counts = Counter(marked[i : i + 2] for i in range(len(marked) - 1))
    length = sum(n * n for n in counts.values()) ** 0.5
    return {pair: n / length for pair, n in counts.items()}


def _dot(a, b):
    return sum(x * b.get(k, 0.0) for k, x in a.items())


@pytest.mark.parametrize("least", [0.3, 0.75, 0.95])
def test_the_index_finds_every_similar_pair(spark, least):
    rng = random.Random(4)
    tokens = {"".join(rng.choices("abc 설탕", k=rng.randrange(1, 9))).strip() for _ in range(150)} - {""} | {"a", "aaaaaaaa", "b b"}
    frame = spark.createDataFrame([(t,) for t in tokens for _ in range(2)] + [(None,)], "token string")
    unit = embedding.character_pairs(frame).withColumnRenamed("vector", "v")
    vectors = {r["token"]: r["v"] for r in unit.collect()}
    assert vectors.keys() == tokens
    for token, vector in vectors.items():
        assert vector == pytest.approx(_vector(token))
    expected = {(a, b) for a, b in combinations(sorted(tokens), 2) if _dot(_vector(a), _vector(b)) >= least}
    assert {tuple(r) for r in sparse.similar_pairs(unit, least).collect()} == expected


def test_sparse_and_dense_vectors_give_the_same_clusters(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(2, 5))
    rows = [(f"t{i}", (centres[i % 2] + 0.3 * rng.normal(size=5)).tolist()) for i in range(10)]
    dense = cluster_tokens(spark.createDataFrame(rows, "token string, vector array<double>"), 0.25)
    maps = [(t, {f"f{i}": x for i, x in enumerate(v)}) for t, v in rows]
    mapped = cluster_tokens(spark.createDataFrame(maps, "token string, vector map<string,double>"), 0.25)
    assert sorted(map(tuple, dense.collect())) == sorted(map(tuple, mapped.collect()))


@pytest.mark.parametrize("block_size", [7, 25, 1000])
def test_blocks_give_the_clusters_of_merging_the_closest_pair(spark, block_size):
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(6, 9))
    tokens = [f"t{i:02d}" for i in range(60)]
    vectors = np.array([centres[i % 6] + 0.45 * rng.normal(size=9) for i in range(60)])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    maps = [(t, {f"f{i}": float(x) for i, x in enumerate(v)}) for t, v in zip(tokens, vectors)]
    unit = spark.createDataFrame(maps, "token string, v map<string,double>")
    got = {r["token"]: r["cluster"] for r in linkage.average_linkage(unit, 0.25, block_size).collect()}
    expected = brute_force_average_linkage(tokens, vectors, 0.25)
    assert 6 <= len(set(expected.values())) < 50
    assert got == expected


def test_many_similar_tokens_are_not_paired(spark):
    """All 4,000 vectors are similar to each other; a list would have 8 million pairs."""
    names = spark.range(4000).selectExpr("concat('t', id) token", "map('common', 1D, concat('own', id), 0.1D) vector")
    clusters = cluster_tokens(names, 0.25)
    assert clusters.count() == 4000
    assert [r["cluster"] for r in clusters.select("cluster").distinct().collect()] == ["t0"]


def test_rebuilt_clusters_keep_their_distances(spark):
    rows = vocabulary.rebuild_token_clusters(spark, f"{data_root()}/sf0.001").collect()
    clusters, counts = defaultdict(list), {r["token"]: r["n"] for r in rows}
    for r in rows:
        clusters[r["cluster"]].append(r["token"])
    assert len(counts) == len(rows) > len(clusters) > 1
    sums = {}
    for name, members in clusters.items():
        assert name == min(members)
        sums[name] = Counter()
        for token in members:
            sums[name].update(_vector(token))
        if len(members) > 1:
            n = len(members)
            assert 1 - (_dot(sums[name], sums[name]) - n) / (n * (n - 1)) < 0.25 + 1e-6
    for a, b in combinations(clusters, 2):
        assert 1 - _dot(sums[a], sums[b]) / (len(clusters[a]) * len(clusters[b])) >= 0.25 - 1e-6
    for r in rows:
        assert r["canonical"] == min(clusters[r["cluster"]], key=lambda t: (-counts[t], len(t), t))

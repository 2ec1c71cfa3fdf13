"""Average-linkage clustering of token vectors against a one-merge-at-a-time
brute force over all pairs, on small vectors built here."""

from __future__ import annotations

import numpy as np
import pytest

from labelaudit.operators.clustering import (
    average_linkage,
    band_shape,
    cluster_tokens,
    exact_similar_pairs,
    lsh_candidate_pairs,
    unit_vectors,
    verified_pairs,
)


def brute_force_average_linkage(tokens, vectors, threshold):
    v = np.asarray(vectors, dtype=float)
    v = v / np.linalg.norm(v, axis=1, keepdims=True)
    clusters = {t: [i] for i, t in enumerate(tokens)}
    while True:
        best = None
        names = sorted(clusters)
        for x in range(len(names)):
            for y in range(x + 1, len(names)):
                a, b = clusters[names[x]], clusters[names[y]]
                d = float(np.mean(1.0 - v[a] @ v[b].T))
                if d < threshold and (best is None or d < best[0]):
                    best = (d, names[x], names[y])
        if best is None:
            break
        _d, a, b = best
        clusters[min(a, b)] = clusters.pop(a) + clusters.pop(b)
    return {tokens[i]: name for name, members in clusters.items() for i in members}


def test_exact_clusters_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 8))
    tokens, vectors = [], []
    for c in range(5):
        for k in range(6):
            tokens.append(f"t{c}{k}")
            vectors.append((centres[c] + rng.normal(scale=0.35, size=8)).tolist())
    rows = list(zip(tokens, vectors))
    rows.append(("zero", [0.0] * 8))  # zero vector: stays alone
    df = spark.createDataFrame(rows, "token string, vector array<double>")
    threshold = 0.25
    got = {r["token"]: r["cluster"] for r in cluster_tokens(df, threshold).collect()}
    want = brute_force_average_linkage(tokens, vectors, threshold)
    want["zero"] = "zero"
    assert got == want


@pytest.mark.parametrize("last_edges", [0, 12])
def test_rounds_and_the_last_task_agree(spark, last_edges):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(4, 6))
    tokens = [f"k{i:02d}" for i in range(20)]
    vectors = [(centres[i % 4] + rng.normal(scale=0.4, size=6)).tolist() for i in range(20)]
    unit = unit_vectors(spark.createDataFrame(list(zip(tokens, vectors)), "token string, vector array<double>"))
    edges = exact_similar_pairs(unit, 0.75 - 1e-9).select("token_a", "token_b").checkpoint()
    assert edges.count() > 12
    got = {r["token"]: r["cluster"] for r in average_linkage(unit, edges, 0.25, last_edges=last_edges).collect()}
    assert got == brute_force_average_linkage(tokens, vectors, 0.25)


def test_similar_pairs_are_all_pairs_above_limit(spark):
    rng = np.random.default_rng(5)
    vecs = rng.normal(size=(40, 4))
    tokens = [f"w{i:02d}" for i in range(40)]
    df = spark.createDataFrame(list(zip(tokens, vecs.tolist())), "token string, vector array<double>")
    unit = unit_vectors(df)
    got = {(r["token_a"], r["token_b"]) for r in exact_similar_pairs(unit, 0.8, block_size=7).collect()}
    u = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    sims = u @ u.T
    want = {(tokens[i], tokens[j]) for i in range(40) for j in range(i + 1, 40) if sims[i, j] >= 0.8}
    assert got == want


@pytest.mark.parametrize("similarity", [0.75, 0.9])
def test_bands_keep_their_recall_as_the_vocabulary_grows(similarity):
    assert band_shape(0, similarity) == band_shape(65_536, similarity) == (32, 12)
    agree = 1 - np.arccos(similarity) / np.pi
    missed = (1 - agree**12) ** 32
    for tokens in (65_537, 1_000_000, 50_000_000):
        bands, bits = band_shape(tokens, similarity)
        assert tokens / 2**bits <= 16
        assert missed * 0.9 < (1 - agree**bits) ** bands <= missed * 1.0001


def test_bands_find_near_duplicates(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(40, 16))
    rows = [(f"a{i:02d}", v.tolist()) for i, v in enumerate(base)]
    rows += [(f"b{i:02d}", (v + rng.normal(scale=0.15, size=16)).tolist()) for i, v in enumerate(base)]
    unit = unit_vectors(spark.createDataFrame(rows, "token string, vector array<double>"))
    exact = {tuple(r) for r in exact_similar_pairs(unit, 0.9).select("token_a", "token_b").collect()}
    near = verified_pairs(unit, lsh_candidate_pairs(unit, 0.9)).filter("similarity >= 0.9")
    found = {(r["token_a"], r["token_b"]) for r in near.collect()}
    assert found <= exact and len(found) >= 0.95 * len(exact) > 30
    assert lsh_candidate_pairs(unit.limit(0), 0.9).isEmpty()

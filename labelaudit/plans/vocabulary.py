"""Ingredient vocabulary jobs: tokens, frequencies, embeddings, clusters,
canonical names, aliases, standardised texts, near-duplicate pairs and spellings that
the watch-list dictionary misses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.operators import claims, clustering, embedding, tokens
from labelaudit.plans.mentions import dictionary
from labelaudit.plans.registry import joined_items
from labelaudit.session import output_dir, written
from labelaudit.sources.tables import Tables

# Cosine-distance threshold below which clusters merge.
CLUSTER_THRESHOLD = 0.25
# Cosine similarity at or above which two tokens are near duplicates.
NEAR_DUPLICATE_SIMILARITY = 0.9


def tokenize_materials(spark: SparkSession, root: str) -> DataFrame:
    """Ordered tokens of each distinct ingredient text."""
    return tokens.tokenize(Tables(spark, root).raw_materials).select("raw_text", "pos", "token")


def token_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each token across all filings."""
    return tokens.token_frequencies(Tables(spark, root).raw_materials)


def embed_tokens(spark: SparkSession, root: str, make_encoder=embedding.NgramHashEncoder) -> DataFrame:
    """Unit-length embedding of every distinct token of the filings."""
    vocab = tokens.token_frequencies(Tables(spark, root).raw_materials).select("token")
    return embedding.embed_tokens(vocab, make_encoder)


def clusters_of(t: Tables, threshold: float = CLUSTER_THRESHOLD, approximate: bool = False) -> DataFrame:
    return clustering.cluster_tokens(t.token_vectors, threshold, approximate=approximate)


def cluster_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Exact average-linkage clusters of the token vectors."""
    return clusters_of(Tables(spark, root))


def approx_cluster_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Average-linkage clusters over LSH candidate pairs only."""
    return clusters_of(Tables(spark, root), approximate=True)


def canonical_of(t: Tables, clusters: DataFrame | None = None) -> DataFrame:
    c = clusters_of(t) if clusters is None else clusters
    return tokens.canonical_names(c, tokens.token_frequencies(t.raw_materials))


def canonical_names(spark: SparkSession, root: str) -> DataFrame:
    """Each token with its cluster and the cluster's representative name."""
    return canonical_of(Tables(spark, root))


def alias_table(spark: SparkSession, root: str) -> DataFrame:
    """White-space-free spelling → canonical name."""
    return tokens.alias_table(canonical_of(Tables(spark, root)))


def aliases_of(t: Tables) -> DataFrame:
    return tokens.alias_table(canonical_of(t))


def standardize_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ingredient text rewritten with canonical names."""
    t = Tables(spark, root)
    return tokens.standardize(t.raw_materials, aliases_of(t)).select("raw_text", "std_text")


def cluster_report(spark: SparkSession, root: str) -> DataFrame:
    """The cluster table ordered by cluster then token, also written in order."""
    t = Tables(spark, root)
    report = canonical_of(t).orderBy("cluster", "token")
    path = os.path.join(output_dir(spark, "cluster_report", root), "clusters")
    # A global sort writes range-ordered part files, one per partition.
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("cluster", "token")


def near_duplicate_token_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Token pairs with cosine similarity >= 0.9, found through LSH bands and
    verified exactly."""
    unit = clustering.unit_vectors(Tables(spark, root).token_vectors)
    cands = clustering.lsh_candidate_pairs(unit, NEAR_DUPLICATE_SIMILARITY)
    pairs = clustering.verified_pairs(unit, cands)
    return pairs.filter(F.col("similarity") >= NEAR_DUPLICATE_SIMILARITY)


def rebuild_token_clusters(spark: SparkSession, root: str, embed=embedding.character_pairs) -> DataFrame:
    """Vocabulary of all claim-making items, clustered from fresh embeddings: each
    token with its occurrences, its cluster and the cluster's canonical name.

    ``embed`` turns a frame of tokens into (token, vector), with arrays of numbers or
    maps from features to weights; ``embedding.embed_tokens`` takes any sentence
    encoder. The embeddings are written, and the clusters are made from what was
    written and reported in order beside them.
    """
    t = Tables(spark, root)
    folder = output_dir(spark, "rebuild_token_clusters", root)
    items = joined_items(t, claims.claim_filter(t.food_nutrition))
    counts = written(tokens.token_frequencies(items), folder, "frequencies")
    vectors = written(embed(counts.select("token")), folder, "embeddings")
    clusters = clustering.cluster_tokens(vectors, CLUSTER_THRESHOLD)
    named = tokens.canonical_names(clusters, counts).join(counts, "token")
    return written(named.select("token", "n", "cluster", "canonical").orderBy("cluster", "token"), folder, "clusters")


def synonym_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Ingredient spellings that the watch-list dictionary misses although it knows
    another spelling of their cluster: candidates for new synonyms."""
    t = Tables(spark, root)
    counted = clusters_of(t).join(tokens.token_frequencies(t.raw_materials), "token", "left")
    counted = counted.select("token", "cluster", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    coded = dictionary(t).spans(counted, "token").withColumn("codes", F.array_distinct(F.col("spans.code"))).drop("spans")
    return tokens.spelling_gaps(written(coded, output_dir(spark, "synonym_gaps", root), "tokens"))

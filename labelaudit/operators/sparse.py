"""Sparse vectors as maps from features to weights, and their exact similarity join.

The join is an inverted index with a prefix bound. A vector's features are taken from
the rarest on, and only as many are indexed as are needed to leave a rest shorter than
the wanted similarity. Two unit vectors without a common indexed feature share at most
one vector's rest, so they are less similar than wanted and never meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.map_entries(a), F.lit(0.0), lambda acc, e: acc + e["value"] * F.coalesce(F.try_element_at(b, e["key"]), F.lit(0.0))
    )


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(token, v) with v the vector scaled to unit length; null and zero vectors are
    dropped."""
    squares = F.aggregate(F.map_values("vector"), F.lit(0.0), lambda acc, x: acc + x * x)
    length = vectors.select("token", "vector", F.sqrt(squares).alias("_length")).filter(F.col("_length") > 0)
    return length.select("token", F.transform_values("vector", lambda _, x: x / F.col("_length")).alias("v"))


def similar_pairs(unit: DataFrame, least: float) -> DataFrame:
    """(token_a, token_b) with ``token_a < token_b`` for all pairs of unit vectors
    whose inner product is at least ``least`` (above 0)."""
    features = unit.select("token", F.explode("v").alias("feature", "weight"))
    common = features.groupBy("feature").agg(F.count(F.lit(1)).alias("_tokens"))
    # The length of what is left from a feature on, in the order common to all vectors.
    from_here = (
        Window.partitionBy("token").orderBy("_tokens", "feature").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    left = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(from_here))
    # A hair longer, so that rounding can't hide a pair at the limit.
    indexed = features.join(common, "feature").withColumn("_left", left).filter(F.col("_left") >= least - 1e-9)
    indexed = indexed.select("token", "feature")
    met = (
        indexed.withColumnRenamed("token", "token_a")
        .join(indexed.withColumnRenamed("token", "token_b"), "feature")
        .filter(F.col("token_a") < F.col("token_b"))
        .select("token_a", "token_b")
        .distinct()
    )
    a = unit.select(F.col("token").alias("token_a"), F.col("v").alias("_a"))
    b = unit.select(F.col("token").alias("token_b"), F.col("v").alias("_b"))
    pairs = met.join(a, "token_a").join(b, "token_b")
    return pairs.filter(dot(F.col("_a"), F.col("_b")) >= least).select("token_a", "token_b")

"""Distributed token embedding with a caller-supplied encoder.

The encoder maps a list of strings to a 2-D array, one row per string. It
is constructed once per task (models are expensive to load) and applied to
Arrow batches through an iterator pandas UDF; vectors are scaled to unit
length afterwards with Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelaudit.functions import remove_ws
from labelaudit.operators import sparse

Encoder = Callable[[list[str]], np.ndarray]


class NgramHashEncoder:
    """Deterministic character n-gram hashing encoder.

    Each white-space-free token contributes its 1- to 3-character n-grams,
    hashed into ``dim`` signed buckets; spaced and suffixed spellings of one
    ingredient therefore land close together. Stands in for a sentence
    encoder where none is installed.
    """

    def __init__(self, dim: int = 64, max_n: int = 3):
        self.dim = dim
        self.max_n = max_n

    def __call__(self, texts: list[str]) -> np.ndarray:
        import xxhash

        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for row, text in enumerate(texts):
            s = "".join((text or "").split())
            for n in range(1, self.max_n + 1):
                for i in range(len(s) - n + 1):
                    h = xxhash.xxh64_intdigest(s[i : i + n])
                    out[row, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
        return out


def embed_tokens(tokens: DataFrame, make_encoder: Callable[[], Encoder] = NgramHashEncoder, token_col: str = "token") -> DataFrame:
    """(token, vector) with a unit-length ``array<float>`` per distinct token."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = make_encoder()
        for s in batches:
            m = np.asarray(encoder(s.tolist()), dtype=np.float64)
            yield pd.Series(list(m))

    distinct = tokens.select(F.col(token_col).alias("token")).filter(F.col("token").isNotNull()).distinct()
    raw = distinct.withColumn("_raw", encode(F.col("token")))
    norm = F.sqrt(F.aggregate("_raw", F.lit(0.0), lambda acc, x: acc + x * x))
    unit = F.when(norm > 0, F.transform("_raw", lambda x: (x / norm).cast("float")))
    return raw.select("token", unit.alias("vector"))


def character_pairs(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """(token, vector) with the counts of each distinct token's neighbouring
    characters, scaled to unit length, as a map from pair to weight.

    White space does not count; ``^`` stands before the token and ``$`` behind it.
    Spellings that differ only in white space get equal vectors.
    """
    marked = F.concat(F.lit("^"), remove_ws(F.col("token")), F.lit("$"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(marked) - 1), lambda i: F.substring(marked, i, 2))
    distinct = tokens.select(F.col(token_col).alias("token")).filter(F.col("token").isNotNull()).distinct()
    counted = (
        distinct.select("token", F.explode(pairs).alias("pair"))
        .groupBy("token", "pair")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .groupBy("token")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("pair", "weight")))).alias("vector"))
    )
    return sparse.unit_vectors(counted).withColumnRenamed("v", "vector")

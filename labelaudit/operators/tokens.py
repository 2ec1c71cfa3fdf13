"""Ingredient tokens: splitting, frequencies, canonical names, aliases and
text standardisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelaudit.functions import remove_ws, split_tokens


def tokenize(df: DataFrame, text_col: str = "raw_text") -> DataFrame:
    """(text, pos, token) for each distinct non-null text; pos from 1."""
    texts = df.select(F.col(text_col)).filter(F.col(text_col).isNotNull()).distinct()
    t = texts.select(text_col, F.posexplode(split_tokens(F.col(text_col))).alias("pos", "token"))
    return t.withColumn("pos", (F.col("pos") + 1).cast("int"))


def token_frequencies(df: DataFrame, text_col: str = "raw_text") -> DataFrame:
    """Occurrences of each token over all rows (repeats count).

    Rows are first counted per distinct text, so a text filed a million
    times is tokenised once and weighted by its count.
    """
    per_text = df.filter(F.col(text_col).isNotNull()).groupBy(text_col).agg(F.count(F.lit(1)).alias("_rows"))
    toks = per_text.select("_rows", F.explode(split_tokens(F.col(text_col))).alias("token"))
    return toks.groupBy("token").agg(F.sum("_rows").cast("long").alias("n"))


def canonical_names(clusters: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Cluster representative: greatest n, then fewest characters, then the
    smallest token. Tokens absent from the texts count 0."""
    c = clusters.join(frequencies, "token", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    pick = F.min(F.struct((-F.col("n")).alias("_n"), F.length("token").alias("_l"), F.col("token").alias("_t")))
    reps = c.groupBy("cluster").agg(pick["_t"].alias("canonical"))
    return clusters.join(reps, "cluster", "inner").select("token", "cluster", "canonical")


def alias_table(canonical: DataFrame) -> DataFrame:
    """(alias_key, canonical): tokens without white space map to their
    cluster's canonical name. Colliding spellings resolve to the greatest
    (cluster's smallest (length, token), own length, token)."""
    cmin = canonical.groupBy("cluster").agg(
        F.min(F.struct(F.length("token").alias("l"), F.col("token").alias("t"))).alias("_cmin")
    )
    c = canonical.join(cmin, "cluster", "inner")
    rank = F.struct(F.col("_cmin"), F.length("token").alias("_l"), F.col("token").alias("_t"), F.col("canonical"))
    keyed = c.withColumn("alias_key", remove_ws(F.col("token")))
    return keyed.groupBy("alias_key").agg(F.max(rank)["canonical"].alias("canonical"))


def text_key(text: Column) -> Column:
    """A text's digest: tokens are regrouped by these few bytes, not by the text."""
    return F.unhex(F.sha2(text, 256))


def standardized_keys(texts: DataFrame, aliases: DataFrame, text_col: str, out: str) -> DataFrame:
    """(``text_key``, ``out``) of each row of distinct non-null texts: every token
    replaced by its alias (or kept as stripped), joined with ``', '`` in order.

    Each group holds one text's tokens. A text without tokens keeps one null token,
    so that it is regrouped as ``''``.
    """
    toks = texts.select(
        text_key(F.col(text_col)).alias("text_key"), F.posexplode_outer(split_tokens(F.col(text_col))).alias("pos", "token")
    )
    toks = toks.withColumn("alias_key", remove_ws(F.col("token")))
    j = toks.join(aliases, "alias_key", "left").withColumn("std", F.coalesce("canonical", "token"))
    rebuilt = j.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("pos", "std"))).alias("_t"))
    return rebuilt.select("text_key", F.array_join(F.transform("_t", lambda s: s["std"]), ", ").alias(out))


def distinct_texts(df: DataFrame, text_col: str) -> DataFrame:
    return df.select(text_col).filter(F.col(text_col).isNotNull()).distinct()


def standardize(df: DataFrame, aliases: DataFrame, text_col: str = "raw_text", out: str = "std_text") -> DataFrame:
    """Distinct texts with their standardised form."""
    texts = distinct_texts(df, text_col)
    keyed = texts.withColumn("text_key", text_key(F.col(text_col)))
    return keyed.join(standardized_keys(texts, aliases, text_col, out), "text_key").select(text_col, out)


def with_standardized(df: DataFrame, aliases: DataFrame, text_col: str = "raw_text", out: str = "std_text") -> DataFrame:
    """Every row with the standardised form of its text (null for a null text)."""
    std = standardized_keys(distinct_texts(df, text_col), aliases, text_col, out)
    return df.withColumn("text_key", text_key(F.col(text_col))).join(std, "text_key", "left").drop("text_key")


def spelling_gaps(coded: DataFrame) -> DataFrame:
    """Codes that a token lacks although another member of its cluster has them.

    ``coded`` has each token with its ``cluster``, its occurrences ``n`` and its
    ``codes``. ``known_spelling`` is the most frequent member with the code, then the
    shortest, then the first.
    """
    having = coded.select("cluster", "token", "n", F.explode("codes").alias("ingredient_code"))
    best = F.min(F.struct(-F.col("n"), F.length("token"), "token"))["token"]
    known = having.groupBy("cluster", "ingredient_code").agg(best.alias("known_spelling"))
    missed = coded.join(known, "cluster").filter(~F.array_contains("codes", F.col("ingredient_code")))
    return missed.select("token", "ingredient_code", "n", "known_spelling")

"""URL filtering: rules first, and gradient-boosted trees for the rest.

A rule names a host (with all its subdomains) and the start of a path; the
longest fitting rule decides. URLs that a rule decides are the labelled examples
from which boosted trees learn to judge the others by lexical features: length,
depth, share of digits, entropy, parameter counts and what is known of their
host's suffix. Everything is a DataFrame operation.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import add

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.llm.storage import run_folder, saved
from labelaudit.llm.urls import url_host, url_path, url_query

#: ``(host, path, verdict)`` of the rules in force.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: About how many labelled URLs the trees are fitted on.
MAX_TRAINING_URLS = 50_000
TREES, DEPTH = 10, 4
#: Parts that URLs are dealt into; the first is held out of training.
PARTS = 5
#: How many labelled URLs the overall rate counts for in a suffix's own rate.
PRIOR_URLS = 10

_COUNTED = string.ascii_lowercase + string.digits + "-._~:/?#@!$&'()*+,;=%"


def fitting_rule(host: Column, path: Column, rules) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null. The rules are
    a short list that people keep."""
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r[0] + r[1]))
    fits = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for name, start, verdict in ordered
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _count(text: Column, character: str) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(character), F.lit("")))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe a URL by its characters alone."""
    text = F.lower(F.coalesce(url, F.lit("")))
    length = F.greatest(F.char_length(text), F.lit(1))
    shares = [_count(text, c) / length for c in _COUNTED]
    query = url_query(url)
    return {
        "length": F.char_length(text).cast("double"),
        "host_length": F.char_length(host).cast("double"),
        "labels": _count(host, ".").cast("double"),
        "hyphens": _count(host, "-").cast("double"),
        "depth": _count(path, "/").cast("double"),
        "digits": F.char_length(F.regexp_replace(text, "[^0-9]", "")) / length,
        "entropy": -reduce(add, [F.when(s > 0, s * F.log2(s)).otherwise(0.0) for s in shares]),
        "parameters": F.when(query == "", 0.0).otherwise(_count(query, "&") + 1.0),
    }


def suffix_statistics(described: DataFrame, base: float) -> DataFrame:
    """``described`` with what is known of each host's suffix: its pages by order of
    magnitude, and how often it is blocked.

    The latter is counted over the other parts of the URLs only, so no URL sees its own
    label. A suffix seen with one verdict tells nothing and gets the ``base`` rate: a
    rule on some of its pages is no judgement of all. Its URLs are not ``mixed``.
    """
    parts = described.groupBy("suffix", "part").agg(
        F.count("*").alias("pages"), F.count("label").alias("labelled"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked")
    )
    whole = parts.groupBy("suffix").agg(*[F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "blocked")])
    labelled, blocked = F.col("all_labelled") - F.col("labelled"), F.col("all_blocked") - F.col("blocked")
    mixed = (blocked > 0) & (blocked < labelled)
    known = parts.join(whole, "suffix").select(
        "suffix",
        "part",
        F.floor(F.log10("all_pages")).cast("double").alias("suffix_pages"),
        F.when(mixed, (blocked + PRIOR_URLS * base) / (labelled + PRIOR_URLS)).otherwise(base).alias("suffix_blocked"),
        mixed.alias("mixed"),
    )
    return described.join(known, ["suffix", "part"])


def judge_urls(pages: DataFrame, rules=RULES, max_training_urls: int = MAX_TRAINING_URLS) -> DataFrame:
    """``(page_id, host, path, rule, verdict, risk, held_out)`` for every row of ``pages``.

    ``rule`` is null where the trees decided, by a ``risk`` of 0.5 or more. ``risk`` is
    given for every URL; on the ``held_out`` ones, a part of those that a rule decides,
    it shows how well the trees judge what they have not seen (``held_out_accuracy``).

    Null URLs and those without ``://`` have an empty host and path. Without examples
    of both verdicts nothing can be learned: URLs that no rule fits are allowed, and
    there is no risk.
    """
    spark = pages.sparkSession
    parsed = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = parsed.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    described = saved(
        known.select(
            "page_id",
            "host",
            "path",
            "found.*",
            (F.col("found.verdict") == "block").cast("double").alias("label"),
            F.substring_index("host", ".", -1).alias("suffix"),
            F.pmod(F.xxhash64("url", F.lit(1)), F.lit(PARTS)).alias("part"),
            F.xxhash64("url").alias("sample"),
            *[c.alias(n) for n, c in features.items()],
        ),
        run_folder(spark, "url_filter"),
        "described",
    )
    held_out = F.col("label").isNotNull() & (F.col("part") == 0)
    counts = {r["label"]: r["count"] for r in described.where("label is not null and part <> 0").groupBy("label").count().collect()}
    blocked, allowed = counts.get(1.0, 0), counts.get(0.0, 0)
    if not blocked or not allowed:
        return described.select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("verdict", F.lit("allow")).alias("verdict"),
            F.lit(None).cast("double").alias("risk"),
            held_out.alias("held_out"),
        )
    columns = [*features, "suffix_pages", "suffix_blocked"]
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    vectors = assembler.transform(suffix_statistics(described, blocked / (blocked + allowed)))
    examples = vectors.where("label is not null and part <> 0")
    # Examples of a suffix with one verdict would teach the suffix, not what bad URLs
    # look like. They count only where there are no others.
    mixed = {r["label"]: r["count"] for r in examples.where("mixed").groupBy("label").count().collect()}
    if len(mixed) == 2:
        examples, blocked, allowed = examples.where("mixed"), mixed[1.0], mixed[0.0]
    share = min(1.0, max_training_urls / (blocked + allowed))
    chosen = F.pmod("sample", F.lit(1_000_000)) < int(share * 1_000_000)
    # Rules say nothing of how common bad URLs are, so both verdicts weigh the same.
    weight = F.when(F.col("label") == 1, 1 / blocked).otherwise(1 / allowed) * (blocked + allowed) / 2
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, weightCol="weight").fit(
        examples.where(chosen).select("features", "label", weight.alias("weight"))
    )
    risk = vector_to_array("probability")[1]
    return trees.transform(vectors).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(risk >= 0.5, "block").otherwise("allow")).alias("verdict"),
        risk.alias("risk"),
        held_out.alias("held_out"),
    )


def held_out_accuracy(judged: DataFrame) -> DataFrame:
    """``(verdict, urls, correct)``: how many held-out URLs of each verdict the trees
    would have judged as the rules do."""
    same = (F.col("risk") >= 0.5) == (F.col("verdict") == "block")
    return judged.where("held_out").groupBy("verdict").agg(F.count("*").alias("urls"), F.count_if(same).alias("correct"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of the whole ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))

"""Audits that compare whole gradings: what newly collected filings change, and how
the makers' claims hold up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.plans.collection import materials_landing_upsert
from labelaudit.plans.jobs import graded_claims
from labelaudit.plans.vocabulary import clusters_of
from labelaudit.schemas import MATERIALS_COLUMNS
from labelaudit.session import output_dir, written
from labelaudit.sources.tables import Tables

#: What an item's grade depends on beside the filings: items equal in these have the
#: same grade.
ITEM = ("food_code", "food_name", "report_no", "calories", "sugar")


def changed_grades(before: DataFrame, after: DataFrame) -> DataFrame:
    """Items of ``after`` whose grade differs from that in ``before``, or that had
    none there (null ``old_grade``). Repeated items stay repeated."""
    old = before.groupBy(*[F.col(c).alias(f"_{c}") for c in ITEM]).agg(F.min("grade").alias("old_grade"))
    same = [after[c].eqNullSafe(old[f"_{c}"]) for c in ITEM]
    compared = after.join(old, same, "left").filter(~F.col("old_grade").eqNullSafe(F.col("grade")))
    return compared.select("food_code", "food_name", "report_no", "old_grade", F.col("grade").alias("new_grade"))


def regrade(t: Tables, filings: DataFrame, folder: str) -> DataFrame:
    """Add ``filings`` to the materials registry, grade all claim-making items again
    and report those whose grade changes.

    The extended registry, the new graded table with its blacklist, and the report
    are written below ``folder``.
    """
    extended = t.raw_materials.unionByName(filings.select(*MATERIALS_COLUMNS))
    extended = written(extended, folder, "materials")
    clusters = written(clusters_of(t), folder, "clusters")
    after = graded_claims(Tables(t.spark, t.root, raw_materials=extended), folder, clusters=clusters)
    return written(changed_grades(graded_claims(t, clusters=clusters), after), folder, "changes")


def regrade_after_collection(spark: SparkSession, root: str) -> DataFrame:
    """Claim-making items whose grade changes with the filings of the landed pages."""
    filings = materials_landing_upsert(spark, root)
    return regrade(Tables(spark, root), filings, output_dir(spark, "regrade_after_collection", root))


def audit_makers(graded: DataFrame) -> DataFrame:
    """Per maker the number of claim-making items, of false claims, of items with a
    trap ingredient and of each grade. Repeated items count once; items without a
    maker form a row of their own."""
    counted = graded.distinct().groupBy("maker").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if("fake_zero").alias("false_claims"),
        F.count_if(F.col("blood_sugar_trap") | F.col("additive_trap")).alias("trap_items"),
        *[F.count_if(F.col("grade") == grade).alias(f"grade_{grade}") for grade in (1, 2, 3)],
    )
    return counted.withColumn("false_share", F.col("false_claims") / F.col("items"))


def claim_audit_by_maker(spark: SparkSession, root: str) -> DataFrame:
    """How often each maker's zero and low-sugar claims are false."""
    return audit_makers(graded_claims(Tables(spark, root)))

"""Page collection in sessions: each loads the record ranges that those before it left
open, and every range is loaded once.

A session is one batch (``sources.batches``) with its records, the ranges it supplied,
the pages it saw and the resume list. A session stopped at any moment leaves nothing
behind, and the next one starts from the last complete state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.sources import pages
from labelaudit.sources.batches import add_table, begin_batch, commit, committed_batches, read_batches

SEEN = (*pages.RANGE, "page_id", "fetched_at", "status", "total_count", "records")


def _with(before: DataFrame | None, now: DataFrame) -> DataFrame:
    return now if before is None else before.unionByName(now)


def load_session(landed: DataFrame, folder: str) -> None:
    """Load the landed pages' open ranges into the collection below ``folder``.

    A range is supplied by its earliest good page (by ``fetched_at``, then
    ``page_id``); other pages of it, and pages of ranges that an earlier session
    supplied, add no records. The resume list names the ranges still to fetch, by the
    totals that any session has seen.
    """
    spark = landed.sparkSession
    session = len(committed_batches(spark, folder)) + 1
    seen_before, loaded = read_batches(spark, folder, "pages"), read_batches(spark, folder, "ranges")
    batch = begin_batch(spark, folder)
    # Payloads are parsed once; everything else reads the parsed pages.
    parsed = add_table(batch, "parsed", pages.parse_pages(landed).drop("payload"))
    seen = add_table(batch, "pages", parsed.select(*SEEN))
    wanted = parsed.filter(F.col("status") == "ok")
    if loaded is not None:
        wanted = pages.outside_ranges(wanted, loaded)
    first = F.min(F.struct("fetched_at", "page_id", "records")).alias("first")
    supplied = wanted.groupBy(*pages.RANGE).agg(first).select(*pages.RANGE, "first.page_id", "first.records")
    supplied = add_table(batch, "ranges", supplied.withColumn("session", F.lit(session)))
    chosen = parsed.join(supplied.select("page_id"), "page_id", "left_semi")
    add_table(batch, "nutrition", pages.nutrition_records(chosen))
    add_table(batch, "materials", pages.materials_records(chosen))
    add_table(batch, "resume", pages.page_gaps(_with(seen_before, seen)))
    commit(spark, batch)


def collected_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Every expected range with the page and session that supplied it and its number
    of records; ranges still open have neither page nor session, and no records."""
    expected = pages.expected_ranges(read_batches(spark, folder, "pages")).alias("e")
    supplied = read_batches(spark, folder, "ranges").alias("s")
    same = F.lit(True)
    for c in pages.RANGE:
        same = same & F.col(f"e.{c}").eqNullSafe(F.col(f"s.{c}"))
    return expected.join(supplied, same, "left").select(
        *[f"e.{c}" for c in pages.RANGE], "s.page_id", "s.session", F.coalesce("s.records", F.lit(0)).alias("records")
    )

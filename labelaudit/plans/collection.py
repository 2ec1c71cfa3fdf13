"""Collection jobs over the landed API pages: audit, parsing, category
checks, resume lists, ingestion and the materials landing merge."""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.operators import cleaning
from labelaudit.schemas import NUTRIENTS
from labelaudit.session import is_folder, output_dir, written
from labelaudit.sources import pages
from labelaudit.sources.batches import add_table, begin_batch, commit, read_batches
from labelaudit.sources.tables import Tables, table_path

log = logging.getLogger(__name__)

#: Part files that one step of the page stream takes; each step rewrites the
#: state once.
FILES_PER_TRIGGER = 1000

MATERIAL_FIELDS = ("report_no", "product_name", "maker", "product_type", "raw_text", "ordinal", "changed_on")


def parsed_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.parse_pages(Tables(spark, root).registry_pages)


def write_rejects(parsed: DataFrame, folder: str) -> None:
    """Keep the pages that are not ok, with their payload, below ``folder``."""
    parsed.filter(F.col("status") != "ok").select(
        "page_id", "run_id", "source", "requested_category", "start_idx", "end_idx", "fetched_at", "status", "payload"
    ).write.mode("overwrite").parquet(os.path.join(folder, "rejects"))


def page_audit(spark: SparkSession, root: str) -> DataFrame:
    """Status, record count and advertised total of every landed page; pages
    that are not ok are also written to a reject table."""
    parsed = parsed_pages(spark, root)
    write_rejects(parsed, output_dir(spark, "page_audit", root))
    return parsed.select("page_id", "source", "status", "records", "total_count")


def nutrition_xml_records(spark: SparkSession, root: str) -> DataFrame:
    """One nutrition record per XML item of well-formed pages; pages that are not
    ok are written to a reject table."""
    parsed = parsed_pages(spark, root)
    write_rejects(parsed.filter(F.col("source") == pages.XML_SOURCE), output_dir(spark, "nutrition_xml_records", root))
    return pages.nutrition_records(parsed)


def append_batch(rows: DataFrame, folder: str) -> DataFrame:
    """Append ``rows`` to the materials table below ``folder`` and return them.

    They are written as a batch of their own first, so the rows returned are
    exactly those appended."""
    staged = os.path.join(folder, "batches", uuid.uuid4().hex)
    rows.write.parquet(staged)
    appended = rows.sparkSession.read.parquet(staged)
    appended.write.mode("append").parquet(os.path.join(folder, "materials"))
    return appended


def materials_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Ingredient-declaration records of pages with a valid service status,
    appended to the materials table."""
    rows = pages.materials_records(parsed_pages(spark, root))
    return append_batch(rows, output_dir(spark, "materials_json_records", root))


def page_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Record ranges still to fetch per collection series, also written as the
    list that a stopped collection resumes from (``pages.in_ranges``)."""
    return written(pages.page_gaps(parsed_pages(spark, root)), output_dir(spark, "page_gap_report", root), "resume")


def category_profile(spark: SparkSession, root: str) -> DataFrame:
    """Returned categories per requested category, with an exact-match flag."""
    r = pages.nutrition_records(parsed_pages(spark, root))
    g = r.groupBy("requested_category", "category").agg(F.count(F.lit(1)).alias("n"))
    return g.withColumn("exact", F.coalesce(F.col("category") == F.col("requested_category"), F.lit(False)))


def exact_category(records: DataFrame) -> DataFrame:
    return records.filter(F.col("category") == F.col("requested_category"))


def exact_category_filter(spark: SparkSession, root: str) -> DataFrame:
    """Records whose category equals the requested one exactly."""
    r = exact_category(pages.nutrition_records(parsed_pages(spark, root)))
    return r.select("page_id", "item_pos", "requested_category", "category", "food_code")


def ingest_nutrition_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed XML pages to the typed nutrition table, with rejects, the
    resume list and a duplicate-key warning."""
    parsed = parsed_pages(spark, root)
    out = output_dir(spark, "ingest_nutrition_pages", root)
    xml = parsed.filter(F.col("source") == pages.XML_SOURCE)
    xml.filter(F.col("status") != "ok").select("page_id", "requested_category", "start_idx", "end_idx", "status", "payload").write.mode(
        "overwrite"
    ).parquet(os.path.join(out, "rejects"))
    pages.page_gaps(xml).write.mode("overwrite").parquet(os.path.join(out, "resume"))
    records = exact_category(pages.nutrition_records(xml))
    typed = cleaning.coerce_nutrients(records).select(
        "page_id", "item_pos", "food_code", "food_name", "category", "subcategory", "report_no", "serving_size", *NUTRIENTS
    )
    table = os.path.join(out, "nutrition")
    typed.write.mode("overwrite").parquet(table)
    result = spark.read.parquet(table)
    keys = cleaning.key_audit(result).first()
    if keys is not None and keys["surplus_nonnull"]:
        log.warning("%d nutrition rows repeat a report number", keys["surplus_nonnull"])
    return result


def load_materials_pages(landed: DataFrame, folder: str, resume: bool = False) -> DataFrame:
    """Append the records of landed JSON pages to the materials table below
    ``folder``, a table of batches; returns the rows appended.

    A batch holds the records, the ranges they came from and the resume list of those
    still without a good page, so a run stopped at any moment has loaded all of it or
    nothing. With ``resume`` the pages of every range not yet appended are loaded, so
    pages fetched after a stop are added without repeating those already there, also
    where the registry has grown since. A last range whose end has moved is a new
    range.
    """
    spark = landed.sparkSession
    landed = landed.filter(F.col("source") == pages.JSON_SOURCE)
    done = read_batches(spark, folder, "ranges") if resume else None
    parsed = pages.parse_pages(landed if done is None else pages.outside_ranges(landed, done))
    batch = begin_batch(spark, folder)
    appended = add_table(batch, "records", pages.materials_records(parsed).select("page_id", "row_pos", *MATERIAL_FIELDS))
    add_table(batch, "ranges", parsed.filter(F.col("status") == "ok").select(*pages.RANGE).distinct())
    add_table(batch, "resume", pages.page_gaps(pages.parse_pages(landed)))
    commit(spark, batch)
    return appended


def ingest_materials_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON chunks appended to the materials table; returns this run's
    appended rows and writes the resume list."""
    return load_materials_pages(Tables(spark, root).registry_pages, output_dir(spark, "ingest_materials_pages", root))


def merge_materials_pages(current: DataFrame | None, landed: DataFrame) -> DataFrame:
    """Current version per (start_idx, end_idx): the valid-envelope page with
    the greatest (fetched_at, page_id) among the current versions and the
    newly landed pages. Merging is order- and batch-independent."""
    cand = pages.parse_pages(landed).filter(F.col("source") == pages.JSON_SOURCE)
    cand = cand.select("page_id", "fetched_at", "start_idx", "end_idx", "status", "rows", "json_total")
    if current is not None:
        cand = cand.unionByName(current)
    return pages.latest_valid_pages(cand, ["start_idx", "end_idx"], ("ok", "empty"))


def materials_from_versions(versions: DataFrame) -> DataFrame:
    return pages.materials_records(versions.withColumn("source", F.lit(pages.JSON_SOURCE))).select(
        "page_id", "row_pos", *MATERIAL_FIELDS
    )


def _latest_version(spark: SparkSession, base: str) -> tuple[int, DataFrame | None]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return 0, None
    done = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(int(name[2:]))
    if not done:
        return 0, None
    v = max(done)
    return v, spark.read.parquet(os.path.join(base, f"v={v}"))


def materials_landing_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landed materials pages into the versioned materials table;
    rerunning writes an identical new version."""
    base = os.path.join(output_dir(spark, "materials_landing_upsert", root), "versions")
    version, current = _latest_version(spark, base)
    merged = merge_materials_pages(current, Tables(spark, root).registry_pages)
    target = os.path.join(base, f"v={version + 1}")
    merged.write.mode("overwrite").parquet(target)
    return materials_from_versions(spark.read.parquet(target))


def page_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed pages of ``root`` into the latest-page-per-range
    nutrition table (restartable from its checkpoint)."""
    from labelaudit.streaming.page_stream import run_page_stream

    out = output_dir(spark, "page_stream_ingest", root)
    table = table_path(root, "registry_pages")
    if is_folder(spark, table):
        return run_page_stream(spark, table, out, file_pattern="*.parquet", files_per_trigger=FILES_PER_TRIGGER)
    return run_page_stream(spark, root, out, file_pattern=os.path.basename(table))

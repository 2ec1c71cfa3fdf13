"""Landing-folder audit: which files a CSV scan can read, and in what charset.

A landed file is rejected when it is missing, empty, or a large-file pointer
stub (a few lines starting with the pointer spec line) that was committed in
place of the data. Files whose bytes are not valid UTF-8 are read as CP949.

The listing reads file metadata only. Line checks read files through the text source, which
splits large files across tasks and keeps each line's raw bytes, and are
aggregated per file with map-side combining, so no task holds a whole file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# First line of a large-file storage pointer stub, and the largest stub size.
POINTER_SPEC = "version https://git-lfs.github.com/spec/v1"
UTF8 = "UTF-8"
FALLBACK_CHARSET = "x-windows-949"


def allow_fallback_charset(spark: SparkSession) -> None:
    """Let CSV sources read and write CP949; Spark accepts only Unicode and
    ASCII charsets unless legacy Java charsets are enabled."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def _base_name(path):
    return F.regexp_extract(path, r"([^/]*)$", 1)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, file, bytes) for every visible file below ``folder``.

    The listing is file metadata only, read through the Hadoop file system
    on the driver the way Spark's own file index lists a folder; Spark's file
    sources skip zero-length files, which the audit must report.
    """
    sc = spark.sparkContext
    root = sc._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
    found = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        status = it.next()
        rel = status.getPath().toUri().getPath()[len(root.toUri().getPath()) :]
        if any(part.startswith((".", "_")) for part in rel.split("/") if part):
            continue
        found.append((status.getPath().toUri().getPath(), status.getLen()))
    files = spark.createDataFrame(found, "path string, bytes long")
    return files.select("path", _base_name(F.col("path")).alias("file"), "bytes")


def line_checks(spark: SparkSession, folder: str) -> DataFrame:
    """(path, uri, header, lines, invalid_lines, pointer_line) per non-empty file;
    ``header`` is its first line."""
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^[a-z]+:(//[^/]*)?", "")
    # Lines of a file's first part are numbered in order.
    place = F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id())
    lines = lines.select(path.alias("path"), F.col("_metadata.file_path").alias("uri"), place.alias("place"), "value")
    return lines.groupBy("path", "uri").agg(
        F.min_by("value", "place").alias("header"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(~F.is_valid_utf8("value"), 1).otherwise(0)).alias("invalid_lines"),
        F.max(F.col("value").startswith(POINTER_SPEC)).alias("pointer_line"),
    )


def audit_landing_files(spark: SparkSession, folder: str, expected: Sequence[str] = ()) -> DataFrame:
    """One row per file found below ``folder`` and per ``expected`` file name
    not found: (file, path, bytes, lines, status, encoding).

    status is ``ok``, ``empty``, ``pointer`` or ``missing``; encoding is
    UTF-8 or the CP949 fallback for readable files and null otherwise.
    """
    found = list_files(spark, folder).join(line_checks(spark, folder).drop("uri", "header"), "path", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    pointer = F.coalesce(F.col("pointer_line"), F.lit(False))
    status = F.when(F.col("bytes") == 0, "empty").when(pointer, "pointer").otherwise("ok")
    encoding = F.when(status != "ok", F.lit(None).cast("string")).when(
        F.coalesce(F.col("invalid_lines"), F.lit(0)) == 0, UTF8
    ).otherwise(FALLBACK_CHARSET)
    audited = found.select(
        "file", "path", F.col("bytes").cast("long").alias("bytes"), lines.alias("lines"),
        status.alias("status"), encoding.alias("encoding"),
    )
    if not expected:
        return audited
    wanted = spark.createDataFrame([(name,) for name in sorted(set(expected))], "file string")
    missing = wanted.join(audited.select("file"), "file", "left_anti").select(
        "file",
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("long").alias("bytes"),
        F.lit(0).cast("long").alias("lines"),
        F.lit("missing").alias("status"),
        F.lit(None).cast("string").alias("encoding"),
    )
    return audited.unionByName(missing)


def readable_encoding(audit: DataFrame) -> str:
    """The charset a scan of the audited files should use; fails when any
    file is rejected. One row per file reaches the driver, the folder's
    file count (not its data)."""
    bad = audit.filter(F.col("status") != "ok").select("file", "status").limit(5).collect()
    if bad:
        raise ValueError("unreadable landed files: " + ", ".join(f"{r['file']} ({r['status']})" for r in bad))
    charsets = {r["encoding"] for r in audit.select("encoding").distinct().collect()}
    return FALLBACK_CHARSET if FALLBACK_CHARSET in charsets else UTF8

"""Headered CSV extracts: the registry scan and lossless CSV folders.

Registry extracts are headered files, UTF-8 with a byte-order mark or CP949, with
quoted multi-line fields. Exports are folders of UTF-8 parts
written so that reading them back with the same schema gives the same rows
(null is written as ``\\N`` so it stays distinct from the empty string).
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelaudit.sources.files import FALLBACK_CHARSET, UTF8, allow_fallback_charset, line_checks

NULL_TOKEN = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Registry header → our column name.
MATERIALS_HEADERS = (
    ("PRDLST_REPORT_NO", "report_no"),
    ("PRDLST_NM", "product_name"),
    ("BSSH_NM", "maker"),
    ("PRDLST_DCNM", "product_type"),
    ("RAWMTRL_NM", "raw_text"),
    ("RAWMTRL_ORDNO", "ordinal"),
    ("CHNG_DT", "changed_on"),
)


def scan_registry_csv(
    spark: SparkSession,
    path: str,
    headers: Sequence[tuple[str, str]] = MATERIALS_HEADERS,
    encoding: str | None = None,
) -> DataFrame:
    """Read a registry extract, a file or a folder of them, as text columns
    renamed by ``headers``.

    Every file is judged by itself: its charset is ``encoding`` or, without it,
    UTF-8 or else CP949, and its header names are trimmed. A large-file pointer stub
    or a file without a required column raises ``ValueError`` before any data is read.
    Empty fields become null; other columns are left out. Files alike in charset and
    header are read by one scan, however many there are.
    """
    checks = line_checks(spark, path)
    bad = [r["path"] for r in checks.filter("pointer_line").select("path").limit(5).collect()]
    if bad:
        raise ValueError("large-file pointer stubs in place of data: " + ", ".join(bad))
    charset = F.when(F.col("invalid_lines") == 0, UTF8).otherwise(FALLBACK_CHARSET)
    layouts = checks.groupBy("header", (F.lit(encoding) if encoding else charset).alias("charset"))
    scans = []
    # One row per layout, with the names of its files: metadata, not data.
    for layout in layouts.agg(F.sort_array(F.collect_list("uri")).alias("files")).orderBy("charset", "header").collect():
        names = [n.strip().lstrip("\ufeff").strip() for n in next(csv.reader([layout["header"] or ""]), [])]
        missing = [h for h, _ in headers if h not in names]
        if missing:
            raise ValueError(f"missing required columns: {', '.join(missing)} in {layout['files'][0]}")
        scans.append(_scan_files(spark, layout["files"], names, headers, layout["charset"]))
    if not scans:
        raise ValueError("no data in " + path)
    return reduce(DataFrame.unionByName, scans)


def _scan_files(
    spark: SparkSession, files: list[str], names: list[str], headers: Sequence[tuple[str, str]], encoding: str
) -> DataFrame:
    if encoding != UTF8:
        allow_fallback_charset(spark)
    raw = (
        spark.read.schema(T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))]))
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .csv(files)
    )
    fields = {name: F.col(f"c{names.index(header)}") for header, name in headers}
    return raw.select(*[F.when(c != "", c).alias(name) for name, c in fields.items()])


def compare_copies(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Every distinct row of two tables with the same columns, nulls equal, with its
    number of copies in each (``table_rows``, ``reloaded_rows``).

    Both are counted in one aggregate, which Spark combines before the shuffle: no join,
    and a row repeated very often costs one partial row per task.
    """
    one, none = F.lit(1).alias("_e"), F.lit(0).alias("_e")
    both = expected.select("*", one, F.lit(0).alias("_f")).unionByName(found.select("*", none, F.lit(1).alias("_f")))
    return both.groupBy(*expected.columns).agg(
        F.sum("_e").cast("long").alias("table_rows"), F.sum("_f").cast("long").alias("reloaded_rows")
    )


# Text that looks like the null token gets one more backslash in a file.
_LIKE_NULL, _ESCAPED_NULL = r"^(\\+N)$", r"^\\(\\+N)$"


def _replaced(df: DataFrame, pattern: str, by: str) -> DataFrame:
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.regexp_replace(c, pattern, by) for c in texts})


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headered UTF-8 CSV folder (header even when
    empty)."""
    (
        _replaced(df, _LIKE_NULL, r"\\$1")
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv_folder`` with its schema."""
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
    return _replaced(rows, _ESCAPED_NULL, "$1")

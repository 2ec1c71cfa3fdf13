"""Landed API pages: audit, record parsing and the resume (gap) report.

Pages are rows of a landing table (``page_id, run_id, source,
requested_category, start_idx, end_idx, fetched_at, payload``). Payloads are
parsed in the executors with ``from_xml`` / ``from_json`` against declared
schemas; malformed payloads surface through the corrupt-record column and
are classified, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelaudit.functions import strip_ws
from labelaudit.schemas import MATERIALS_JSON_FIELDS, NUTRITION_XML_FIELDS

XML_SOURCE = "nutrition_xml"
JSON_SOURCE = "materials_json"
SERVICE_ID = "C002"
OK_CODE = "INFO-000"
XML_ROOT = "response"
PAGE_SIZES = {XML_SOURCE: 50, JSON_SOURCE: 100}

_CORRUPT = "_corrupt_record"

XML_ITEM = T.StructType([T.StructField(api, T.StringType(), True) for api, _ in NUTRITION_XML_FIELDS])
XML_SCHEMA = T.StructType(
    [
        T.StructField(
            "body",
            T.StructType(
                [
                    T.StructField("totalCount", T.StringType(), True),
                    T.StructField("items", T.StructType([T.StructField("item", T.ArrayType(XML_ITEM), True)]), True),
                ]
            ),
            True,
        ),
        T.StructField(_CORRUPT, T.StringType(), True),
    ]
)
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "ignoreSurroundingSpaces": "false"}

JSON_ROW = T.StructType([T.StructField(api, T.StringType(), True) for api, _ in MATERIALS_JSON_FIELDS])
JSON_SERVICE = T.StructType(
    [
        T.StructField("total_count", T.StringType(), True),
        T.StructField("row", T.ArrayType(JSON_ROW), True),
        T.StructField("RESULT", T.StructType([T.StructField("CODE", T.StringType()), T.StructField("MSG", T.StringType())]), True),
    ]
)

#: Spark accepts more than JSON unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# First element name after an optional declaration and comments.
_ROOT_PATTERN = r"^\s*(?:<\?xml[^>]*\?>)?\s*(?:<!--[\s\S]*?-->\s*)*<([A-Za-z_][\w.:-]*)"

# Comments, processing instructions and character data, none of which opens or
# closes an element.
_NO_ELEMENTS = r"(?s)<!--.*?-->|<\?.*?\?>|<!\[CDATA\[.*?\]\]>"


def _xml_ends_with_root(payload: Column, root: Column) -> Column:
    """Whether nothing follows the root element, which ``from_xml`` does not check."""
    bare = F.regexp_replace(F.regexp_replace(payload, _NO_ELEMENTS, ""), r"(</[^\s<>]+)\s+>", "$1>")
    close = F.concat(F.lit("</"), root, F.lit(">"))
    head = F.call_function("substring_index", bare, close, F.lit(1))
    # With the root's name used again inside it, the last closing tag is the root's.
    nested = F.regexp_count(head, F.concat(F.lit("<"), root, F.lit(r"[\s/>]"))) > 1
    after_first = F.substr(bare, F.length(head) + F.length(close) + 1)
    rest = F.when(nested, F.call_function("substring_index", bare, close, F.lit(-1))).otherwise(after_first)
    return F.when(F.contains(bare, close), strip_ws(rest) == "").otherwise(bare.rlike(r"^[^<]*<[^<]*/>\s*$"))


def _is_json(payload: Column) -> Column:
    """Whether the text is exactly one JSON value. ``from_json`` ignores text after
    a value, so the value is read as the first of two array elements."""
    pair = F.from_json(F.concat(F.lit("["), payload, F.lit(', "end"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == "end"), F.lit(False))


def _integer(col: Column) -> Column:
    return strip_ws(col).try_cast("bigint")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``status``, ``records``, ``total_count`` and the parsed
    ``items`` (XML) or ``rows`` (JSON) array.

    status: ``corrupt`` (not well-formed, or followed by more text), ``error`` (wrong XML root, no
    service object or a service code other than INFO-000), ``empty`` (valid,
    no records) or ``ok``.
    """
    src = F.col("source")
    is_xml = src == XML_SOURCE
    is_json = src == JSON_SOURCE
    payload = F.col("payload")

    x = F.from_xml(F.when(is_xml, payload), XML_SCHEMA, XML_OPTIONS)
    root = F.regexp_extract(payload, _ROOT_PATTERN, 1)
    env = F.from_json(F.when(is_json, payload), f"{SERVICE_ID} string")
    p = pages.withColumns({"_x": x, "_root": root, "_env": env, "_json": is_json & _is_json(payload)})

    whole = _xml_ends_with_root(payload, F.col("_root"))
    xml_corrupt = F.col("_x").isNull() | F.col(f"_x.{_CORRUPT}").isNotNull() | (F.col("_root") == "") | ~whole
    service_txt = F.col(f"_env.{SERVICE_ID}")
    json_corrupt = ~F.col("_json")
    service = F.from_json(F.when(strip_ws(service_txt).startswith("{"), service_txt), JSON_SERVICE)
    p = p.withColumns({"_svc": F.when(~json_corrupt, service), "_bad_xml": xml_corrupt})
    xml_corrupt = F.col("_bad_xml")

    xml_items = F.col("_x.body.items.item")
    json_rows = F.col("_svc.row")
    json_error = F.col("_svc").isNull() | ~F.coalesce(F.col("_svc.RESULT.CODE") == OK_CODE, F.lit(False))
    status = (
        F.when(is_xml & xml_corrupt, F.lit("corrupt"))
        .when(is_xml & (F.col("_root") != XML_ROOT), F.lit("error"))
        .when(is_xml & (F.coalesce(F.size(xml_items), F.lit(0)) <= 0), F.lit("empty"))
        .when(is_xml, F.lit("ok"))
        .when(is_json & json_corrupt, F.lit("corrupt"))
        .when(is_json & json_error, F.lit("error"))
        .when(is_json & (F.coalesce(F.size(json_rows), F.lit(0)) <= 0), F.lit("empty"))
        .when(is_json, F.lit("ok"))
        .otherwise(F.lit("error"))
    )
    total = F.when(is_xml, _integer(F.col("_x.body.totalCount"))).otherwise(_integer(F.col("_svc.total_count")))
    valid = status.isin("ok", "empty")
    out = p.withColumn("status", status)
    out = out.withColumns(
        {
            "records": F.when((F.col("status") == "ok") & is_xml, F.size(xml_items))
            .when(F.col("status") == "ok", F.size(json_rows))
            .otherwise(F.lit(0))
            .cast("int"),
            "total_count": F.when(valid, total),
            "xml_total": F.when(is_xml, _integer(F.col("_x.body.totalCount"))),
            "items": F.when(is_xml & ~xml_corrupt & (F.col("_root") == XML_ROOT), xml_items),
            "rows": F.when(is_json & (F.col("status").isin("ok", "empty")), json_rows),
            "json_total": F.when(is_json, _integer(F.col("_svc.total_count"))),
        }
    )
    return out.drop("_x", "_root", "_env", "_json", "_svc", "_bad_xml")


def audit(pages: DataFrame) -> DataFrame:
    """One audit row per landed page."""
    return parse_pages(pages).select("page_id", "source", "status", "records", "total_count")


def nutrition_records(parsed: DataFrame) -> DataFrame:
    """One row per XML item of well-formed nutrition pages (repeats kept).

    Element text is kept as parsed (entities decoded, white space kept); an
    absent or empty element gives null. ``total_count`` is 0 when absent.
    """
    p = parsed.filter((F.col("source") == XML_SOURCE) & F.col("items").isNotNull())
    x = p.select(
        "page_id",
        "requested_category",
        F.coalesce(F.col("xml_total"), F.lit(0)).cast("bigint").alias("total_count"),
        F.posexplode("items").alias("_pos", "_item"),
    )
    fields = [F.when(F.col(f"_item.{api}") != "", F.col(f"_item.{api}")).alias(name) for api, name in NUTRITION_XML_FIELDS]
    return x.select(
        "page_id", (F.col("_pos") + 1).cast("int").alias("item_pos"), "requested_category", "total_count", *fields
    )


def materials_records(parsed: DataFrame) -> DataFrame:
    """One row per ``row`` element of valid materials pages (repeats kept)."""
    p = parsed.filter((F.col("source") == JSON_SOURCE) & F.col("rows").isNotNull())
    x = p.select("page_id", F.col("json_total").alias("total_count"), F.posexplode("rows").alias("_pos", "_row"))
    fields = [F.col(f"_row.{api}").alias(name) for api, name in MATERIALS_JSON_FIELDS]
    return x.select("page_id", (F.col("_pos") + 1).cast("int").alias("row_pos"), "total_count", *fields)


def expected_ranges(parsed: DataFrame, page_sizes: dict[str, int] = PAGE_SIZES) -> DataFrame:
    """All record ranges of each (source, category), as its pages advertise them.

    The advertised total of a series is the largest total among its ok and
    empty pages; a series without one has no ranges.
    """
    size_expr = None
    for s, n in page_sizes.items():
        size_expr = F.when(F.col("source") == s, F.lit(n)) if size_expr is None else size_expr.when(F.col("source") == s, F.lit(n))
    series = (
        parsed.filter(F.col("status").isin("ok", "empty") & F.col("total_count").isNotNull())
        .groupBy("source", "requested_category")
        .agg(F.max("total_count").alias("_total"))
        .withColumn("_size", size_expr.cast("bigint"))
        .filter(F.col("_size").isNotNull() & (F.col("_total") >= 1))
    )
    return series.select(
        "source",
        "requested_category",
        "_total",
        "_size",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_total"), F.col("_size"))).alias("start_idx"),
    ).select(
        "source",
        "requested_category",
        "start_idx",
        F.least(F.col("start_idx") + F.col("_size") - 1, F.col("_total")).alias("end_idx"),
    )


def page_gaps(parsed: DataFrame, page_sizes: dict[str, int] = PAGE_SIZES) -> DataFrame:
    """Expected record ranges without a good page, per (source, category).

    ``reason`` is ``missing`` when no page was landed for the range and ``bad`` when
    only empty, error or corrupt ones were.
    """
    expected = expected_ranges(parsed, page_sizes)
    landed = parsed.groupBy("source", "requested_category", "start_idx", "end_idx").agg(
        F.max((F.col("status") == "ok").cast("int")).alias("_good")
    )
    e, l = expected.alias("e"), landed.alias("l")
    cond = (
        (F.col("e.source") == F.col("l.source"))
        & F.col("e.requested_category").eqNullSafe(F.col("l.requested_category"))
        & (F.col("e.start_idx") == F.col("l.start_idx"))
        & (F.col("e.end_idx") == F.col("l.end_idx"))
    )
    j = e.join(l, cond, "left")
    j = j.filter(F.col("l._good").isNull() | (F.col("l._good") == 0))
    return j.select(
        F.col("e.source").alias("source"),
        F.col("e.requested_category").alias("requested_category"),
        F.col("e.start_idx").alias("start_idx"),
        F.col("e.end_idx").alias("end_idx"),
        F.when(F.col("l._good").isNull(), F.lit("missing")).otherwise(F.lit("bad")).alias("reason"),
    )


#: Columns that name a record range.
RANGE = ("source", "requested_category", "start_idx", "end_idx")


def _same_range(landed: DataFrame, ranges: DataFrame) -> Column:
    cond = F.lit(True)
    for c in RANGE:
        cond = cond & landed[c].eqNullSafe(ranges[c])
    return cond


def in_ranges(landed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Landed pages of exactly the record ranges listed (as by ``page_gaps``)."""
    return landed.join(ranges, _same_range(landed, ranges), "left_semi")


def outside_ranges(landed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Landed pages of all other record ranges than those listed."""
    return landed.join(ranges, _same_range(landed, ranges), "left_anti")


def latest_valid_pages(parsed: DataFrame, keys: list[str], statuses: tuple[str, ...]) -> DataFrame:
    """The page with the greatest (fetched_at, page_id) per range among pages
    whose status is in ``statuses`` (an aggregate, so repeats combine
    map-side)."""
    cand = parsed.filter(F.col("status").isin(*statuses))
    cols = [c for c in cand.columns if c not in keys]
    pick = F.max(F.struct(F.col("fetched_at").alias("_f"), F.col("page_id").alias("_p"), *[F.col(c).alias(f"_c_{c}") for c in cols]))
    best = cand.groupBy(*keys).agg(pick.alias("_b"))
    return best.select(*keys, *[F.col(f"_b._c_{c}").alias(c) for c in cols])

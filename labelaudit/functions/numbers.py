"""Lenient numeric parsing of registry text.

Registry values arrive as text. Spark's ``try_cast`` alone would accept ``1d``,
``0.5f``, ``NaN`` and ``Infinity``; a pattern guard comes first so only plain
decimal numbers are converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelaudit.functions.text import strip_ws

# Optional sign, digits with an optional point and fraction (or a leading
# point), optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A key without an exponent: sign, zeros in front, digits and a fraction. The minus
# is captured only if the digits before the point are not all zero.
PLAIN_KEY = r"^(?:(-)(?=0*[1-9])|[+-])?0*([0-9]+)(?:\.[0-9]*)?$"

# A key with an exponent: digits before and after the point, and the exponent.
EXPONENT_KEY = r"^[+-]?([0-9]+)(?:\.([0-9]*))?[eE]([+-]?[0-9]+)$"

# An exponent beyond this is no key but damage: written out, it would fill the
# executor's memory, so the text stays as it is. Plain digits have no limit.
MAX_EXPONENT = 10_000

_INF = float("inf")


def plain_double(col: Column) -> Column:
    """Double value of a plain decimal text, else null (never NaN or ±inf)."""
    s = strip_ws(col.cast("string"))
    d = F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))
    return F.when(F.abs(d) != F.lit(_INF), d)


def yyyymmdd_number(col: Column) -> Column:
    """Change dates as sortable numbers; unparseable text gives null."""
    return plain_double(col)


def integer_key(col: Column) -> Column:
    """Exact integer string of a decimal key, truncated toward zero.

    Works on the digits as text, so no digit is lost to floating point:
    ``1.9E+13`` gives ``19000000000000``, ``00123`` gives ``123``, ``12.7``
    gives ``12`` and ``-0.5`` gives ``0``. Non-numeric text is returned
    stripped; null, empty or blank text gives null.
    """
    # Each step refers to the ones before it once or twice at most: the expression
    # is repeated wherever a filter or join uses the key, and must stay small.
    v = strip_ws(col.cast("string"))
    exponent = F.regexp_extract(v, EXPONENT_KEY, 3).try_cast("int")
    digits = F.regexp_replace(v, EXPONENT_KEY, "$1$2")
    point = F.length(F.regexp_extract(v, EXPONENT_KEY, 1)) + exponent
    # rpad cuts the digits after the point or adds the zeros before it.
    shifted = F.concat(F.regexp_extract(v, "^[+-]?", 0), F.lit("0"), F.rpad(digits, point, "0"))
    decimal = F.when(exponent <= MAX_EXPONENT, shifted).otherwise(v)
    return F.when(v != "", F.regexp_replace(decimal, PLAIN_KEY, "$1$2"))

"""Report-number cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelaudit.functions.numbers import integer_key
from labelaudit.functions.text import strip_ws


def normalize_key(col: Column) -> Column:
    """Strip Unicode white space, remove one trailing ``.0``; blank gives null.

    Leading zeros, inner spaces and exponent forms are kept (``'123.0.0'``
    becomes ``'123.0'``).
    """
    s = F.regexp_replace(strip_ws(col.cast("string")), r"\.0$", "")
    return F.when(s != "", s)


def repair_key(col: Column) -> Column:
    """Repair spreadsheet-damaged keys into exact integer strings."""
    return integer_key(col)

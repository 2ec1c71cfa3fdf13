"""String expressions shared by the operators.

Everything here returns a ``Column`` built from built-in Spark functions, so it
stays inside whole-stage code generation (higher-order functions excepted).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space property as one regex class: ASCII controls
# TAB..CR, NEL (U+0085) and the separator categories (U+0020, U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000). Java and RE2 both
# accept this spelling, so the same class serves Spark and DuckDB.
WS_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# Ingredient separators: comma, slash and the katakana middle dot (U+30FB).
# The Latin middle dot (U+00B7) is not a separator.
TOKEN_SEPARATORS = ",/・"
_SPLIT_PATTERN = "[" + TOKEN_SEPARATORS + "]+"


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col, f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def remove_ws(col: Column) -> Column:
    """Remove every Unicode white-space character."""
    return F.regexp_replace(col, f"{WS_CLASS}+", "")


def blank_to_null(col: Column) -> Column:
    """Strip white space; empty results become null."""
    s = strip_ws(col)
    return F.when(s != "", s)


def split_tokens(col: Column) -> Column:
    """Ordered ingredient tokens of a label text.

    Splits on runs of ``,`` ``/`` ``・``, strips each piece and drops empty
    pieces. Null text gives an empty array, so ``posexplode`` yields nothing.
    """
    parts = F.split(F.coalesce(col, F.lit("")), _SPLIT_PATTERN)
    stripped = F.transform(parts, strip_ws)
    return F.filter(stripped, lambda t: t != "")


def contains_any(col: Column, needles: Iterable[str]) -> Column:
    """True when ``col`` contains any needle as a literal, case-sensitive
    substring. Null text and an empty needle list give false."""
    conds = [F.instr(col, n) > 0 for n in needles if n]
    if not conds:
        return F.lit(False)
    # Joined in pairs, so the expression's depth grows with the logarithm.
    while len(conds) > 1:
        conds = [a | b for a, b in zip(conds[::2], conds[1::2])] + (conds[-1:] if len(conds) % 2 else [])
    return F.coalesce(conds[0], F.lit(False))


def found_names(col: Column, needles: Iterable[str]) -> Column:
    """Distinct needles found in ``col`` as literal substrings, sorted by code
    point. Null text gives an empty array."""
    names = sorted({n for n in needles if n})
    if not names:
        return F.array().cast("array<string>")
    arr = F.array(*[F.lit(n) for n in names])
    return F.filter(arr, lambda n: F.coalesce(F.instr(col, n) > 0, F.lit(False)))

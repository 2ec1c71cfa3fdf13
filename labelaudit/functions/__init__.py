"""Column expressions: text cleaning, lenient numbers and key repair."""

from labelaudit.functions.keys import normalize_key, repair_key
from labelaudit.functions.numbers import integer_key, plain_double
from labelaudit.functions.text import (
    blank_to_null,
    contains_any,
    found_names,
    remove_ws,
    split_tokens,
    strip_ws,
)

__all__ = [
    "blank_to_null",
    "contains_any",
    "found_names",
    "integer_key",
    "normalize_key",
    "plain_double",
    "remove_ws",
    "repair_key",
    "split_tokens",
    "strip_ws",
]

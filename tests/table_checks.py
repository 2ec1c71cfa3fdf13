"""Test-data folders and row comparison for the library's tests."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the sf0.001, sf0.01 and sf0.1 tables", returncode=2)
    return root


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        # Integer columns with nulls arrive as floats from one side.
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return str(v.tz_localize(None) if v.tzinfo else v)
    if hasattr(v, "isoformat"):
        return str(v)
    return v


def row_multiset(pdf: pd.DataFrame) -> list[tuple]:
    """Rows as normalised tuples, sorted: order-free multiset comparison."""
    rows = [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)]
    return sorted(rows, key=repr)

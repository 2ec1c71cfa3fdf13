"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and the small ``odd`` copy with nulls and repeats).
"""

from __future__ import annotations

import tempfile

import pytest

from labelaudit.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="labelaudit-tests-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

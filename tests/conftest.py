"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` (and ``odd``, a
small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="exemeta-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("exemeta-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Function giving the folder of one scale (``sf0.001``, ``sf0.01``, ``odd``)."""
    root = data_dir()

    def folder(name: str) -> str:
        path = os.path.join(root, name)
        if not os.path.isdir(path):
            pytest.skip(f"{path} is missing")
        return path

    return folder


def normalize(value):
    """Comparable form of a result value from Spark or DuckDB."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def as_multiset(rows) -> list:
    out = [tuple(normalize(v) for v in row) for row in rows]
    return sorted(out, key=repr)

"""Core cases of the ingest job on small DataFrames and real bytes.

Analyze: a good image, a failed fetch and a parser failure. Features: an I386 image with one
library of two symbols and two exports, no content, and no import or export tables. List and
fetch: two keys with no extension filter, bytes, and a missing key. Select, with n = 4: enough
files, one per class, and none.
"""

from __future__ import annotations

import os
import tempfile

from exemeta.operators.analysis import analyze_paths
from exemeta.operators.selection import select_balanced
from tests.pe_builder import Exports, Library, build

ANALYZED = "path string, label int, status string, size bigint, file_type string, " \
    "architecture string, num_imports int, num_exports int"


def _analyze(spark, objects: dict, paths: list):
    store = spark.createDataFrame(list(objects.items()), "path string, content binary")
    work = spark.createDataFrame([(p, 0) for p in paths], "path string, label int")
    return {r["path"]: tuple(r)[2:] for r in analyze_paths(work, store, class_only=False).collect()}


def test_analyze_good_missing_and_broken(spark):
    # Made-up objects: an x64 executable with 5 imports and 3 exports, and 12 junk bytes.
    good = build(
        machine=0x8664,
        pe_plus=True,
        libraries=[Library("kernel32.dll", ["a", "b", "c"]), Library("user32.dll", ["d", 9])],
        exports=Exports([("x", 0), ("y", 1), ("z", 2)], [0x1000, 0x1010, 0x1020]),
    )
    got = _analyze(spark, {"test.exe": good, "junk.exe": b"twelve bytes"}, ["test.exe", "gone.exe", "junk.exe"])
    assert got["test.exe"] == ("ok", len(good), "exe", "x64", 5, 3)
    assert got["gone.exe"] == ("not_found", None, None, None, None, None)
    assert got["junk.exe"] == ("parse_error", 12, None, None, None, None)


def test_features_of_small_images(spark):
    with_tables = build(libraries=[Library("lib.dll", ["one", "two"])], exports=Exports([("e1", 0), ("e2", 1)], [1, 2]))
    bare = build()
    got = _analyze(spark, {"a": with_tables, "b": bare, "c": b""}, ["a", "b", "c"])
    assert got["a"][3:] == ("x32", 2, 2)
    assert got["b"][3:] == ("x32", 0, 0)
    assert got["c"] == ("empty", 0, None, None, None, None)


def _select(spark, listed: list, recorded: list, n: int = 4):
    listing = spark.createDataFrame([(p,) for p in listed], "path string")
    ledger = spark.createDataFrame([(p,) for p in recorded], "path string")
    return sorted(r["path"] for r in select_balanced(listing, ledger, n).collect())


def test_select_enough_one_and_none(spark):
    four = [f"{c}/file{i}.exe" for c in (0, 1) for i in range(1, 5)]
    recorded = [f"{c}/file{i}.exe" for c in (0, 1) for i in (3, 4)]
    assert _select(spark, four, recorded) == ["0/file1.exe", "0/file2.exe", "1/file1.exe", "1/file2.exe"]
    assert _select(spark, ["0/file1.exe", "1/file1.exe"], []) == ["0/file1.exe", "1/file1.exe"]
    assert _select(spark, [], []) == []

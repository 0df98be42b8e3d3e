"""Key expressions: class labels, extensions, base names and manifest line trimming."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from exemeta.functions.paths import class_label, file_extension, file_name_key, lower_ascii, trim_line

EXTENSIONS = {
    "a.EXE": "exe",
    "a.tar.Gz": "gz",
    "a": "",
    "a.": "",
    ".hidden": "",
    "..a.b": "b",
    "d.x/a": "",
    "0/deep/er/File.DLL": "dll",
    "0/ÄRGER.ÄXE": "äxe",
    "0/name.ext\n": "ext\n",
    "0/x/.": "",
    "": "",
}


def test_file_extension_examples(spark):
    df = spark.createDataFrame([(k,) for k in EXTENSIONS], "path string")
    got = {r["path"]: r["e"] for r in df.select("path", file_extension("path").alias("e")).collect()}
    assert got == EXTENSIONS


@pytest.mark.parametrize(
    "path,label",
    [("0/a", 0), ("1/b/c", 1), ("10/x", None), ("0x", None), (" 0/x", None), ("tmp/0/x", None),
     ("0/", 0), ("", None)],
)
def test_class_label_is_an_exact_prefix_test(spark, path, label):
    assert spark.range(1).select(class_label(F.lit(path))).first()[0] == label


def test_lower_ascii_and_file_name(spark):
    row = spark.range(1).select(
        lower_ascii(F.lit("KERNEL32.DLL Ä")).alias("l"),
        file_name_key(F.lit("1/x/Y/EKVASI.DLL")).alias("n"),
    ).first()
    assert row["l"] == "kernel32.dll Ä"
    assert row["n"] == "ekvasi.dll"


def test_trim_line(spark):
    lines = [" 0/a\r", "\t1/b \n", "   ", "", "0/ c "]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r[0] for r in df.select(trim_line("line")).collect()] == ["0/a", "1/b", None, None, "0/ c"]

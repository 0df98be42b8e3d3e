"""Helpers the operators share: shipping the package, stored intermediate tables, words as bytes."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

import exemeta
from exemeta.session import new_work_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]+"

#: Setting under which Spark removes a query's shuffle files when the query ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped: set[str] = set()


def ship(spark: SparkSession) -> None:
    """Let executors import this package, once per application.

    Functions sent to executors refer to modules by name, so that a Python worker keeps its
    caches (token ids, word lattices) from one task to the next.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = os.path.dirname(os.path.abspath(exemeta.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="exemeta-"), "exemeta-package.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared working folder and read it back.

    Cuts the lineage: a lost executor costs only the tasks that read from the table. The shuffle files
    behind it go as soon as it is written, so that a chain of tables needs the disk of one step.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")

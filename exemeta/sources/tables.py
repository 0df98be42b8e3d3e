"""Readers for the collection's tables: store, listing, ledger, manifests, run requests, events.

A :class:`Collection` names one folder holding the tables as Parquet (``<name>.parquet``). Every
reader declares its schema, so no scan infers types and every column the job does not touch is
pruned at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exemeta import schema as S
from exemeta.functions.paths import class_label, has_class


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_parquet(spark: SparkSession, path: str, schema, missing_ok: bool = False) -> DataFrame:
    """Read a Parquet table with a fixed schema; a missing table reads as empty if allowed."""
    if missing_ok and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Collection:
    """The tables of one object collection, stored side by side in ``folder``."""

    spark: SparkSession
    folder: str

    def table_path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """A glob naming the table whether it is one Parquet file or a folder of them.

        File streams need a pattern (or folder) to watch; new files matching it are picked up.
        """
        return f"{self.folder.rstrip('/')}/{name}.parque[t]"

    def store(self) -> DataFrame:
        """store_objects: path, content, modified."""
        return read_parquet(self.spark, self.table_path("store_objects"), S.STORE_SCHEMA)

    def listing(self) -> DataFrame:
        """object_listing rows as listed, repeats included."""
        return read_parquet(self.spark, self.table_path("object_listing"), S.LISTING_SCHEMA)

    def ledger(self) -> DataFrame:
        """file_metadata, the ledger of recorded files; a missing ledger reads as empty."""
        return read_parquet(
            self.spark, self.table_path("file_metadata"), S.LEDGER_SCHEMA, missing_ok=True
        )

    def manifests(self) -> DataFrame:
        return read_parquet(self.spark, self.table_path("path_manifests"), S.MANIFEST_SCHEMA)

    def runs(self) -> DataFrame:
        return read_parquet(self.spark, self.table_path("ingest_runs"), S.RUNS_SCHEMA)

    def linked_images(self) -> DataFrame:
        """linked_images: whole executables as linkers lay them out, by image_id."""
        return read_parquet(self.spark, self.table_path("linked_images"), S.LINKED_SCHEMA)

    def events(self) -> DataFrame:
        return read_parquet(self.spark, self.table_path("object_events"), S.EVENTS_SCHEMA)


def class_objects(store: DataFrame) -> DataFrame:
    """Stored objects under either class prefix, with ``label``; the prefix test reaches the scan."""
    return store.where(has_class("path")).withColumn("label", class_label("path"))


def object_label(path_col: str = "path"):
    """Label column for any key: 0, 1 or NULL."""
    return class_label(F.col(path_col))

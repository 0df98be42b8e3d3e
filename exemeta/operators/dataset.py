"""Datasets built from the stored files' contents: a labelled training set and signature candidates.

Contents are told apart by their digest and length, taken where the store is scanned. One file stands for all
copies of its content, so bytes are never shuffled and a sample stored under a tenth of all keys is decoded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exemeta.functions import pe as P
from exemeta.functions.paths import class_label, has_class
from exemeta.operators.analysis import decode_objects
from exemeta.session import pin

# One in so many groups of related files is held out for tests.
TEST_SHARE = 5


def class_contents(store: DataFrame) -> DataFrame:
    """``sha256, size, copies, clean, malicious, path`` per distinct content of either class.

    ``clean`` and ``malicious`` count its files under each prefix, and ``path`` is the smallest of all.
    ``first_malicious`` is the smallest under the malicious one.
    """
    label = class_label("path")
    files = store.where(has_class("path")).select(
        F.sha2("content", 256).alias("sha256"), F.length("content").cast("long").alias("size"), "path", label.alias("label"))
    return files.groupBy("sha256", "size").agg(
        F.count(F.lit(1)).alias("copies"), F.count_if(F.col("label") == 0).alias("clean"),
        F.count_if(F.col("label") == 1).alias("malicious"), F.min("path").alias("path"),
        F.min(F.when(F.col("label") == 1, F.col("path"))).alias("first_malicious"))


def build_training_set(store: DataFrame, place: str) -> DataFrame:
    """Write the training set to a new folder and read it back: one row per content with a single label.

    Empty contents and those stored under both classes are left out. Contents that import the same symbols, as
    rebuilt variants do, share a side of the split. A group's side follows from its own digest alone, so files added
    later move none.
    """
    contents = pin(class_contents(store).where(
        (F.col("size") > 0) & ((F.col("clean") == 0) | (F.col("malicious") == 0))))
    chosen = store.where(has_class("path")).join(contents.select("path"), "path", "left_semi")
    # Decoded and digested in one pass over the bytes.
    decoded = decode_objects(chosen.select("path", "content"), kept=[P.import_hash("content").alias("import_hash")])
    group = F.coalesce("import_hash", "sha256")
    rows = contents.drop("size").join(decoded, "path").select(
        "sha256", F.when(F.col("malicious") > 0, 1).otherwise(0).alias("label"), "copies", "status", "size", "file_type",
        "architecture", "num_imports", "num_exports", "import_hash",
        F.when(F.pmod(F.xxhash64(group), F.lit(TEST_SHARE)) == 0, "test").otherwise("train").alias("split"))
    rows.write.mode("errorifexists").parquet(place)
    return store.sparkSession.read.parquet(place)


def malicious_only_strings(store: DataFrame, k: int = 2, shortest: int = 6) -> DataFrame:
    """Runs of printable ASCII that at least ``k`` malicious contents hold and no clean one, with a file as example."""
    contents = pin(class_contents(store))
    texts = F.regexp_extract_all(F.decode("content", "ISO-8859-1"), F.lit(f"[ -~]{{{shortest},}}"), F.lit(0))
    held = store.where(has_class("path")).join(
        contents.select("path", "clean", "first_malicious"), "path").select(
        F.explode(F.array_distinct(texts)).alias("text"), "clean", "first_malicious")
    return held.groupBy("text").agg(
        F.count("first_malicious").alias("contents"), F.min("first_malicious").alias("first_path"),
        F.max("clean").alias("clean")).where((F.col("clean") == 0) & (F.col("contents") >= k)).select("text", "contents", "first_path")

"""A copy of the store in which neighbouring keys lie together, so that a lookup reads few files.

Layout under ``place``: ``objects/part=<n>`` holds the objects of one range of paths in key order, and ``index`` has
a row per part with the range it covers. Ranges never overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exemeta import schema as S
from exemeta.session import pin

# Bytes of content after which the next part starts.
PART_BYTES = 8 << 20


def _parts(store: DataFrame, part_bytes: int) -> DataFrame:
    """``path, part, objects, bytes`` per path; a part follows from the content of all smaller paths.

    Each task sums up one range of paths, and the ranges' totals, one row for each, give where it starts.
    """
    size = F.coalesce(F.length("content"), F.lit(0)).cast("long")
    sizes = store.groupBy("path").agg(F.count(F.lit(1)).alias("objects"), F.sum(size).alias("bytes"))
    # Ranges come from a sample of paths, so they are stored before anything relies on them.
    ranged = pin(sizes.repartitionByRange("path").withColumn("range", F.spark_partition_id()))
    before = (Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").agg(F.sum("bytes").alias("held")).select(
        "range", F.coalesce(F.sum("held").over(Window.orderBy("range").rowsBetween(*before)), F.lit(0)).alias("start"))
    within = F.coalesce(F.sum("bytes").over(Window.partitionBy("range").orderBy("path").rowsBetween(*before)), F.lit(0))
    return ranged.withColumn("within", within).join(starts, "range").select(
        "path", F.expr(f"1 + (start + within) div {int(part_bytes)}").alias("part"), "objects", "bytes")


def pack_store(store: DataFrame, place: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Write the store's rows to a new packed copy and return its index.

    The index has ``part, first_path, last_path, objects, bytes``. Objects without content count as empty, and
    repeated paths share a part. An object larger than ``part_bytes`` leaves part numbers unused.
    """
    parts = pin(_parts(store, part_bytes))
    (store.join(parts.select("path", "part"), "path").select(*S.STORE_SCHEMA.names, "part")
     .repartition("part").sortWithinPartitions("part", "path")
     .write.mode("errorifexists").partitionBy("part").parquet(f"{place}/objects"))
    index = parts.groupBy("part").agg(
        F.min("path").alias("first_path"), F.max("path").alias("last_path"),
        F.sum("objects").alias("objects"), F.sum("bytes").alias("bytes"))
    index.write.mode("errorifexists").parquet(f"{place}/index")
    return store.sparkSession.read.schema(index.schema).parquet(f"{place}/index")


def find_packed(spark: SparkSession, place: str, paths: list[str]) -> DataFrame:
    """The packed rows of these paths, read only from the parts whose range holds one of them."""
    covers = F.exists(F.array(*map(F.lit, paths)).cast("array<string>"), lambda p: p.between(F.col("first_path"), F.col("last_path")))
    parts = [r["part"] for r in spark.read.parquet(f"{place}/index").where(covers).select("part").collect()]
    if not parts:
        return spark.createDataFrame([], S.STORE_SCHEMA)
    folders = [f"{place}/objects/part={p}" for p in parts]
    return spark.read.schema(S.STORE_SCHEMA).parquet(*folders).where(F.col("path").isin(paths))

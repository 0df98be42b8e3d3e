"""Reports over the listing and the stored bytes: extensions, balance, reconciliation, copies.

Content is identified by its SHA-256 digest and byte length, computed where the object is read;
grouping then moves 40 bytes per object instead of the object. A content held under a large
share of all keys is a single group key, which the partial (map-side) aggregation reduces to
one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exemeta.functions.paths import class_label, file_extension, has_class
from exemeta.operators.ledger_checks import stored_sizes
from exemeta.operators.selection import list_class_objects


def file_extensions(listing: DataFrame) -> DataFrame:
    """Each distinct listed key with its extension by name alone."""
    return listing.select("path").distinct().select("path", file_extension("path").alias("extension"))


def extension_counts(listing: DataFrame) -> DataFrame:
    """Distinct listed class paths per label and extension."""
    return (
        list_class_objects(listing)
        .groupBy("label", file_extension("path").alias("extension"))
        .agg(F.count(F.lit(1)).alias("paths"))
    )


def class_balance_report(listing: DataFrame, ledger: DataFrame, store: DataFrame) -> DataFrame:
    """Per label: listed, processed, unprocessed and fetchable-unprocessed distinct paths."""
    processed = ledger.select("path").distinct().withColumn("_processed", F.lit(True))
    stored = store.where(has_class("path")).select("path").withColumn("_stored", F.lit(True))
    rows = list_class_objects(listing).join(processed, "path", "left").join(stored, "path", "left")
    counts = rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("_processed").isNotNull()).alias("processed"),
        F.count_if(F.col("_processed").isNull() & F.col("_stored").isNotNull()).alias("fetchable"),
    )
    labels = listing.sparkSession.range(2).select(F.col("id").cast("int").alias("label"))
    return (
        labels.join(counts, "label", "left")
        .na.fill(0, ["listed", "processed", "fetchable"])
        .select(
            "label",
            "listed",
            "processed",
            (F.col("listed") - F.col("processed")).alias("unprocessed"),
            "fetchable",
        )
    )


def listing_store_reconcile(listing: DataFrame, store: DataFrame) -> DataFrame:
    """Keys listed but gone, stored but unlisted, or listed with a size other than the bytes'."""
    listed = listing.groupBy("path").agg(
        F.max("size").alias("listed_size"), F.min("size").alias("_listed_min")
    )
    both = listed.join(stored_sizes(store), "path", "full_outer")
    issue = (
        F.when(F.col("stored_size").isNull(), "listed_only")
        .when(F.col("listed_size").isNull(), "stored_only")
        .when(
            (F.col("listed_size") != F.col("stored_size"))
            | (F.col("_listed_min") != F.col("stored_size")),
            "size_mismatch",
        )
    )
    return both.select("path", issue.alias("issue"), "listed_size", "stored_size").where(
        F.col("issue").isNotNull()
    )


def content_keys(store: DataFrame) -> DataFrame:
    """``path, label, digest, size`` per stored object; the digest is SHA-256 of the content."""
    return store.select(
        "path",
        class_label("path").alias("label"),
        F.sha2(F.col("content"), 256).alias("digest"),
        F.length("content").cast("long").alias("size"),
    )


def content_duplicate_groups(store: DataFrame) -> DataFrame:
    """Contents held under two or more keys, with copies per class and the smallest key."""
    return (
        content_keys(store)
        .groupBy("digest", "size")
        .agg(
            F.min("path").alias("first_path"),
            F.count(F.lit(1)).alias("copies"),
            F.count_if(F.col("label") == 0).alias("clean_copies"),
            F.count_if(F.col("label") == 1).alias("malicious_copies"),
        )
        .where(F.col("copies") >= 2)
        .select("first_path", "copies", "clean_copies", "malicious_copies", "size")
    )


def conflicting_labels_by_content(store: DataFrame) -> DataFrame:
    """Non-empty contents stored under both a clean and a malicious key."""
    keys = content_keys(store.where(has_class("path"))).where(F.col("size") > 0)
    return (
        keys.groupBy("digest", "size")
        .agg(
            F.min(F.when(F.col("label") == 0, F.col("path"))).alias("first_clean_path"),
            F.min(F.when(F.col("label") == 1, F.col("path"))).alias("first_malicious_path"),
            F.count_if(F.col("label") == 0).alias("clean_copies"),
            F.count_if(F.col("label") == 1).alias("malicious_copies"),
        )
        .where((F.col("clean_copies") > 0) & (F.col("malicious_copies") > 0))
        .select(
            "first_clean_path", "first_malicious_path", "clean_copies", "malicious_copies", "size"
        )
    )


def approx_distinct_contents(store: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact object count and a HyperLogLog++ estimate of distinct contents, in one pass.

    The sketch hashes each content's bytes itself (64-bit xxhash), so no digest is computed
    first; at a billion distinct contents, 64-bit collisions are far below the sketch's error.
    """
    return store.agg(
        F.count(F.lit(1)).alias("objects"),
        F.approx_count_distinct(F.col("content"), rsd).alias("distinct_contents"),
    )


def _class_sizes(store: DataFrame) -> DataFrame:
    return store.where(has_class("path")).select(
        class_label("path").alias("label"), F.length("content").cast("long").alias("size")
    )


# Sizes are grouped by their high bits to locate the median: with 20 low bits, a class holds at
# most 2**20 coarse buckets and a bucket at most 2**20 distinct sizes for objects under 1 TiB.
_MEDIAN_BUCKET_BITS = 20


def size_summary_by_class(store: DataFrame) -> DataFrame:
    """Exact size statistics per label; the median is found in two bounded steps.

    Sizes are counted per distinct value (partial aggregation, so a common size costs nothing),
    then per coarse bucket of high bits. A running sum over each label's buckets picks the
    bucket holding the ``ceil(n/2)``-th smallest size, and a running sum over that bucket's
    distinct sizes picks the size. Neither window holds more than ``2**20`` rows, however many
    objects a class has, and no object-level sort happens at all.
    """
    hist = _class_sizes(store).groupBy("label", "size").agg(F.count(F.lit(1)).alias("n"))
    hist = hist.withColumn("_bucket", F.shiftright("size", _MEDIAN_BUCKET_BITS))
    coarse = hist.groupBy("label", "_bucket").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("size") * F.col("n")).alias("bytes"),
        F.min("size").alias("lo"),
        F.max("size").alias("hi"),
    )
    whole = Window.partitionBy("label")
    upto = Window.partitionBy("label").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = (
        coarse.withColumn("_upto", F.sum("n").over(upto))
        .withColumn("objects", F.sum("n").over(whole))
        .withColumn("total_bytes", F.sum("bytes").over(whole))
        .withColumn("min_size", F.min("lo").over(whole))
        .withColumn("max_size", F.max("hi").over(whole))
        .withColumn("_half", F.ceil(F.col("objects") / 2))
    )
    # One row per label: the bucket where the running count first reaches half.
    target = per_bucket.where(
        (F.col("_upto") >= F.col("_half")) & (F.col("_upto") - F.col("n") < F.col("_half"))
    ).select(
        "label",
        "_bucket",
        (F.col("_upto") - F.col("n")).alias("_before"),
        "_half",
        "objects",
        "total_bytes",
        "min_size",
        "max_size",
    )
    inside = Window.partitionBy("label").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    # A null-safe match adds no not-null filter below the histogram, so both of its uses stay
    # the same plan and Spark reads and shuffles the objects once.
    t = F.broadcast(target.withColumnRenamed("label", "_label").withColumnRenamed("_bucket", "_b"))
    fine = (
        hist.join(t, hist["label"].eqNullSafe(t["_label"]) & hist["_bucket"].eqNullSafe(t["_b"]))
        .withColumn("_upto", F.col("_before") + F.sum("n").over(inside))
    )
    return fine.groupBy("label", "objects", "total_bytes", "min_size", "max_size").agg(
        F.min(F.when(F.col("_upto") >= F.col("_half"), F.col("size"))).alias("median_size"),
    ).select(
        "label",
        "objects",
        F.col("total_bytes").cast("long").alias("total_bytes"),
        "min_size",
        "max_size",
        "median_size",
        (F.col("total_bytes") / F.col("objects")).alias("mean_size"),
    )


def approx_size_quantiles(store: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per label, exact count and approximate p50, p90, p99 of sizes, in one pass."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (
        _class_sizes(store)
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("objects"), q.alias("_q"))
        .select(
            "label",
            "objects",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def storage_class_backlog(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Unprocessed listed class files per label and storage class, with their listed bytes.

    Each path counts once, with the storage class and size of its most recent listing row
    (ties by storage class, then size); archived classes must be restored before a fetch.
    """
    latest = (
        listing.where(has_class("path"))
        .groupBy("path")
        .agg(F.max(F.struct("modified", "storage_class", "size")).alias("_l"))
        .join(ledger.select("path"), "path", "left_anti")
    )
    return latest.groupBy(
        class_label("path").alias("label"), F.col("_l.storage_class").alias("storage_class")
    ).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_l.size").cast("long").alias("listed_bytes"),
    )

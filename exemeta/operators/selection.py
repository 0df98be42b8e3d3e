"""Choosing which files a run processes: class listing, skip steps and per-class quotas.

Identity is the key, compared exactly: a changed file under a recorded key counts as recorded,
and a copy under a new key does not. Every step here is a lazy DataFrame transformation; nothing
is collected, so the work list stays distributed however long the listing is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exemeta.functions.paths import class_label, has_class
from exemeta.session import pin

# Up to this quota a ranking window keeps only the first rows of each partition before the
# shuffle (Spark's window group limit); above it ranks come from range partitions instead.
WINDOW_LIMIT_MAX = 1000


def list_class_objects(listing: DataFrame) -> DataFrame:
    """Distinct listed keys under ``0/`` or ``1/``, at any depth, with their label."""
    return (
        listing.where(has_class("path"))
        .select("path")
        .distinct()
        .withColumn("label", class_label("path"))
    )


def class_listing_rows(listing: DataFrame) -> DataFrame:
    """Every listing row of a class key, repeats kept, with its label."""
    return listing.where(has_class("path")).select("path", class_label("path").alias("label"))


def ledger_paths(ledger: DataFrame) -> DataFrame:
    """The recorded paths, one row each, whatever the row's other values."""
    return ledger.select("path").distinct()


def read_processed(ledger: DataFrame) -> DataFrame:
    """Distinct recorded paths with the number of ledger rows holding each."""
    return ledger.groupBy("path").agg(F.count(F.lit(1)).alias("copies"))


def already_processed(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Semi-join: distinct listed class paths that the ledger records."""
    return list_class_objects(listing).join(ledger.select("path"), "path", "left_semi")


def skip_processed(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Anti-join keeping repeats: every listing row of a class path the ledger does not record."""
    return class_listing_rows(listing).join(ledger.select("path"), "path", "left_anti")


def new_paths(listing: DataFrame, ledger: DataFrame, *skip: DataFrame) -> DataFrame:
    """Set difference: distinct listed class paths minus recorded paths (and any ``skip`` paths)."""
    out = list_class_objects(listing).join(ledger.select("path"), "path", "left_anti")
    for extra in skip:
        out = out.join(extra.select("path"), "path", "left_anti")
    return out


def rank_per_label(paths: DataFrame, q: int) -> DataFrame:
    """Keep the ``q`` smallest paths of each label (binary order) with their ``rank`` from 1.

    Small quotas use a ranking window, which Spark trims per partition before the shuffle.
    Large quotas must not send a whole class to one task, so paths are range-partitioned and
    sorted, counted per partition, and ranked by adding the counts of earlier partitions.
    """
    if q < 0:
        raise ValueError(f"quota must be non-negative, got {q}")
    if q == 0:
        return paths.select("path", "label", F.lit(0).alias("rank")).limit(0)
    if q <= WINDOW_LIMIT_MAX:
        w = Window.partitionBy("label").orderBy("path")
        return (
            paths.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= q)
            .select("path", "label", "rank")
        )
    return _rank_by_ranges(paths, q)


def _rank_by_ranges(paths: DataFrame, q: int) -> DataFrame:
    ordered = (
        paths.select("path", "label")
        .repartitionByRange("label", "path")
        .sortWithinPartitions("label", "path")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    # Pin partitions and sequence numbers so both uses below see the same rows.
    ordered = pin(ordered)
    counts = ordered.groupBy("_part", "label").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy("label").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per partition and label: its size is bounded by the partition count.
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    offsets = offsets.where(F.col("_before") < q)
    return (
        ordered.join(F.broadcast(offsets), ["_part", "label"])
        .withColumn("rank", (F.col("_seq") - F.col("_first") + F.col("_before") + 1).cast("int"))
        .where(F.col("rank") <= q)
        .select("path", "label", "rank")
    )


def limit_per_class(listing: DataFrame, q: int = 5) -> DataFrame:
    """The ``q`` smallest distinct listed paths of each class, ignoring the ledger."""
    return rank_per_label(list_class_objects(listing), q)


def quota(n: int | None) -> int:
    """Files per class for a run asking for ``n`` files; negative ``n`` is rejected."""
    if n is None:
        raise ValueError("n is required")
    if n < 0:
        raise ValueError(f"n must be non-negative, got {n}")
    return n // 2


def select_balanced(
    listing: DataFrame, ledger: DataFrame, n: int = 10, *skip: DataFrame
) -> DataFrame:
    """The paths the next run would take: up to ``n // 2`` unprocessed paths per class, ranked.

    A short class is not topped up from the other. ``skip`` tables (for example quarantined
    keys) are skipped as if recorded.
    """
    return rank_per_label(new_paths(listing, ledger, *skip), quota(n))


def sample_unprocessed(
    listing: DataFrame, ledger: DataFrame, k: int = 100, seed: int = 0
) -> DataFrame:
    """A uniform sample without replacement of ``min(k, candidates)`` unprocessed paths per class.

    Each candidate gets a seeded hash of its path as a random key, and the ``k`` smallest keys
    per class are kept: every ``k``-subset is equally likely, and the same seed and input give
    the same sample wherever the rows sit.
    """
    if k < 0:
        raise ValueError(f"k must be non-negative, got {k}")
    keyed = new_paths(listing, ledger).withColumn(
        "_key", F.lpad(F.hex(F.xxhash64(F.lit(int(seed)), F.col("path"))), 16, "0")
    )
    if k == 0:
        return keyed.select("path", "label").limit(0)
    w = Window.partitionBy("label").orderBy("_key", "path")
    if k <= WINDOW_LIMIT_MAX:
        return (
            keyed.withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= k)
            .select("path", "label")
        )
    ranked = _rank_by_ranges(
        keyed.select(F.concat("_key", "path").alias("path"), "label"),
        k,
    )
    return ranked.select(F.expr("substring(path, 17)").alias("path"), "label")

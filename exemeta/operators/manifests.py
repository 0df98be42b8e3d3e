"""Uploaded manifests: turning raw lines into work lists and checking them before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exemeta.functions.paths import has_class, trim_line


def manifest_lines(manifests: DataFrame) -> DataFrame:
    """``manifest_id, line_no, path``: each line trimmed of spaces, tabs, CR and LF; NULL if blank."""
    return manifests.select("manifest_id", "line_no", trim_line("line").alias("path"))


def manifest_paths(manifests: DataFrame) -> DataFrame:
    """One row per manifest and distinct non-blank path, with its first line and line count."""
    return (
        manifest_lines(manifests)
        .where(F.col("path").isNotNull())
        .groupBy("manifest_id", "path")
        .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("lines"))
    )


def manifest_validation(manifests: DataFrame, store: DataFrame) -> DataFrame:
    """Each manifest line with the first reason it would not yield a file, or ``ok``."""
    lines = manifest_lines(manifests)
    firsts = manifest_paths(manifests).select("manifest_id", "path", "first_line")
    stored = store.select("path").withColumn("_stored", F.lit(True))
    rows = lines.join(firsts, ["manifest_id", "path"], "left").join(stored, "path", "left")
    issue = (
        F.when(F.col("path").isNull(), "blank")
        .when(F.col("line_no") > F.col("first_line"), "repeat")
        .when(F.col("_stored").isNull(), "not_stored")
        .when(~has_class("path"), "no_class")
        .otherwise("ok")
    )
    return rows.select("manifest_id", "line_no", "path", issue.alias("issue"))


def manifest_summary(manifests: DataFrame, store: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per manifest: lines, blank lines, distinct paths, and how many are stored or recorded."""
    lines = manifest_lines(manifests).groupBy("manifest_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("path").isNull()).alias("blank")
    )
    stored = store.select("path").withColumn("_stored", F.lit(True))
    processed = ledger.select("path").distinct().withColumn("_processed", F.lit(True))
    paths = (
        manifest_paths(manifests)
        .join(stored, "path", "left")
        .join(processed, "path", "left")
        .groupBy("manifest_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_paths"),
            F.count_if(F.col("_stored").isNotNull()).alias("stored"),
            F.count_if(F.col("_processed").isNotNull()).alias("processed"),
        )
    )
    return (
        lines.join(paths, "manifest_id", "left")
        .na.fill(0, ["distinct_paths", "stored", "processed"])
        .select("manifest_id", "lines", "blank", "distinct_paths", "stored", "processed")
    )

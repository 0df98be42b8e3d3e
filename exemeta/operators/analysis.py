"""Fetching and decoding objects into metadata rows.

Bytes never cross a shuffle. Whole-collection jobs decode the store where it is read and join
only the resulting metadata to the listing. Jobs with a bounded selection broadcast the
selection into the store scan, so only the chosen objects are decoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exemeta import schema as S
from exemeta.functions import pe as P
from exemeta.functions.paths import class_label, has_class
from exemeta.operators.selection import list_class_objects

# Largest selection (in rows) that is broadcast into the store scan; larger ones join metadata.
BROADCAST_SELECTION_ROWS = 2_000_000


Extractor = Callable[[Column], Column]
Reader = Callable[[DataFrame], DataFrame]


def decode_objects(
    objects: DataFrame, extractor: Extractor = P.decode_pe, failure: Column | None = None, kept: list[Column] | None = None
) -> DataFrame:
    """``path, content`` to ``path, status, size`` and the four PE fields; content is dropped.

    ``failure`` is the status of rows whose content could not be read, and null for the others. ``kept`` are further
    named columns to take from ``objects``.

    The native header test decides the status, and only ``ok`` contents go to ``extractor``,
    a ``Column -> Column`` function giving a struct shaped like ``PE_TYPE`` (the built-in
    decoder by default).
    """
    status = P.header_status("content")
    if failure is not None:
        status = F.coalesce(failure, status)
    decoded = objects.select(
        "path",
        status.alias("status"),
        F.length("content").cast("long").alias("size"),
        extractor(F.when(status == S.OK, F.col("content"))).alias("_pe"),
        F.struct(*(kept or [F.lit(None).alias("_none")])).alias("_kept"),
    )
    pe = F.col("_pe")
    return decoded.select(
        "path",
        "status",
        "size",
        P.file_type(pe).alias("file_type"),
        P.architecture(pe).alias("architecture"),
        P.num_imports(pe).alias("num_imports"),
        P.num_exports(pe).alias("num_exports"),
        *(["_kept.*"] if kept else []),
    )


def key_ranges(paths: DataFrame) -> Column:
    """A filter on ``path``: per label, the closed range from its smallest to its largest path.

    A run takes the smallest unrecorded keys of each class, so each class's selection sits in
    one narrow key range. Pushed to a Parquet scan, the ranges let it skip every row group whose
    keys lie outside them, which for a store written in key order means reading little more
    than the selected objects. Only one pair of range ends per label reaches the driver.
    """
    ends = (
        paths.where(F.col("path").isNotNull())
        .groupBy("label")
        .agg(F.min("path").alias("lo"), F.max("path").alias("hi"))
        .collect()
    )
    cond = F.lit(False)
    for row in ends:
        cond = cond | F.col("path").between(F.lit(row["lo"]), F.lit(row["hi"]))
    return cond


def analyze_paths(
    paths: DataFrame,
    store: DataFrame,
    max_rows: int | None = None,
    class_only: bool = True,
    extractor: Extractor = P.decode_pe,
) -> DataFrame:
    """One analyzed row per row of ``paths`` (``path, label``), ``not_found`` when not stored.

    ``max_rows`` is a proven upper bound on the rows of ``paths``. Up to
    ``BROADCAST_SELECTION_ROWS`` the store scan is narrowed to each label's key range and
    the selection is broadcast into it; ``paths`` should then be materialized, since it is
    read twice. Otherwise (or when the bound is unknown) every stored object that could match
    is decoded in place and only metadata is joined. ``class_only`` says every path has a
    class, which lets the scan skip the rest.
    """
    objects = store.select("path", "content")
    if max_rows is not None and max_rows <= BROADCAST_SELECTION_ROWS:
        objects = objects.where(key_ranges(paths)).join(
            F.broadcast(paths.select("path").distinct()), "path"
        )
    elif class_only:
        objects = objects.where(has_class("path"))
    found = decode_objects(objects, extractor)
    return paths.join(found, "path", "left").select(
        "path",
        "label",
        F.coalesce("status", F.lit(S.NOT_FOUND)).alias("status"),
        "size",
        "file_type",
        "architecture",
        "num_imports",
        "num_exports",
    )


def analyze_fetched(paths: DataFrame, read: Reader, extractor: Extractor = P.decode_pe) -> DataFrame:
    """One analyzed row per distinct path of ``paths``, reading no object that is not named there.

    ``read`` maps a ``path`` column to ``path, content, status``, as ``objectstore.fetch_objects``
    does. Its ``not_found`` and ``fetch_error`` rows keep that status and have null values.
    """
    failed = F.when(F.col("status").isin(S.NOT_FOUND, S.FETCH_ERROR), F.col("status"))
    found = decode_objects(read(paths.select("path").distinct()), extractor, failed)
    return found.withColumn("label", class_label("path")).select(*S.ANALYZED_COLUMNS)


def analyze_collection(listing: DataFrame, store: DataFrame) -> DataFrame:
    """Every distinct listed class path with label, status, size and the four PE fields."""
    return analyze_paths(list_class_objects(listing), store)


def fetch_objects(listing: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct listed class paths with ``fetched``, ``empty`` or ``not_found`` and the byte length.

    Only lengths leave the scan; the listing's own size is not used.
    """
    sizes = store.where(has_class("path")).select(
        "path", F.length("content").cast("long").alias("size")
    )
    return list_class_objects(listing).join(sizes, "path", "left").select(
        "path",
        "label",
        F.when(F.col("size").isNull(), S.NOT_FOUND)
        .when(F.col("size") == 0, S.EMPTY)
        .otherwise(S.FETCHED)
        .alias("status"),
        "size",
    )


def status_breakdown(listing: DataFrame, store: DataFrame) -> DataFrame:
    """Per class and status, how many distinct listed files there are; JVM only, no decoding."""
    stored = store.where(has_class("path")).select(
        "path",
        P.header_status("content").alias("status"),
        F.length("content").cast("long").alias("size"),
    )
    return (
        list_class_objects(listing)
        .join(stored, "path", "left")
        .groupBy("label", F.coalesce("status", F.lit(S.NOT_FOUND)).alias("status"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"),
        )
    )


def decoded_store(store: DataFrame, class_only: bool = False) -> DataFrame:
    """Stored objects with ``label``, native ``status`` and the decoded struct ``pe`` (ok only)."""
    objects = store.where(has_class("path")) if class_only else store
    status = P.header_status("content")
    return objects.select(
        "path",
        class_label("path").alias("label"),
        status.alias("status"),
        F.length("content").cast("long").alias("size"),
        P.decode_pe(F.when(status == S.OK, F.col("content"))).alias("pe"),
    )


def class_images(store: DataFrame) -> DataFrame:
    """Decoded ``ok`` images under either class prefix: ``path, label, size, pe``."""
    return decoded_store(store, class_only=True).where(F.col("status") == S.OK).drop("status")


def ok_images(store: DataFrame) -> DataFrame:
    """Decoded ``ok`` images under any prefix: ``path, label, size, pe``."""
    return decoded_store(store).where(F.col("status") == S.OK).drop("status")


def class_symbol_images(store: DataFrame) -> DataFrame:
    """``ok`` class images with, per import descriptor, the library and its symbol names."""
    objects = store.where(has_class("path"))
    status = P.header_status("content")
    return (
        objects.select(
            "path",
            class_label("path").alias("label"),
            status.alias("status"),
            P.decode_pe_symbols(F.when(status == S.OK, F.col("content"))).alias("sym"),
        )
        .where(F.col("status") == S.OK)
        .select("path", "label", F.col("sym.imports").alias("imports"))
    )


def decode_headers(store: DataFrame) -> DataFrame:
    """Raw header fields of every stored object, whatever its prefix; NULL unless ``ok``."""
    pe = F.col("pe")
    ok = F.col("status") == S.OK
    return decoded_store(store).select(
        "path",
        "status",
        F.when(ok, pe["machine"]).alias("machine"),
        F.when(ok, pe["magic"]).alias("magic"),
        F.when(ok, pe["characteristics"]).alias("characteristics"),
        F.when(ok, pe["subsystem"]).alias("subsystem"),
        F.when(ok, pe["num_sections"]).alias("num_sections"),
        F.when(ok, pe["section_names"]).alias("section_names"),
        P.num_libraries(pe).alias("num_libraries"),
        P.num_imports(pe).alias("num_imports"),
        P.num_exports(pe).alias("num_exports"),
        P.is_driver(pe).alias("is_driver"),
    )

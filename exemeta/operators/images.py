"""Reports over decoded images: machines, drivers, sections, imports, exports and profiles.

Each report decodes the store once, then reduces the decoded structs with native expressions
and one aggregation. Per-label totals ride along as a NULL key in the same aggregation, so no
report decodes twice or joins back to the images.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exemeta import schema as S
from exemeta.functions import pe as P
from exemeta.functions.paths import file_extension, file_name_key, lower_ascii
from exemeta.operators.analysis import class_images, class_symbol_images, ok_images
from exemeta.session import pin


def _with_label_total(agg: DataFrame, key: str, count_col: str) -> DataFrame:
    """Split rows with a NULL ``key`` (the per-label totals) off as a ``label_images`` column.

    The totals are one row per label, broadcast back onto the other rows; both sides read the
    same aggregation, whose shuffle Spark reuses, so nothing upstream runs twice and no window
    gathers a whole label into one task.
    """
    marked = F.col("_is_total")
    totals = agg.where(marked).select("label", F.col(count_col).alias("label_images"))
    return agg.where(~marked).join(F.broadcast(totals), "label").drop("_is_total")


def _total_marker(key: str) -> Column:
    """Aggregate flag of the NULL-key total rows; a filter on it cannot move below the shuffle."""
    return F.max(F.col(key).isNull()).alias("_is_total")


def architecture_by_machine(store: DataFrame) -> DataFrame:
    """Decoded class images per label and raw machine value, with the stored architecture."""
    pe = F.col("pe")
    return (
        class_images(store)
        .groupBy("label", pe["machine"].alias("machine"))
        .agg(F.count(F.lit(1)).alias("images"))
        .select(
            "label",
            "machine",
            F.when(F.col("machine") == P.MACHINE_I386, "x32").otherwise("x64").alias("architecture"),
            "images",
        )
    )


def driver_images(store: DataFrame) -> DataFrame:
    """Class images that count as kernel drivers, with which test made them drivers."""
    pe = F.col("pe")
    return (
        class_images(store)
        .select(
            "path",
            "label",
            P.driver_by_import(pe).alias("by_import"),
            P.driver_by_section(pe).alias("by_section"),
            P.is_driver(pe).alias("_driver"),
            P.file_type(pe).alias("file_type"),
        )
        .where(F.col("_driver"))
        .drop("_driver")
    )


def section_name_frequency(store: DataFrame) -> DataFrame:
    """Per label and section name, the images carrying it and their share of the label."""
    names = F.array_distinct(F.col("pe")["section_names"])
    exploded = class_images(store).select(
        "label", F.explode(F.concat(F.array(F.lit(None).cast("string")), names)).alias("section_name")
    )
    agg = exploded.groupBy("label", "section_name").agg(
        F.count(F.lit(1)).alias("images"), _total_marker("section_name")
    )
    return _with_label_total(agg, "section_name", "images").select(
        "label",
        "section_name",
        "images",
        (F.col("images") / F.col("label_images")).alias("share"),
    )


def ordinal_import_share(store: DataFrame) -> DataFrame:
    """Per label, the images importing at least one symbol by ordinal, and their share."""
    return (
        class_images(store)
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("images"),
            F.count_if(P.has_ordinal_import(F.col("pe"))).alias("with_ordinal"),
        )
        .withColumn("share", F.col("with_ordinal") / F.col("images"))
    )


def _library_symbols(pe: Column) -> Column:
    """Per image: one struct per distinct library (ASCII lower-cased) with its summed entries."""
    libs = F.array_distinct(P.library_names(pe))
    return F.transform(
        libs,
        lambda lib: F.struct(
            lib.alias("library"),
            F.aggregate(
                F.filter(pe["imports"], lambda x: lower_ascii(x["library"]) == lib),
                F.lit(0).cast("long"),
                lambda acc, x: acc + x["entries"],
            ).alias("symbols"),
        ),
    )


def _usage_with_totals(store: DataFrame) -> DataFrame:
    total_marker = F.array(
        F.struct(F.lit(None).cast("string").alias("library"), F.lit(0).cast("long").alias("symbols"))
    )
    exploded = class_images(store).select(
        "label", F.explode(F.concat(total_marker, _library_symbols(F.col("pe")))).alias("u")
    )
    agg = exploded.groupBy("label", F.col("u.library").alias("library")).agg(
        F.count(F.lit(1)).alias("images"),
        F.sum("u.symbols").alias("symbols"),
        F.max(F.col("u.library").isNull()).alias("_is_total"),
    )
    return _with_label_total(agg, "library", "images")


def import_library_usage(store: DataFrame) -> DataFrame:
    """Per label and library: images importing it and the symbols they take from it."""
    exploded = class_images(store).select("label", F.explode(_library_symbols(F.col("pe"))).alias("u"))
    return exploded.groupBy("label", F.col("u.library").alias("library")).agg(
        F.count(F.lit(1)).alias("images"), F.sum("u.symbols").alias("symbols")
    )


def top_libraries_per_class(store: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` libraries imported by the most images of each label, with their share."""
    usage = _usage_with_totals(store)
    w = Window.partitionBy("label").orderBy(F.col("images").desc(), F.col("library"))
    return (
        usage.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "label",
            "rank",
            "library",
            "images",
            (F.col("images") / F.col("label_images")).alias("share"),
        )
    )


def approx_top_libraries(
    store: DataFrame,
    min_share: float = 0.05,
    report_share: float = 0.045,
) -> DataFrame:
    """Heavy hitters: libraries imported by at least ``min_share`` of a label's images.

    One pass with a bounded-memory frequent-items sketch per label; each image contributes
    each distinct library once. Libraries whose estimated share reaches ``report_share`` (just
    under ``min_share``, to absorb the sketch's error) are reported. An image imports many
    libraries, so up to (libraries per image) / ``report_share`` libraries can qualify; the sketch
    returns that many, by the measured mean of each label, and tracks ten times as many items.
    """
    libs = F.array_distinct(P.library_names(F.col("pe")))
    per_image = pin(class_images(store).select("label", libs.alias("libs")))
    means = per_image.groupBy("label").agg(F.avg(F.size("libs")).alias("n")).agg(F.max("n")).first()
    # One item more marks the images themselves.
    k = math.ceil((means[0] or 0) / report_share) + 1
    tracked = max(10 * k, 20_000)
    exploded = per_image.select(
        "label",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), "libs")).alias("library"),
    )
    sketch = exploded.groupBy("label").agg(
        F.count_if(F.col("library").isNull()).alias("images"),
        F.expr(f"approx_top_k(library, {k}, {tracked})").alias("top"),
    )
    return (
        sketch.select("label", "images", F.explode("top").alias("t"))
        .select(
            "label",
            F.col("t.item").alias("library"),
            (F.col("t.count") / F.col("images")).alias("share"),
        )
        .where(F.col("library").isNotNull() & (F.col("share") >= report_share))
    )


def approx_distinct_symbols(store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per label, exact image count and estimated distinct (library, symbol) pairs (HyperLogLog++)."""
    pairs = F.flatten(
        F.transform(
            F.col("imports"),
            lambda lib: F.transform(
                lib["symbols"],
                lambda s: F.concat(lower_ascii(lib["library"]), F.lit("\u0000"), s),
            ),
        )
    )
    exploded = class_symbol_images(store).select("label", F.posexplode_outer(pairs).alias("pos", "pair"))
    return exploded.groupBy("label").agg(
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("images"),
        F.approx_count_distinct("pair", rsd).alias("distinct_symbols"),
    )


def import_count_histogram(store: DataFrame) -> DataFrame:
    """Per label, images by imported-symbol count in decade buckets."""
    n = P.num_imports(F.col("pe"))
    bucket = (
        F.when(n == 0, "0")
        .when(n < 10, "1-9")
        .when(n < 100, "10-99")
        .when(n < 1000, "100-999")
        .otherwise("1000+")
    )
    return class_images(store).groupBy("label", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("images")
    )


def import_profile_groups(store: DataFrame) -> DataFrame:
    """Images grouped by their exact sorted set of imported libraries, split by label."""
    profile = F.array_sort(F.array_distinct(P.library_names(F.col("pe"))))
    return class_images(store).groupBy(profile.alias("libraries")).agg(
        F.count(F.lit(1)).alias("images"),
        F.count_if(F.col("label") == 0).alias("clean"),
        F.count_if(F.col("label") == 1).alias("malicious"),
    )


def export_heavy_files(store: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` images (any prefix) with the most exports; ties by path. Top-k per partition."""
    images = ok_images(store).select(
        "path",
        "label",
        P.num_exports(F.col("pe")).alias("num_exports"),
        P.file_type(F.col("pe")).alias("file_type"),
    )
    order = [F.col("num_exports").desc(), F.col("path")]
    top = images.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "path",
        "label",
        "num_exports",
        "file_type",
    )


def extension_type_mismatch(store: DataFrame) -> DataFrame:
    """Images whose name says exe or dll while their headers say otherwise."""
    images = ok_images(store).select(
        "path",
        "label",
        file_extension("path").alias("extension"),
        P.file_type(F.col("pe")).alias("file_type"),
    )
    ext, ft = F.col("extension"), F.col("file_type")
    return images.where(
        ((ext == "exe") & ~F.coalesce(ft == "exe", F.lit(False)))
        | ((ext == "dll") & ~F.coalesce(ft == "dll", F.lit(False)))
    )


def dependency_edges(store: DataFrame) -> DataFrame:
    """Edges from file names to the libraries they import, with the images supporting each."""
    per_image = ok_images(store).select(
        file_name_key("path").alias("name"),
        F.explode(F.array_distinct(P.library_names(F.col("pe")))).alias("library"),
    )
    return per_image.where(F.col("library").isNotNull()).groupBy("name", "library").agg(
        F.count(F.lit(1)).alias("images")
    )


def clean_importing_malicious_names(store: DataFrame) -> DataFrame:
    """Clean images importing a library named like a file in the malicious class."""
    clean = (
        class_images(store)
        .where(F.col("label") == 0)
        .select("path", F.explode(F.array_distinct(P.library_names(F.col("pe")))).alias("library"))
    )
    malicious_names = (
        store.where(F.col("path").startswith("1/"))
        .select(file_name_key("path").alias("library"))
        .groupBy("library")
        .agg(F.count(F.lit(1)).alias("malicious_files"))
    )
    return clean.join(malicious_names, "library").select("path", "library", "malicious_files")


def section_entropy(store: DataFrame) -> DataFrame:
    """Every section of every stored image with the entropy of its bytes, high for packed or encrypted code."""
    images = store.where(P.header_status("content") == S.OK)
    return images.select("path", F.inline(P.section_entropies("content")))


def file_fingerprints(store: DataFrame) -> DataFrame:
    """Digests of every stored file and of its import list, to look samples up and spot rebuilt variants.

    ``variants`` counts the distinct contents that import the same symbols in the same order.
    """
    rows = pin(store.select("path", F.md5("content").alias("md5"), F.sha2("content", 256).alias("sha256"),
                            P.import_hash("content").alias("import_hash")))
    named = rows.where("import_hash IS NOT NULL")
    variants = named.select("import_hash", "sha256").distinct().groupBy("import_hash").agg(F.count("*").alias("variants"))
    # Files without imports share a null key, so they stay out of the join.
    found = named.join(variants, "import_hash").select(*rows.columns, "variants")
    return found.unionByName(rows.where("import_hash IS NULL").withColumn("variants", F.lit(None).cast("long")))


def decode_linked_images(images: DataFrame) -> DataFrame:
    """Images with their imports kept apart: from descriptors, delay-loaded and bound, and forwarded exports.

    Only the first kind counts as ``num_imports`` and makes a driver. Fields are null unless ``status`` is ``ok``.
    """
    pe = F.col("pe")
    ok = F.col("status") == S.OK

    def names(imports: Column) -> Column:
        return F.transform(imports, lambda lib: lib["library"])

    delayed = F.aggregate(pe["delay_imports"], F.lit(0), lambda n, lib: n + lib["entries"])
    return images.select("image_id", P.decode_linkage("content").alias("pe")).select(
        "image_id", "pe", F.col("pe.status").alias("status")).select(
        "image_id",
        "status",
        P.file_type(pe).alias("file_type"),
        P.architecture(pe).alias("architecture"),
        P.num_imports(pe).alias("num_imports"),
        P.num_exports(pe).alias("num_exports"),
        F.when(ok, names(pe["imports"])).alias("libraries"),
        F.when(ok, names(pe["delay_imports"])).alias("delay_libraries"),
        F.when(ok, delayed).alias("num_delay_imports"),
        F.when(ok, pe["bound_libraries"]).alias("bound_libraries"),
        F.when(ok, pe["num_forwarded"]).alias("num_forwarded"),
    )


def resolve_imports(store: DataFrame) -> DataFrame:
    """Per image and imported library that the store holds: imported symbols, and those no copy of it exports.

    A missing symbol points to a swapped or outdated library. A library is known by its file name, ASCII case
    ignored, and may have several providers, the image itself included. Symbols are names, or ordinals as ``#n``.
    """
    images = pin(store.where(P.header_status("content") == S.OK).select(
        "path", file_name_key("path").alias("name"), P.decode_exports("content").alias("exported"),
        P.decode_pe_symbols("content").alias("sym")))
    providers = images.groupBy(F.col("name").alias("library")).agg(F.count("*").alias("providers"))
    wanted = (images.select("path", F.explode("sym.imports").alias("i"))
              .select("path", lower_ascii("i.library").alias("library"), F.col("i.symbols").alias("symbols"))
              .join(providers, "library"))
    # One row per library and symbol on either side, so that a popular library's exports spread by symbol.
    symbols = wanted.select("path", "library", F.explode("symbols").alias("symbol")).where("symbol IS NOT NULL").distinct()
    exported = images.select(F.col("name").alias("library"), F.explode("exported").alias("symbol")).distinct()
    counts = symbols.join(exported.withColumn("found", F.lit(1)), ["library", "symbol"], "left").groupBy("path", "library").agg(
        F.count("*").alias("symbols"), F.count_if(F.col("found").isNull()).alias("missing"))
    pairs = wanted.select("path", "library", "providers").distinct()
    return pairs.join(counts, ["path", "library"], "left").fillna(0, ["symbols", "missing"])

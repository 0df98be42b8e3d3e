"""Entry points: one function per job, each taking a session and the folder holding the tables.

Every function reads the collection's tables from ``folder`` (``<table>.parquet``) and returns a
lazy DataFrame; nothing is collected. Jobs that write the ledger take the ledger's own location
as well (see :mod:`exemeta.plans`), so a run never writes next to its inputs by accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exemeta.operators import analysis, collection, dataset, images, learning, ledger_checks, manifests
from exemeta.operators import selection
from exemeta.session import new_work_dir, tune
from exemeta.sources import packed
from exemeta.sources.tables import Collection
from exemeta.streaming import events, jobs as streams


def _c(spark: SparkSession, folder: str) -> Collection:
    return Collection(tune(spark), folder)


# -- selection ------------------------------------------------------------------------------


def list_class_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed key under the clean or malicious prefix, labelled, repeats removed."""
    return selection.list_class_objects(_c(spark, folder).listing())


def read_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded paths with their number of ledger rows; a missing ledger reads as empty."""
    return selection.read_processed(_c(spark, folder).ledger())


def already_processed(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    return selection.already_processed(c.listing(), c.ledger())


def skip_processed(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    return selection.skip_processed(c.listing(), c.ledger())


def new_paths(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    return selection.new_paths(c.listing(), c.ledger())


def limit_per_class(spark: SparkSession, folder: str, q: int = 5) -> DataFrame:
    return selection.limit_per_class(_c(spark, folder).listing(), q)


def select_balanced(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    c = _c(spark, folder)
    return selection.select_balanced(c.listing(), c.ledger(), n)


def sample_unprocessed(spark: SparkSession, folder: str, k: int = 100, seed: int = 0) -> DataFrame:
    c = _c(spark, folder)
    return selection.sample_unprocessed(c.listing(), c.ledger(), k, seed)


def bloom_skip_processed(spark: SparkSession, folder: str, fpp: float = 0.001) -> DataFrame:
    from exemeta.operators.membership import bloom_skip_processed as skip

    c = _c(spark, folder)
    return skip(c.listing(), c.ledger(), fpp)


# -- fetching and decoding ------------------------------------------------------------------


def fetch_objects(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    return analysis.fetch_objects(c.listing(), c.store())


def analyze_collection(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    return analysis.analyze_collection(c.listing(), c.store())


def decode_headers(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.decode_headers(_c(spark, folder).store())


def status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    return analysis.status_breakdown(c.listing(), c.store())


# -- listing and content reports -----------------------------------------------------------


def file_extension(spark: SparkSession, folder: str) -> DataFrame:
    return collection.file_extensions(_c(spark, folder).listing())


def extension_counts(spark: SparkSession, folder: str) -> DataFrame:
    return collection.extension_counts(_c(spark, folder).listing())


def class_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    return collection.class_balance_report(c.listing(), c.ledger(), c.store())


def listing_store_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    return collection.listing_store_reconcile(c.listing(), c.store())


def content_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return collection.content_duplicate_groups(_c(spark, folder).store())


def conflicting_labels_by_content(spark: SparkSession, folder: str) -> DataFrame:
    return collection.conflicting_labels_by_content(_c(spark, folder).store())


def approx_distinct_contents(spark: SparkSession, folder: str) -> DataFrame:
    return collection.approx_distinct_contents(_c(spark, folder).store())


def size_summary_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return collection.size_summary_by_class(_c(spark, folder).store())


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return collection.approx_size_quantiles(_c(spark, folder).store())


# -- image reports ----------------------------------------------------------------------------


def architecture_by_machine(spark: SparkSession, folder: str) -> DataFrame:
    return images.architecture_by_machine(_c(spark, folder).store())


def driver_images(spark: SparkSession, folder: str) -> DataFrame:
    return images.driver_images(_c(spark, folder).store())


def section_name_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return images.section_name_frequency(_c(spark, folder).store())


def section_entropy(spark: SparkSession, folder: str) -> DataFrame:
    return images.section_entropy(_c(spark, folder).store())


def file_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return images.file_fingerprints(_c(spark, folder).store())


def decode_real_images(spark: SparkSession, folder: str) -> DataFrame:
    return images.decode_linked_images(_c(spark, folder).linked_images())


def resolve_imports(spark: SparkSession, folder: str) -> DataFrame:
    return images.resolve_imports(_c(spark, folder).store())


def ordinal_import_share(spark: SparkSession, folder: str) -> DataFrame:
    return images.ordinal_import_share(_c(spark, folder).store())


def import_library_usage(spark: SparkSession, folder: str) -> DataFrame:
    return images.import_library_usage(_c(spark, folder).store())


def top_libraries_per_class(spark: SparkSession, folder: str) -> DataFrame:
    return images.top_libraries_per_class(_c(spark, folder).store())


def approx_top_libraries(spark: SparkSession, folder: str) -> DataFrame:
    return images.approx_top_libraries(_c(spark, folder).store())


def approx_distinct_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return images.approx_distinct_symbols(_c(spark, folder).store())


def import_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return images.import_count_histogram(_c(spark, folder).store())


def import_profile_groups(spark: SparkSession, folder: str) -> DataFrame:
    return images.import_profile_groups(_c(spark, folder).store())


def export_heavy_files(spark: SparkSession, folder: str) -> DataFrame:
    return images.export_heavy_files(_c(spark, folder).store())


def extension_type_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return images.extension_type_mismatch(_c(spark, folder).store())


def dependency_edges(spark: SparkSession, folder: str) -> DataFrame:
    return images.dependency_edges(_c(spark, folder).store())


def dependency_closure(spark: SparkSession, folder: str) -> DataFrame:
    from exemeta.operators.graph import dependency_closure as closure

    return closure(images.dependency_edges(_c(spark, folder).store()))


def clean_importing_malicious_names(spark: SparkSession, folder: str) -> DataFrame:
    return images.clean_importing_malicious_names(_c(spark, folder).store())


# -- ledger checks ----------------------------------------------------------------------------


def validate_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_checks.validate_ledger(_c(spark, folder).ledger())


def duplicate_ledger_paths(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_checks.duplicate_ledger_paths(_c(spark, folder).ledger())


def stale_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    return ledger_checks.stale_ledger_rows(c.ledger(), c.store())


def orphan_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    return ledger_checks.orphan_ledger_rows(c.ledger(), c.store())


def ledger_value_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows whose unchanged-size file now decodes to different PE fields."""
    c = _c(spark, folder)
    return ledger_checks.ledger_value_mismatch(c.ledger(), c.store())


def storage_class_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Unprocessed listed class files per label and storage class."""
    c = _c(spark, folder)
    return collection.storage_class_backlog(c.listing(), c.ledger())


def ledger_profile_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_checks.ledger_profile_by_class(_c(spark, folder).ledger())


def quarantine_unfetchable(
    spark: SparkSession, folder: str, quarantine_path: str | None = None
) -> DataFrame:
    """Write the unprocessed listed class keys that have no object to a quarantine table."""
    from exemeta.plans.ingest import quarantine_unfetchable as quarantine

    c = _c(spark, folder)
    target = quarantine_path or new_work_dir(spark, "quarantine")
    return quarantine(c.listing(), c.store(), c.ledger(), target)


# -- manifests --------------------------------------------------------------------------------


def manifest_paths(spark: SparkSession, folder: str) -> DataFrame:
    return manifests.manifest_paths(_c(spark, folder).manifests())


def manifest_validation(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    return manifests.manifest_validation(c.manifests(), c.store())


def manifest_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    return manifests.manifest_summary(c.manifests(), c.store(), c.ledger())


# -- change notifications -------------------------------------------------------------------


def path_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    return events.path_version_counts(_c(spark, folder).events())


def object_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return events.object_version_history(_c(spark, folder).events())


def daily_class_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return events.daily_class_inventory(_c(spark, folder).events())


def approx_daily_active_paths(spark: SparkSession, folder: str) -> DataFrame:
    return events.approx_daily_active_paths(_c(spark, folder).events())


def event_store_drift(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    return events.event_store_drift(c.events(), c.store())


def stream_dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Run the deduplication stream over the notification table; return its whole output."""
    c = _c(spark, folder)
    work = new_work_dir(spark, "dedupe-events")
    streams.dedupe_events_stream(spark, c.stream_path("object_events"), work, f"{work}/_checkpoint")
    return streams.read_deduped(spark, work)


def stream_late_events(spark: SparkSession, folder: str, lateness_bound: str = "1 hour") -> DataFrame:
    """Run the deduplication stream and return its side output of late deliveries."""
    c = _c(spark, folder)
    work = new_work_dir(spark, "late-events")
    streams.dedupe_events_stream(
        spark, c.stream_path("object_events"), work, f"{work}/_checkpoint", lateness_bound
    )
    return streams.read_late(spark, work)


def stream_current_objects(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    work = new_work_dir(spark, "current-objects")
    streams.latest_changes_stream(spark, c.stream_path("object_events"), f"{work}/latest", f"{work}/_checkpoint")
    return streams.read_current_objects(spark, f"{work}/latest")


def stream_hourly_changes(
    spark: SparkSession, folder: str, lateness_bound: str = "1 hour"
) -> DataFrame:
    """Deduplicate the notifications as a stream, then count changes per hour as a second stream."""
    c = _c(spark, folder)
    work = new_work_dir(spark, "hourly-changes")
    streams.dedupe_events_stream(
        spark, c.stream_path("object_events"), work, f"{work}/_dedupe_checkpoint", lateness_bound
    )
    streams.hourly_changes_stream(
        spark, work, f"{work}/hourly", f"{work}/_hourly_checkpoint", lateness_bound
    )
    return streams.read_hourly_changes(
        spark, f"{work}/hourly", streams.read_deduped(spark, work), lateness_bound
    )


# -- datasets ---------------------------------------------------------------------------------


def build_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the training set under the session's working folder."""
    return dataset.build_training_set(_c(spark, folder).store(), new_work_dir(spark, "training-set"))


def pack_store_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the store in key order under the working folder and return the copy's index.

    The outermost objects are looked up in the copy first, so that an unreadable one is never handed on.
    """
    place = new_work_dir(spark, "packed-store")
    index = packed.pack_store(_c(spark, folder).store(), place)
    ends = [path for path in index.agg(F.min("first_path"), F.max("last_path")).first() if path is not None]
    if packed.find_packed(spark, place, ends).select("path").distinct().count() != len(set(ends)):
        raise RuntimeError(f"the packed store at {place} does not return its own objects")
    return index


def malicious_only_strings(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.malicious_only_strings(_c(spark, folder).store())


# -- models -----------------------------------------------------------------------------------


def train_malware_classifier(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    return learning.train_malware_classifier(c.listing(), c.store())


def score_unclassed_objects(spark: SparkSession, folder: str) -> DataFrame:
    c = _c(spark, folder)
    return learning.score_unclassed_objects(c.listing(), c.store())


def cluster_import_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return learning.cluster_import_profiles(_c(spark, folder).store())


def similar_import_sets(spark: SparkSession, folder: str) -> DataFrame:
    return learning.similar_import_sets(_c(spark, folder).store())

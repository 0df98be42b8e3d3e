"""Structured Streaming jobs over the change notifications.

Each job reads the notification table as a file stream, keeps its progress in a checkpoint
folder and can be stopped and restarted at any time. Jobs with custom writes use
``foreachBatch`` with one output folder per micro-batch that is overwritten on replay, so a
batch retried after a failure replaces its own earlier attempt instead of adding to it; a
batch whose folder is complete is not recomputed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exemeta import schema as S
from exemeta.functions.paths import class_label, has_class
from exemeta.operators.analysis import analyze_paths
from exemeta.session import pin
from exemeta.sources.ledger import ParquetLedger
from exemeta.sources.parted import PartedLedger
from exemeta.sources.tables import path_exists
from exemeta.streaming import events as E

BATCH_COLUMN = "batch_id"


class BatchSink:
    """A Parquet table written one micro-batch per folder (``batch_id=<n>``)."""

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def folder(self, batch_id: int) -> str:
        return f"{self.root}/{BATCH_COLUMN}={batch_id}"

    def done(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.folder(batch_id))

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """All committed batches (optionally only those before ``before``), without batch ids."""
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType(list(self.schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
        df = self.spark.read.schema(schema).parquet(self.root)
        if before is not None:
            df = df.where(F.col(BATCH_COLUMN) < before)
        return df.drop(BATCH_COLUMN)


def event_stream(spark: SparkSession, events_path: str, files_per_trigger: int | None = None):
    """The notification table as a stream of appended files."""
    reader = spark.readStream.schema(S.EVENTS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(events_path)


def _run(writer, checkpoint: str, once: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _copy_schema(schema):
    return T.StructType(list(schema.fields))


# ---------------------------------------------------------------------------------------------
# Deduplication, with late deliveries as a side output
# ---------------------------------------------------------------------------------------------


def dedupe_events_stream(
    spark: SparkSession,
    events_path: str,
    out_root: str,
    checkpoint: str,
    lateness_bound: str = "1 hour",
    once: bool = True,
):
    """Write each event's first delivery once to ``<out_root>/events``; late ones also to ``late``.

    Within a micro-batch the first delivery is chosen by ``received_at`` then ``sequencer``. Spark's state store
    keeps one entry per ``event_id``, so an event delivered again is recognised however long ago it came, without
    reading what was written. A batch that was written before a stop is left alone, so readers of ``events``
    never meet its rows twice.
    """
    deduped = BatchSink(spark, f"{out_root}/events", _copy_schema(S.EVENTS_SCHEMA))
    late = BatchSink(spark, f"{out_root}/late", _late_schema())

    def process(batch: DataFrame, batch_id: int) -> None:
        if not deduped.done(batch_id):
            # Every row of the batch was delivered in it; the new ones never before.
            new = batch.where("first_batch = last_batch").select("event_id", "first.*")
            deduped.write(new.select(*E.EVENT_COLUMNS), batch_id)
        if not late.done(batch_id):
            late.write(E.late_events(deduped.read_batch(batch_id), lateness_bound), batch_id)

    # The current time is the same for all rows of a micro-batch, also when it is repeated.
    timed = event_stream(spark, events_path).withColumn("batch", F.current_timestamp())
    state = timed.groupBy("event_id").agg(
        E.first_delivery().alias("first"), F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))
    return _run(state.writeStream.outputMode("update").foreachBatch(process), checkpoint, once)


def _deduped_stream(spark: SparkSession, out_root: str) -> DataFrame:
    """The first deliveries under ``out_root`` as a stream of appended files."""
    schema = T.StructType(list(S.EVENTS_SCHEMA.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.readStream.schema(schema).parquet(f"{out_root}/events")


def _late_schema():
    return T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("event_name", T.StringType()),
            T.StructField("event_time", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("delay_us", T.LongType()),
        ]
    )


def read_deduped(spark: SparkSession, out_root: str) -> DataFrame:
    return BatchSink(spark, f"{out_root}/events", _copy_schema(S.EVENTS_SCHEMA)).read()


def read_late(spark: SparkSession, out_root: str) -> DataFrame:
    return BatchSink(spark, f"{out_root}/late", _late_schema()).read()


# ---------------------------------------------------------------------------------------------
# Current state per key
# ---------------------------------------------------------------------------------------------


def _latest_schema():
    return T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField(
                "latest",
                T.StructType(
                    [
                        T.StructField("seq", T.StringType()),
                        T.StructField("event_time", T.TimestampType()),
                        T.StructField("event_id", T.LongType()),
                        T.StructField("event_name", T.StringType()),
                        T.StructField("size", T.LongType()),
                        T.StructField("etag", T.StringType()),
                    ]
                ),
            ),
        ]
    )


def latest_changes_stream(
    spark: SparkSession,
    events_path: str,
    out_root: str,
    checkpoint: str,
    on_batch: Callable[[int], None] | None = None,
    once: bool = True,
):
    """Keep each key's latest change in Spark's state store; write the keys each batch changed.

    The state survives restarts through the checkpoint. A first stream reduces the notifications to
    first deliveries, since a redelivery may carry other values.
    """
    firsts = f"{out_root.rstrip('/')}-first-deliveries"
    dedupe_events_stream(spark, events_path, firsts, f"{checkpoint.rstrip('/')}-first-deliveries", once=once)
    sink = BatchSink(spark, out_root, _latest_schema())
    state = _deduped_stream(spark, firsts).groupBy("path").agg(
        F.max(E.change_order()).alias("latest")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        if not sink.done(batch_id):
            sink.write(batch, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    writer = state.writeStream.outputMode("update").foreachBatch(process)
    return _run(writer, checkpoint, once)


def read_current_objects(spark: SparkSession, out_root: str) -> DataFrame:
    """The store's current keys from the written updates (the last update of each key wins)."""
    updates = BatchSink(spark, out_root, _latest_schema()).read()
    latest = updates.groupBy("path").agg(F.max("latest").alias("latest"))
    return latest.where(E.is_create(F.col("latest.event_name"))).select(
        "path",
        F.col("latest.size").alias("size"),
        F.col("latest.etag").alias("etag"),
        F.col("latest.event_time").alias("modified"),
    )


# ---------------------------------------------------------------------------------------------
# Hourly counts with a lateness bound
# ---------------------------------------------------------------------------------------------


def hourly_changes_stream(
    spark: SparkSession,
    deduped_root: str,
    out_path: str,
    checkpoint: str,
    lateness_bound: str = "1 hour",
    once: bool = True,
):
    """Hourly uploads and removals by event time; each window is written once, when final.

    Reads the first deliveries that :func:`dedupe_events_stream` writes under ``deduped_root``
    as a file stream. Deliveries later than the bound are dropped row by row. Arrivals are in
    ``received_at`` order, so the event-time watermark (max event time minus the bound) never
    passes an on-time delivery, and a window is final once the watermark passes its end.
    Distinct keys per window come from a per-key aggregation chained under the hourly one.
    """
    on_time = (
        _deduped_stream(spark, deduped_root)
        .where(~E.lateness(lateness_bound))
        .withColumn("kind", E.change_kind())
        .where(F.col("kind").isNotNull())
        .withWatermark("event_time", lateness_bound)
    )
    per_path = on_time.groupBy(F.window("event_time", "1 hour"), "kind", "path").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("kind") == "created", F.coalesce("size", F.lit(0))).otherwise(0))
        .cast("long")
        .alias("bytes"),
    )
    hourly = per_path.groupBy("window", "kind").agg(
        F.sum("events").cast("long").alias("events"),
        F.count(F.lit(1)).alias("paths"),
        F.sum("bytes").cast("long").alias("bytes"),
    )
    out = hourly.select(F.col("window.start").alias("window_start"), "kind", "events", "paths", "bytes")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", out_path)
    return _run(writer, checkpoint, once)


# ---------------------------------------------------------------------------------------------
# Continuous ingest and deletes
# ---------------------------------------------------------------------------------------------


def ingest_new_objects_stream(
    spark: SparkSession,
    events_path: str,
    store: DataFrame,
    ledger: ParquetLedger,
    work_root: str,
    checkpoint: str,
    once: bool = True,
):
    """Analyze each newly created class key once as its notification arrives; append to the ledger.

    Paths recorded when the job first started (kept as a snapshot in ``work_root``), and paths
    already handled by earlier batches, are skipped. A batch's rows are written before the
    ledger append, and the append skips paths already recorded, so a replayed batch neither
    loses nor duplicates rows.
    """
    out = BatchSink(spark, f"{work_root}/rows", _analyzed_schema())
    snapshot_path = f"{work_root}/start_paths"
    if not path_exists(spark, f"{snapshot_path}/_SUCCESS"):
        ledger.read().select("path").distinct().write.mode("overwrite").parquet(snapshot_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        if not out.done(batch_id):
            created = (
                batch.where(E.is_create() & has_class("path")).select("path").distinct()
            )
            start = spark.read.parquet(snapshot_path)
            earlier = out.read(before=batch_id).select("path")
            todo = pin(
                created.join(start, "path", "left_anti")
                .join(earlier, "path", "left_anti")
                .withColumn("label", class_label("path"))
            )
            rows = todo.count()
            if rows == 0:
                out.write(spark.createDataFrame([], _analyzed_schema()), batch_id)
                return
            out.write(analyze_paths(todo, store, max_rows=rows), batch_id)
        written = spark.read.schema(_analyzed_schema()).parquet(out.folder(batch_id))
        keep = written.where(F.col("status") != S.NOT_FOUND).join(
            ledger.read().select("path"), "path", "left_anti"
        )
        keep = pin(keep)
        if not keep.isEmpty():
            ledger.append_new(keep)

    writer = event_stream(spark, events_path).writeStream.foreachBatch(process)
    return _run(writer, checkpoint, once)


def _analyzed_schema():
    return T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("label", T.IntegerType()),
            T.StructField("status", T.StringType()),
            T.StructField("size", T.LongType()),
            T.StructField("file_type", T.StringType()),
            T.StructField("architecture", T.StringType()),
            T.StructField("num_imports", T.IntegerType()),
            T.StructField("num_exports", T.IntegerType()),
        ]
    )


def read_ingested(spark: SparkSession, work_root: str) -> DataFrame:
    return BatchSink(spark, f"{work_root}/rows", _analyzed_schema()).read()


def _follow_changes(spark, events_path: str, ledger: PartedLedger, work_root: str, checkpoint: str, wanted, once: bool):
    """Keep the ledger rows of every changed path as ``wanted`` says, batch by batch.

    ``wanted`` maps a batch's ``path, latest`` and the starting ledger's rows of those paths to the ledger rows that the paths
    should have. It depends on the latest change only, never on earlier batches, so the ledger ends up the same however
    the notifications are split, and a batch that is repeated after a stop changes nothing.
    """
    started = f"{work_root}/started"
    if not path_exists(spark, f"{started}/_SUCCESS"):
        spark.createDataFrame([(ledger.current(),)], "commit long").coalesce(1).write.mode("overwrite").parquet(started)
    first = spark.read.parquet(started).first()[0]
    updates = BatchSink(spark, f"{work_root}/latest", _latest_schema())

    def on_batch(batch_id: int) -> None:
        changed = updates.read_batch(batch_id)
        parts = [r[0] for r in changed.select(ledger.part_of().alias("part")).distinct().collect()]
        before = ledger.read(first, parts).join(changed.select("path"), "path", "left_semi")
        ledger.replace_paths(changed, pin(wanted(changed, before.select(*S.LEDGER_COLUMNS))))

    return latest_changes_stream(spark, events_path, updates.root, checkpoint, on_batch=on_batch, once=once)


def deletes_to_ledger_stream(
    spark: SparkSession,
    events_path: str,
    ledger: PartedLedger,
    work_root: str,
    checkpoint: str,
    once: bool = True,
):
    """Keep the ledger free of rows whose key's latest change is a removal, as changes arrive.

    Rows dropped for a removal come back with their ids if a later notification outranks it. Only the
    ledger's parts that hold such rows are rewritten.
    """

    def wanted(changed: DataFrame, before: DataFrame) -> DataFrame:
        gone = changed.where(E.is_removal(F.col("latest.event_name"))).select("path")
        return before.join(gone, "path", "left_anti").select(*S.LEDGER_COLUMNS)

    return _follow_changes(spark, events_path, ledger, work_root, checkpoint, wanted, once)


def read_deleted(spark: SparkSession, ledger: PartedLedger, work_root: str) -> DataFrame:
    """Rows of the starting ledger that the deletes job has removed and not put back: ``id, path``."""
    first = spark.read.parquet(f"{work_root}/started").first()[0]
    return ledger.read(first).join(ledger.read().select("id"), "id", "left_anti").select("id", "path")


def mirror_ledger_stream(
    spark: SparkSession,
    events_path: str,
    store: DataFrame,
    ledger: PartedLedger,
    work_root: str,
    checkpoint: str,
    once: bool = True,
):
    """Keep the ledger in step with the store: analyze new and overwritten class files, drop removed ones.

    A path whose latest change is a removal has no rows. One whose latest change is an upload, and that has a class and
    is stored, has one row with fresh values, under the smallest id it had at the start or else a new one. All other
    paths keep the rows they had at the start.
    """

    def wanted(changed: DataFrame, before: DataFrame) -> DataFrame:
        created = E.is_create(F.col("latest.event_name"))
        todo = pin(changed.where(created & has_class("path")).select("path", class_label("path").alias("label")))
        fresh = pin(analyze_paths(todo, store, max_rows=todo.count()).where(F.col("status") != S.NOT_FOUND))
        ids = before.groupBy("path").agg(F.min("id").alias("old_id"))
        # Ids given by an earlier batch or an attempt before a stop stay.
        given = ledger.read().join(fresh.select("path"), "path", "left_semi").groupBy("path").agg(F.min("id").alias("new_id"))
        mirrored = fresh.join(ids, "path", "left").join(given, "path", "left").select(
            F.coalesce("old_id", "new_id").alias("id"), *S.METADATA_COLUMNS)
        settled = changed.where(E.is_removal(F.col("latest.event_name"))).select("path").unionByName(fresh.select("path"))
        return mirrored.unionByName(before.join(settled, "path", "left_anti").select(*S.LEDGER_COLUMNS))

    return _follow_changes(spark, events_path, ledger, work_root, checkpoint, wanted, once)


def read_hourly_changes(
    spark: SparkSession, out_path: str, deduped: DataFrame, lateness_bound: str = "1 hour"
) -> DataFrame:
    """Windows the hourly job has written, plus those still open when its input ended.

    A window stays open until a later event moves the watermark past its end; at the end of
    the input the last windows are therefore computed from the deduplicated events instead.
    """
    schema = "window_start timestamp, kind string, events bigint, paths bigint, bytes bigint"
    written = (
        spark.read.schema(schema).parquet(out_path)
        if path_exists(spark, out_path)
        else spark.createDataFrame([], schema)
    )
    still_open = E.hourly_changes(deduped, lateness_bound).join(
        written.select("window_start", "kind"), ["window_start", "kind"], "left_anti"
    )
    return written.unionByName(still_open)

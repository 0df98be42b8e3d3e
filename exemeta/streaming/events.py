"""Change-notification semantics as DataFrame transformations, shared by batch and stream jobs.

Notifications are delivered at least once and out of order. A redelivery repeats the
``event_id``; the first delivery is the one with the smallest ``received_at`` (then the
smallest ``sequencer``). The order of changes to one key is the ``sequencer`` read as a
hexadecimal number, then ``event_time``, then ``event_id``; arrival order plays no part.

All per-key state is reduced with ``min``/``max`` over structs, which aggregate partially
before the shuffle: a key that is overwritten constantly costs one row per task, not one
task holding all its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exemeta.functions.paths import class_label, has_class
from exemeta.session import pin

CREATED = "ObjectCreated:"
REMOVED = "ObjectRemoved:"
EVENT_COLUMNS = [
    "event_id",
    "event_time",
    "received_at",
    "event_name",
    "path",
    "size",
    "etag",
    "sequencer",
]


def sequencer_key(seq: Column | str = "sequencer") -> Column:
    """Sortable form of a hexadecimal sequencer of any length: its number of digits, then the digits."""
    s = F.ltrim(F.upper(F.col(seq) if isinstance(seq, str) else seq), F.lit("0"))
    return F.concat(F.lpad(F.length(s).cast("string"), 10, "0"), s)


def is_create(name: Column | str = "event_name") -> Column:
    return (F.col(name) if isinstance(name, str) else name).startswith(CREATED)


def is_removal(name: Column | str = "event_name") -> Column:
    return (F.col(name) if isinstance(name, str) else name).startswith(REMOVED)


def first_delivery() -> Column:
    """Aggregate of an event's deliveries: the one with the smallest received_at, then sequencer."""
    return F.min(F.struct("received_at", "sequencer", "event_time", "event_name", "path", "size", "etag"))


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: its first delivery (smallest received_at, then sequencer)."""
    return events.groupBy("event_id").agg(first_delivery().alias("_f")).select(
        "event_id",
        F.col("_f.event_time").alias("event_time"),
        F.col("_f.received_at").alias("received_at"),
        F.col("_f.event_name").alias("event_name"),
        F.col("_f.path").alias("path"),
        F.col("_f.size").alias("size"),
        F.col("_f.etag").alias("etag"),
        F.col("_f.sequencer").alias("sequencer"),
    )


def change_order(prefix: str = "") -> Column:
    """Struct ordering a key's changes, with the change's values riding along."""

    def c(name: str) -> Column:
        return F.col(prefix + name)

    return F.struct(
        sequencer_key(c("sequencer")).alias("seq"),
        c("event_time").alias("event_time"),
        c("event_id").alias("event_id"),
        c("event_name").alias("event_name"),
        c("size").alias("size"),
        c("etag").alias("etag"),
    )


def latest_changes(events: DataFrame) -> DataFrame:
    """Per path, its latest change among first deliveries; a redelivery may carry other values."""
    return first_deliveries(events).groupBy("path").agg(F.max(change_order()).alias("latest"))


def current_objects(events: DataFrame) -> DataFrame:
    """Keys that exist after every change so far, with size, tag and time of the last write."""
    latest = latest_changes(events)
    return latest.where(is_create(F.col("latest.event_name"))).select(
        "path",
        F.col("latest.size").alias("size"),
        F.col("latest.etag").alias("etag"),
        F.col("latest.event_time").alias("modified"),
    )


def deleted_paths(events: DataFrame) -> DataFrame:
    """Keys whose latest change is a removal."""
    return latest_changes(events).where(is_removal(F.col("latest.event_name"))).select("path")


def daily_class_inventory(events: DataFrame) -> DataFrame:
    """Objects and bytes that each class held at the end of every UTC day, and how many came and went.

    Every day from the table's first to its last event has a row per label. A path that comes and
    goes within a day counts in neither ``added`` nor ``removed``.
    """
    day = F.to_date("event_time")
    # A path has at most one row a day from here on, however often it is overwritten.
    daily = (
        first_deliveries(events).where(has_class("path")).groupBy("path", day.alias("day"))
        .agg(F.max(change_order()).alias("latest"))
    )
    so_far = Window.partitionBy("path").orderBy("day")
    # A late event can lie on a later day than the change that outranks it.
    ends = daily.withColumn("latest", F.max("latest").over(so_far))
    exists = is_create(F.col("latest.event_name"))
    ends = ends.select(
        "path", "day", exists.cast("int").alias("held"),
        F.when(exists, F.coalesce("latest.size", F.lit(0))).otherwise(0).alias("bytes"),
    )
    changes = ends.select(
        class_label("path").alias("label"), "day",
        (F.col("held") - F.lag("held", 1, 0).over(so_far)).alias("objects"),
        (F.col("bytes") - F.lag("bytes", 1, 0).over(so_far)).alias("bytes"),
    )
    sums = changes.groupBy("label", "day").agg(
        F.sum("objects").alias("objects"), F.sum("bytes").alias("bytes"),
        F.count_if(F.col("objects") > 0).alias("added"), F.count_if(F.col("objects") < 0).alias("removed"),
    )
    span = events.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", F.explode(F.array(F.lit(0), F.lit(1))).alias("label")
    )
    total = Window.partitionBy("label").orderBy("day")
    rows = days.join(sums, ["day", "label"], "left").fillna(0)
    return rows.select(
        "day", "label", F.sum("objects").over(total).alias("objects"), F.sum("bytes").over(total).alias("bytes"),
        "added", "removed",
    )


def object_version_history(events: DataFrame) -> DataFrame:
    """One row per upload: a version of its path, numbered from 1, with when and by which change it ended.

    The order of a path's changes decides, not their times. Changes are sorted across tasks by path and order, so a
    path with a tenth of all changes is shared out. Each task numbers its own stretch, and only the paths that
    span several tasks are patched together from one row per task.
    """
    spark = events.sparkSession
    changes = first_deliveries(events).select("path", change_order().alias("change"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored, because a second look at the tasks' stretches must find the same ones.
    placed = pin(changes.repartitionByRange(tasks, "path", "change").withColumn("task", F.spark_partition_id()))
    created = is_create(F.col("change.event_name"))
    edges = placed.groupBy("path", "task").agg(F.min("change").alias("first"), F.count_if(created).alias("versions"))
    across = Window.partitionBy("path").orderBy("task")
    edges = edges.select(
        "path", "task", F.lead("first").over(across).alias("following"),
        (F.sum("versions").over(across) - F.col("versions")).alias("earlier"),
        F.count("*").over(Window.partitionBy("path")).alias("stretches")).where(F.col("stretches") > 1).drop("stretches")
    here = Window.partitionBy("path", "task").orderBy("change")
    numbered = placed.withColumn("version", F.count_if(created).over(here)).withColumn("next", F.lead("change").over(here))
    ended = F.coalesce("next", "following")
    return numbered.where(created).join(edges, ["path", "task"], "left").select(
        "change.event_id", "path", (F.col("version") + F.coalesce("earlier", F.lit(0))).alias("version"), "change.size",
        "change.etag", F.col("change.event_time").alias("valid_from"), ended["event_time"].alias("valid_to"),
        ended["event_name"].alias("ended_by"))


def path_version_counts(events: DataFrame) -> DataFrame:
    """Per key: creates, removals, first and last event time, and whether it exists now."""
    deduped = first_deliveries(events)
    return deduped.groupBy("path").agg(
        F.count_if(is_create()).alias("creates"),
        F.count_if(is_removal()).alias("removals"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.max(change_order()).alias("_latest"),
    ).select(
        "path",
        "creates",
        "removals",
        "first_event",
        "last_event",
        is_create(F.col("_latest.event_name")).alias("exists"),
    )


def approx_daily_active_paths(events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per UTC day: exact deduplicated events and an estimate of distinct keys touched."""
    return (
        first_deliveries(events)
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.approx_count_distinct("path", rsd).alias("paths"),
        )
    )


def lateness(lateness_bound: str) -> Column:
    """True when a delivery arrived later than ``event_time`` plus the bound."""
    return F.col("received_at") > F.col("event_time") + F.expr(f"INTERVAL {lateness_bound}")


def change_kind() -> Column:
    return F.when(is_create(), "created").when(is_removal(), "removed")


def hourly_changes(deduped: DataFrame, lateness_bound: str = "1 hour") -> DataFrame:
    """Hourly uploads and removals by event time, counting only deliveries within the bound."""
    on_time = deduped.where(~lateness(lateness_bound)).withColumn("kind", change_kind())
    return (
        on_time.where(F.col("kind").isNotNull())
        .groupBy(F.date_trunc("hour", "event_time").alias("window_start"), "kind")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("path").alias("paths"),
            F.sum(F.when(F.col("kind") == "created", F.coalesce("size", F.lit(0))).otherwise(0))
            .cast("long")
            .alias("bytes"),
        )
    )


def late_events(deduped: DataFrame, lateness_bound: str = "1 hour") -> DataFrame:
    """First deliveries that arrived later than the bound, with the delay in microseconds."""
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    return deduped.where(lateness(lateness_bound)).select(
        "event_id", "path", "event_name", "event_time", "received_at", delay.alias("delay_us")
    )


def event_store_drift(events: DataFrame, store: DataFrame) -> DataFrame:
    """Keys where the state implied by notifications disagrees with the store's bytes."""
    latest = latest_changes(events).select(
        "path",
        is_create(F.col("latest.event_name")).alias("_exists"),
        F.when(is_create(F.col("latest.event_name")), F.col("latest.size")).alias("state_size"),
    )
    stored = store.select("path", F.length("content").cast("long").alias("stored_size"))
    both = latest.join(stored, "path", "full_outer")
    issue = (
        F.when(F.col("_exists").isNull(), "no_events")
        .when(F.col("_exists") & F.col("stored_size").isNull(), "missing")
        .when(~F.col("_exists") & F.col("stored_size").isNotNull(), "unexpected")
        .when(
            F.col("_exists")
            & ~F.coalesce(F.col("state_size") == F.col("stored_size"), F.lit(False)),
            "size_mismatch",
        )
    )
    return both.select(
        "path",
        issue.alias("issue"),
        F.when(F.col("_exists"), F.col("state_size")).alias("state_size"),
        "stored_size",
    ).where(F.col("issue").isNotNull())

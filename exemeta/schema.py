"""Column names, schemas and status codes shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Object status after fetching and decoding.
OK = "ok"
EMPTY = "empty"
PARSE_ERROR = "parse_error"
NOT_FOUND = "not_found"
FETCHED = "fetched"
FETCH_ERROR = "fetch_error"
# Files that gave no bytes: reported, never stored, so that a later run can take them again.
NOT_STORED = (NOT_FOUND, FETCH_ERROR)

# The six metadata columns stored per file, in the ledger's order.
METADATA_COLUMNS = ["path", "size", "file_type", "architecture", "num_imports", "num_exports"]
LEDGER_COLUMNS = ["id"] + METADATA_COLUMNS
ANALYZED_COLUMNS = [
    "path",
    "label",
    "status",
    "size",
    "file_type",
    "architecture",
    "num_imports",
    "num_exports",
]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("size", T.LongType(), True),
        T.StructField("file_type", T.StringType(), True),
        T.StructField("architecture", T.StringType(), True),
        T.StructField("num_imports", T.IntegerType(), True),
        T.StructField("num_exports", T.IntegerType(), True),
    ]
)

STORE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("content", T.BinaryType(), False),
        T.StructField("modified", T.TimestampType(), False),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("size", T.LongType(), False),
        T.StructField("modified", T.TimestampType(), False),
        T.StructField("etag", T.StringType(), False),
        T.StructField("storage_class", T.StringType(), False),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("event_time", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("event_name", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("size", T.LongType(), True),
        T.StructField("etag", T.StringType(), True),
        T.StructField("sequencer", T.StringType(), False),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("manifest_id", T.LongType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

LINKED_SCHEMA = T.StructType(
    [T.StructField("image_id", T.LongType(), False), T.StructField("content", T.BinaryType(), False)]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("mode", T.StringType(), False),
        T.StructField("n", T.LongType(), True),
        T.StructField("manifest_id", T.LongType(), True),
    ]
)

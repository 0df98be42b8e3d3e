"""Decoding a store's objects from the few blocks that hold their headers and tables.

A collection of large installers costs a few small range requests each instead of a whole download.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exemeta.functions import pe as P
from exemeta.functions.paths import class_label
from exemeta.functions.peformat import Parts, decode
from exemeta.sources.objectstore import NOT_FOUND, Bucket, failure, names_file

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Decoded objects that leave a task at a time.
BATCH_ROWS = 500


def read_header(filesystem, base: str, key: str) -> dict:
    """One object's decoded fields, its size and the bytes received for them; failures become a status."""
    place = f"{base}/{key}"
    failed = {"path": key, "size": None, "bytes_read": 0, "pe": None}
    if not names_file(filesystem, key):
        return failed | {"status": NOT_FOUND}
    try:
        with filesystem.open_input_file(place) as file:
            size = file.size()
            if not size:
                file.read_at(1, 0)  # an unreadable object may also report no size
            parts = Parts(size, lambda at, length: file.read_at(length, at))
            pe = decode(parts)
        return {"path": key, "status": pe["status"], "size": size, "bytes_read": parts.received, "pe": pe}
    except (OSError, pa.ArrowException) as exc:
        return failed | {"status": failure(filesystem, place, exc)}


def _decoded(batches: Iterator[pa.RecordBatch], bucket: Bucket, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    filesystem, base = bucket.open()
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            keys = batch.column(0).slice(start, BATCH_ROWS).to_pylist()
            yield pa.RecordBatch.from_pylist([read_header(filesystem, base, key) for key in keys], schema)


def analyze_headers(paths: DataFrame, bucket: Bucket | str, partitions: int | None = None) -> DataFrame:
    """One analyzed row per distinct path of ``paths``, as from whole objects, with ``bytes_read``.

    Only blocks of 64 KiB that hold headers, section table, import and export tables or library names are
    read. A key without an object gives ``not_found``, another failure ``fetch_error``. Null paths are dropped.
    """
    bucket = Bucket(bucket) if isinstance(bucket, str) else bucket
    tasks = partitions or int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = paths.select("path").where(F.col("path").isNotNull()).distinct().repartition(tasks, "path")
    schema = pa.schema([("path", pa.string()), ("status", pa.string()), ("size", pa.int64()),
                        ("bytes_read", pa.int64()), ("pe", P.ARROW_PE)])
    found = keys.mapInArrow(lambda batches: _decoded(batches, bucket, schema),
                            f"path string, status string, size long, bytes_read long, pe {P.PE_TYPE.simpleString()}")
    pe = F.col("pe")
    return found.select(
        "path", class_label("path").alias("label"), "status", "size", P.file_type(pe).alias("file_type"),
        P.architecture(pe).alias("architecture"), P.num_imports(pe).alias("num_imports"),
        P.num_exports(pe).alias("num_exports"), "bytes_read")

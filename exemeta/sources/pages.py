"""Listing a store of any size page by page, in key order, into a table that a stopped run can go on with.

Keys are ordered by their UTF-8 bytes across folders, as object stores order them. A step lists a bounded number of
pages in one task and writes them straight to the table; only the last key reaches the driver. ``list_objects`` lists
folders side by side and is faster where pages, order and restarts don't matter.
"""

from __future__ import annotations

import heapq
import os
import sys
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exemeta.sources.objectstore import Bucket
from exemeta.sources.tables import path_exists

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Entries of one folder held at a time; a fuller folder is scanned again for the next ones in order.
HELD_ENTRIES = 200_000

LISTED = "path string, size long, page long"
_LISTED_ARROW = pa.schema([("path", pa.string()), ("size", pa.int64()), ("page", pa.int64())])


def _entries(filesystem, place: str) -> Iterator[tuple[bytes, int]]:
    """Name and size of a folder's files and, with a slash at the end, of its folders, in any order."""
    from pyarrow import fs

    if filesystem.type_name == "local":
        with os.scandir(os.fsencode(place)) as found:
            for entry in found:
                if entry.is_dir():
                    yield entry.name + b"/", 0
                elif entry.is_file():
                    yield entry.name, entry.stat().st_size
        return
    for info in filesystem.get_file_info(fs.FileSelector(place)):
        if info.type == fs.FileType.Directory:
            yield info.base_name.encode() + b"/", 0
        elif info.type == fs.FileType.File:
            yield info.base_name.encode(), info.size


def _folder_keys(filesystem, base: str, folder: bytes, after: bytes) -> Iterator[tuple[bytes, int]]:
    """Keys under ``folder`` in order, from the first one behind ``after`` (both relative to it)."""
    place = f"{base}/{os.fsdecode(folder)}".rstrip("/")
    passed = None
    while True:
        some = heapq.nsmallest(HELD_ENTRIES, (e for e in _entries(filesystem, place) if (
            e[0] > passed if passed is not None else e[0] > after or (e[0].endswith(b"/") and after.startswith(e[0])))))
        for name, size in some:
            if name.endswith(b"/"):
                yield from _folder_keys(filesystem, base, folder + name, after[len(name):] if after.startswith(name) else b"")
            else:
                yield folder + name, size
        if len(some) < HELD_ENTRIES:
            return
        passed = some[-1][0]


def _get(url: str, timeout: float | None) -> bytes:
    with urllib.request.urlopen(url, timeout=timeout) as answer:
        return answer.read()


def _s3_keys(bucket: Bucket, after: bytes) -> Iterator[tuple[bytes, int]]:
    """Keys of a public S3 bucket in order, by its own paged listing; names of folders are left out."""
    name, _, prefix = bucket.root.removeprefix("s3://").strip("/").partition("/")
    prefix = prefix and prefix + "/"
    region = f".{bucket.region}" if bucket.region else ""
    place = f"{bucket.endpoint.rstrip('/')}/{name}" if bucket.endpoint else f"https://{name}.s3{region}.amazonaws.com"
    start = prefix.encode() + after
    while True:
        query = {"list-type": "2", "encoding-type": "url", "prefix": prefix} | ({"start-after": start} if after or start != prefix.encode() else {})
        page = ElementTree.fromstring(_get(f"{place}/?{urllib.parse.urlencode(query)}", bucket.request_timeout or 60))
        space = page.tag[:page.tag.index("}") + 1] if page.tag.startswith("{") else ""
        keys = [(urllib.parse.unquote_to_bytes((c.findtext(f"{space}Key") or "").replace("+", " ")), int(c.findtext(f"{space}Size") or 0))
                for c in page.iter(f"{space}Contents")]
        yield from ((key[len(prefix.encode()):], size) for key, size in keys if not key.endswith(b"/"))
        if not keys or page.findtext(f"{space}IsTruncated") != "true":
            return
        start = keys[-1][0]


def keys_after(bucket: Bucket, after: bytes = b"") -> Iterator[tuple[bytes, int]]:
    """Every key behind ``after`` in UTF-8 order, with its size. An unreachable store is an error."""
    from pyarrow import fs

    if bucket.root.startswith("s3://") and bucket.anonymous:
        return _s3_keys(bucket, after)
    filesystem, base = bucket.open()
    if filesystem.get_file_info(base).type != fs.FileType.Directory:
        raise FileNotFoundError(f"no object store at {bucket.root}")
    return _folder_keys(filesystem, base, b"", after)


def _listed(batches: Iterable[pa.RecordBatch], bucket: Bucket, page_size: int, pages: int) -> Iterator[pa.RecordBatch]:
    """List the next pages behind (key, page), one batch each."""
    for batch in batches:
        for last_key, last_page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            keys = keys_after(bucket, last_key)
            for page in range(last_page + 1, last_page + 1 + pages):
                found = list(islice(keys, page_size))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k.decode("utf-8", "replace") for k, _ in found]), pa.array([s for _, s in found], pa.int64()),
                         pa.array([page] * len(found), pa.int64())], schema=_LISTED_ARROW)


def list_pages(spark: SparkSession, bucket: Bucket | str, place: str, page_size: int = 1000, pages_per_step: int = 1000,
               max_steps: int | None = None) -> DataFrame:
    """List ``bucket`` into the table at ``place`` and return it: path, size and page from 1.

    Each step writes ``pages_per_step`` pages as ``place/step=<n>``. A later call goes on behind the last finished
    step; an unfinished one is listed again. ``max_steps`` stops this call early. A later call may take longer or
    shorter steps, but ``page_size`` must stay the same.
    """
    bucket = Bucket(bucket) if isinstance(bucket, str) else bucket
    step, key, page, whole = 0, b"", 0, True
    steps = 0
    while True:
        folder = f"{place}/step={step}"
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            if not whole or (max_steps is not None and steps >= max_steps):
                break
            seed = spark.createDataFrame([(key, page)], "key binary, page long").coalesce(1)
            seed.mapInArrow(lambda b, n=page_size, k=pages_per_step: _listed(b, bucket, n, k), LISTED).write.mode("overwrite").parquet(folder)
            steps += 1
        last = spark.read.schema(LISTED).parquet(folder).agg(F.max("path"), F.max("page"), F.count("*")).first()
        # Only the bucket's last page can be short.
        whole = last[2] > 0 and last[2] % page_size == 0
        key, page = (last[0].encode(), last[1]) if last[2] else (key, page)
        step += 1
    if not step:
        return spark.createDataFrame([], LISTED)
    return spark.read.schema(LISTED).parquet(*[f"{place}/step={i}" for i in range(step)])


def page_summary(listed: DataFrame) -> DataFrame:
    """Per page: its first and last key, number of keys and total size."""
    return listed.groupBy("page").agg(
        F.min("path").alias("first_key"), F.max("path").alias("last_key"), F.count("*").alias("objects"), F.sum("size").alias("bytes"))

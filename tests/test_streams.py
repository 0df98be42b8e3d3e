"""Streaming jobs: restarts from the checkpoint lose nothing and store nothing twice."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from exemeta import schema as S
from exemeta.session import new_work_dir
from exemeta.sources.parted import parted_ledger
from exemeta.sources.tables import Collection
from exemeta.streaming import events as E
from exemeta.streaming import jobs as streams
from tests import brute
from tests.conftest import as_multiset, normalize


def _split_events(folder: str, parts: int) -> list[str]:
    """Write the notification table as ``parts`` files in arrival order, in a fresh folder."""
    table = pq.read_table(os.path.join(folder, "object_events.parquet"))
    table = table.sort_by([("received_at", "ascending")])
    out = []
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        out.append(table.slice(i * step, step))
    return out


def _stage(spark, chunks, upto: int, target: str) -> None:
    os.makedirs(target, exist_ok=True)
    for i in range(upto):
        path = os.path.join(target, f"events-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(chunks[i], path)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedupe_stream_restarts_without_loss_or_repeat(spark, tables, scale):
    folder = tables(scale)
    work = new_work_dir(spark, "dedupe")
    incoming = new_work_dir(spark, "incoming")
    chunks = _split_events(folder, 3)
    _stage(spark, chunks, 1, incoming)
    streams.dedupe_events_stream(spark, incoming, work, f"{work}/_checkpoint")
    first = streams.read_deduped(spark, work).count()
    _stage(spark, chunks, 3, incoming)
    streams.dedupe_events_stream(spark, incoming, work, f"{work}/_checkpoint")
    got = streams.read_deduped(spark, work).select("event_id", "received_at").collect()
    events = brute.read(folder, "object_events")
    firsts = {}
    for e in sorted(events, key=lambda e: (e["received_at"], e["sequencer"])):
        firsts.setdefault(e["event_id"], e["received_at"])
    assert 0 < first < len(got)
    assert sorted(r["event_id"] for r in got) == sorted(firsts)
    assert all(normalize(r["received_at"]) == normalize(firsts[r["event_id"]]) for r in got)


def test_current_objects_stream_keeps_state_across_restarts(spark, tables):
    folder = tables("odd")
    work = new_work_dir(spark, "current")
    incoming = new_work_dir(spark, "incoming")
    chunks = _split_events(folder, 4)
    for upto in (1, 2, 4):
        _stage(spark, chunks, upto, incoming)
        streams.latest_changes_stream(spark, incoming, f"{work}/latest", f"{work}/_checkpoint")
    got = streams.read_current_objects(spark, f"{work}/latest").collect()
    expected = E.current_objects(Collection(spark, folder).events()).collect()
    assert as_multiset(got) == as_multiset(expected)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_deletes_stream_matches_latest_changes_however_batched(spark, tables, parts):
    folder = tables("odd")
    c = Collection(spark, folder)
    ledger = parted_ledger(spark, new_work_dir(spark, "ledger"), c.ledger())
    work = new_work_dir(spark, "deletes")
    incoming = new_work_dir(spark, "incoming")
    chunks = _split_events(folder, parts)
    for upto in range(1, parts + 1):
        _stage(spark, chunks, upto, incoming)
        streams.deletes_to_ledger_stream(spark, incoming, ledger, work, f"{work}/_checkpoint")
    gone = {r["path"] for r in E.deleted_paths(c.events()).collect()}
    before = c.ledger().collect()
    want = sorted((r["id"], r["path"]) for r in before if r["path"] in gone)
    got = sorted(tuple(r) for r in streams.read_deleted(spark, ledger, work).collect())
    assert got == want
    left = sorted(tuple(r) for r in ledger.read().collect())
    assert left == sorted(tuple(r) for r in before if r["path"] not in gone)


def _event(event_id: int, day: int, sequencer: str, size: int, path: str = "0/a", delivered: int | None = None):
    start = dt.datetime(2026, 1, 1)
    received = start + dt.timedelta(days=day if delivered is None else delivered)
    return {"event_id": event_id, "event_time": start + dt.timedelta(days=day), "received_at": received,
            "event_name": "ObjectCreated:Put", "path": path, "size": size, "etag": f"{size}", "sequencer": sequencer}


def test_old_redeliveries_and_long_sequencers(spark):
    """An event delivered again after 59 days with other values counts once, with its first values."""
    incoming, work = new_work_dir(spark, "incoming"), new_work_dir(spark, "old")
    os.makedirs(incoming)
    long = "1" + "0" * 70
    batches = [[_event(1, 0, "0A", 10), _event(2, 1, long, 20, "0/b"), _event(3, 1, "F" * 70, 30, "0/b")],
               [_event(1, 0, "0B", 99, delivered=59)]]
    for i, rows in enumerate(batches):
        frame = spark.createDataFrame([Row(**r) for r in rows], S.EVENTS_SCHEMA)
        pq.write_table(frame.toArrow(), os.path.join(incoming, f"{i}.parquet"))
        streams.latest_changes_stream(spark, incoming, f"{work}/latest", f"{work}/_checkpoint")
        streams.dedupe_events_stream(spark, incoming, f"{work}/deduped", f"{work}/_dedupe")
    assert sorted(r["event_id"] for r in streams.read_deduped(spark, f"{work}/deduped").collect()) == [1, 2, 3]
    current = {r["path"]: r["size"] for r in streams.read_current_objects(spark, f"{work}/latest").collect()}
    assert current == {"0/a": 10, "0/b": 20}


def _mirrored(folder: str) -> tuple[dict, list]:
    """By plain Python: values of each mirrored path with the id it must keep, and all rows that stay as they were."""
    firsts = {}
    for e in sorted(brute.read(folder, "object_events"), key=lambda e: (e["received_at"], e["sequencer"])):
        firsts.setdefault(e["event_id"], e)
    latest = {}
    for e in sorted(firsts.values(), key=lambda e: (int(e["sequencer"], 16), e["event_time"], e["event_id"])):
        latest[e["path"]] = e["event_name"]
    store = {i.path: i for i in brute.images(folder)}
    before = brute.read(folder, "file_metadata")
    mirrored, stay = {}, []
    for path, name in latest.items():
        if name.startswith("ObjectCreated:") and brute.label(path) is not None and path in store:
            i = store[path]
            values = (i.file_type, i.architecture, i.num_imports, i.d["num_exports"]) if i.ok else (None,) * 4
            mirrored[path] = (min((r["id"] for r in before if r["path"] == path), default=None), i.size, *values)
    for r in before:
        if r["path"] not in mirrored and not latest.get(r["path"], "").startswith("ObjectRemoved:"):
            stay.append(tuple(r.values()))
    return mirrored, stay


@pytest.mark.parametrize("parts", [1, 5])
def test_mirror_stream_matches_the_store_however_batched(spark, tables, parts):
    folder = tables("odd")
    c = Collection(spark, folder)
    ledger = parted_ledger(spark, new_work_dir(spark, "ledger"), c.ledger(), parts=8)
    work, incoming = new_work_dir(spark, "mirror"), new_work_dir(spark, "incoming")
    chunks = _split_events(folder, parts)
    for upto in sorted({1, parts // 2, parts} - {0}):
        _stage(spark, chunks, upto, incoming)
        streams.mirror_ledger_stream(spark, incoming, c.store(), ledger, work, f"{work}/_checkpoint")
    mirrored, stay = _mirrored(folder)
    rows = [tuple(r) for r in ledger.read().collect()]
    assert as_multiset(r for r in rows if r[1] not in mirrored) == as_multiset(stay)
    found = {r[1]: r for r in rows if r[1] in mirrored}
    assert len(found) == sum(r[1] in mirrored for r in rows) == len(mirrored)
    top = max(r["id"] for r in brute.read(folder, "file_metadata"))
    for path, (old, *values) in mirrored.items():
        assert list(found[path][2:]) == values and (found[path][0] == old if old is not None else found[path][0] > top)
    assert len({r[0] for r in rows}) == len(rows)


def test_parted_ledger_rewrites_only_touched_parts(spark):
    rows = [(i, f"0/{i}", i, None, None, None, None) for i in range(1, 101)]
    ledger = parted_ledger(spark, new_work_dir(spark, "ledger"), spark.createDataFrame(rows, S.LEDGER_SCHEMA), parts=16)

    def files():
        return {r[0]: r[1] for r in ledger.read().select("path", "_metadata.file_path").collect()}

    before = files()
    one = spark.createDataFrame([("0/7",)], "path string")
    assert ledger.replace_paths(one, spark.createDataFrame([(7, "0/7", 7, None, None, None, None)], S.LEDGER_SCHEMA)) is None
    ledger.replace_paths(one, spark.createDataFrame([(None, "0/7", 70, None, None, None, None)], "id long, path string, size long, "
                         "file_type string, architecture string, num_imports int, num_exports int"))
    after = files()
    moved = {p for p in before if before[p] != after[p]}
    part = {r[0]: r[1] for r in ledger.read().select("path", ledger.part_of()).collect()}
    assert moved == {p for p in before if part[p] == part["0/7"]} and len(moved) < 30
    ids = {r["path"]: r["id"] for r in ledger.read().collect()}
    assert ids.pop("0/7") > 100 and ids == {f"0/{i}": i for i in range(1, 101) if i != 7}
    ledger.replace_paths(one, spark.createDataFrame([], S.LEDGER_SCHEMA))
    assert ledger.read().count() == 99 and ledger.read(0).count() == 100
    assert type(ledger)(spark, ledger.root).parts == 16

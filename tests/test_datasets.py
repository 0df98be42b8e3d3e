"""Training set, signature strings and version history against plain-Python versions of the same rules."""

from __future__ import annotations

import hashlib
import re

import pytest

from exemeta import jobs
from exemeta.functions.peformat import import_hash
from exemeta.operators import dataset
from exemeta.session import new_work_dir
from exemeta.streaming import events as E
from exemeta.sources.tables import Collection
from tests import brute
from tests.conftest import as_multiset

SCALES = ["sf0.01", "odd"]


def _contents(folder):
    """Distinct class contents with their files."""
    found = {}
    for r in brute.read(folder, "store_objects"):
        if brute.label(r["path"]) is not None:
            found.setdefault(r["content"], []).append(r["path"])
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_training_set_holds_each_content_once(spark, tables, scale):
    folder = tables(scale)
    got = {r["sha256"]: tuple(r)[1:] for r in jobs.build_training_set(spark, folder).collect()}
    want, groups = {}, {}
    for content, paths in _contents(folder).items():
        labels = {brute.label(p) for p in paths}
        if content and len(labels) == 1:
            i, digest = brute.Image(paths[0], content), hashlib.sha256(content).hexdigest()
            values = (i.file_type, i.architecture, i.num_imports, i.d["num_exports"]) if i.ok else (None,) * 4
            want[digest] = (labels.pop(), len(paths), i.status, i.size, *values, import_hash(content))
            groups.setdefault(want[digest][-1] or digest, set()).add(got[digest][-1])
    assert {k: v[:-1] for k, v in got.items()} == want
    assert all(len(sides) == 1 for sides in groups.values())
    share = sum(sides == {"test"} for sides in groups.values()) / len(groups)
    assert 0.1 < share < 0.3


def test_sides_of_the_split_survive_new_files(spark, tables):
    store = Collection(spark, tables("sf0.01")).store()
    some = dataset.build_training_set(store.where("hash(path) % 2 = 0"), new_work_dir(spark, "half")).collect()
    whole = {r["sha256"]: r["split"] for r in dataset.build_training_set(store, new_work_dir(spark, "whole")).collect()}
    assert some and all(whole.get(r["sha256"], r["split"]) == r["split"] for r in some)


@pytest.mark.parametrize("scale", SCALES)
def test_malicious_strings_match_plain_sets(spark, tables, scale):
    folder = tables(scale)
    held = {}
    for content, paths in _contents(folder).items():
        for text in set(re.findall(rb"[ -~]{6,}", content)):
            clean, malicious = held.setdefault(text.decode(), [[], []])
            clean += [p for p in paths if p.startswith("0/")]
            if first := sorted((p for p in paths if p.startswith("1/")), key=str.encode)[:1]:
                malicious += first
    want = [(t, len(m), min(m, key=str.encode)) for t, (c, m) in held.items() if not c and len(m) >= 2]
    assert want and as_multiset(jobs.malicious_only_strings(spark, folder).collect()) == as_multiset(want)


@pytest.mark.parametrize("partitions", ["8", "50"])
@pytest.mark.parametrize("scale", SCALES)
def test_version_history_matches_a_walk_through_the_changes(spark, tables, scale, partitions):
    folder = tables(scale)
    firsts = {}
    # Deliveries that tie in time and sequencer may carry different values; nulls come first.
    order = ("received_at", "sequencer", "event_time", "event_name", "path", "size", "etag")
    for e in sorted(brute.read(folder, "object_events"), key=lambda e: [(e[c] is not None, e[c]) for c in order]):
        firsts.setdefault(e["event_id"], e)
    by_path = {}
    for e in sorted(firsts.values(), key=lambda e: (int(e["sequencer"], 16), e["event_time"], e["event_id"])):
        by_path.setdefault(e["path"], []).append(e)
    want = []
    for path, changes in by_path.items():
        version = 0
        for e, after in zip(changes, [*changes[1:], None], strict=True):
            if e["event_name"].startswith("ObjectCreated:"):
                version += 1
                want.append((e["event_id"], path, version, e["size"], e["etag"], e["event_time"],
                             after and after["event_time"], after and after["event_name"]))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = jobs.object_version_history(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert as_multiset(got) == as_multiset(want)
    current = {r["path"] for r in E.current_objects(Collection(spark, folder).events()).collect()}
    assert {r["path"] for r in got if r["valid_to"] is None} == current

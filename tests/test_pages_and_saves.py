"""Paged listings and repeatable SQL saves, with stops and failures in between."""

from __future__ import annotations

import os
import urllib.parse
import uuid

import pytest

from exemeta.session import new_work_dir
from exemeta.sources import pages

KEYS = ["a.b", "a/b", "a/b.c", "a/b0/x", "a/b0/y/z", "a0", "B", ".hidden", "_x/_y", "é", "z" * 200, "a b/%20", "c/1", "c/2", "c/3"]


@pytest.fixture
def bucket(spark):
    root = new_work_dir(spark, "bucket").removeprefix("file:")
    for i, key in enumerate(KEYS):
        place = os.path.join(root, key)
        os.makedirs(os.path.dirname(place), exist_ok=True)
        with open(place, "wb") as out:
            out.write(b"x" * i)
    os.makedirs(os.path.join(root, "empty/folder"))
    return root


WANT = sorted(((k.encode(), i) for i, k in enumerate(KEYS)), key=lambda x: x[0])


@pytest.mark.parametrize("size", [1, 4, 5, 100])
def test_listing_goes_on_after_a_stop(spark, bucket, size):
    place = new_work_dir(spark, "listing")
    first = pages.list_pages(spark, bucket, place, size, pages_per_step=1, max_steps=1).count()
    assert first == min(size, len(KEYS))
    listed = pages.list_pages(spark, bucket, place, size, pages_per_step=1)
    got = sorted((r["path"].encode(), r["size"], r["page"]) for r in listed.collect())
    assert got == [(k, s, 1 + i // size) for i, (k, s) in enumerate(WANT)]
    summary = {r["page"]: tuple(r)[1:] for r in pages.page_summary(listed).collect()}
    some = WANT[:size]
    assert summary[1] == (some[0][0].decode(), some[-1][0].decode(), len(some), sum(s for _, s in some))


@pytest.mark.parametrize("size", [1, 3, 4, 5])
def test_a_stopped_listing_goes_on_in_longer_steps(spark, bucket, size):
    place = new_work_dir(spark, "listing")
    pages.list_pages(spark, bucket, place, size, pages_per_step=2, max_steps=1)
    listed = pages.list_pages(spark, bucket, place, size, pages_per_step=100)
    got = sorted((r["path"].encode(), r["size"], r["page"]) for r in listed.collect())
    assert got == [(k, s, 1 + i // size) for i, (k, s) in enumerate(WANT)]
    assert len([f for f in os.listdir(place.removeprefix("file:")) if f.startswith("step=")]) <= 3


def test_empty_and_unreachable_stores(spark):
    root = new_work_dir(spark, "bucket").removeprefix("file:")
    with pytest.raises(Exception, match="no object store"):
        pages.list_pages(spark, root, new_work_dir(spark, "listing"))
    os.makedirs(root)
    assert pages.list_pages(spark, root, new_work_dir(spark, "listing")).count() == 0

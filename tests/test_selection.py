"""Selection operators: per-class quotas, sampling and the Bloom-filter skip."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from exemeta import jobs
from exemeta.operators import selection
from exemeta.operators.membership import bloom_skip_processed, filter_shape
from exemeta.sources.tables import Collection
from tests import brute

SCALES = ["sf0.001", "sf0.01", "odd"]


def _new_paths(folder):
    recorded = {r["path"] for r in brute.read(folder, "file_metadata")}
    return {
        p: brute.label(p)
        for p in {r["path"] for r in brute.read(folder, "object_listing")}
        if brute.label(p) is not None and p not in recorded
    }


@pytest.mark.parametrize("scale", SCALES)
def test_sample_is_a_seeded_subset_of_the_right_size(spark, tables, scale):
    folder = tables(scale)
    cands = _new_paths(folder)
    per_label = Counter(cands.values())
    for k in (0, 1, 3, 10**6):
        rows = jobs.sample_unprocessed(spark, folder, k=k, seed=5).collect()
        again = jobs.sample_unprocessed(spark, folder, k=k, seed=5).collect()
        assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
        got = Counter(r["label"] for r in rows)
        for lab, n in per_label.items():
            assert got.get(lab, 0) == min(k, n)
        assert all(cands[r["path"]] == r["label"] for r in rows)
        assert len({r["path"] for r in rows}) == len(rows)


def test_sample_inclusion_is_uniform_over_seeds(spark, tables):
    folder = tables("sf0.001")
    cands = _new_paths(folder)
    label0 = [p for p, lab in cands.items() if lab == 0]
    k = 3
    hits = Counter()
    seeds = 300
    c = Collection(spark, folder)
    for seed in range(seeds):
        rows = selection.sample_unprocessed(c.listing(), c.ledger(), k, seed).where("label = 0").collect()
        hits.update(r["path"] for r in rows)
    expected = seeds * k / len(label0)
    for p in label0:
        assert abs(hits[p] - expected) < 5 * (expected ** 0.5) + 1


@pytest.mark.parametrize("scale", SCALES)
def test_bloom_skip_never_returns_recorded_paths(spark, tables, scale):
    folder = tables(scale)
    exact = _new_paths(folder)
    got = {r["path"]: r["label"] for r in jobs.bloom_skip_processed(spark, folder).collect()}
    assert set(got) <= set(exact)
    assert all(exact[p] == lab for p, lab in got.items())
    assert len(got) >= 0.99 * len(exact)


def test_filter_shape():
    bits, hashes = filter_shape(1_000_000, 0.001)
    assert bits % 64 == 0 and 14_000_000 < bits < 15_000_000 and hashes == 10


def test_limit_per_class_large_quota_uses_ranges(spark, tables):
    folder = tables("sf0.01")
    listing = Collection(spark, folder).listing()
    small = {tuple(r) for r in selection.limit_per_class(listing, 1000).collect()}
    big = {tuple(r) for r in selection.limit_per_class(listing, 5_000_000).collect()}
    assert small == big
    assert selection.limit_per_class(listing, 0).count() == 0
    with pytest.raises(ValueError):
        selection.select_balanced(listing, Collection(spark, folder).ledger(), -1)


def test_larger_samples_extend_smaller_ones(spark):
    """The two ways to rank a sample, for small and large sizes, follow the same random order."""
    listing = spark.range(4000).select(F.concat(F.lit("0/"), "id").alias("path"))
    ledger = spark.createDataFrame([], "path string")
    small, large = ({r["path"] for r in selection.sample_unprocessed(listing, ledger, k, seed=3).collect()} for k in (1000, 1001))
    assert len(small) == 1000 and len(large) == 1001 and small < large


def test_membership_filter_of_many_paths_rarely_errs(spark):
    """Whether the filter is broadcast or joined by block, recorded paths never pass and few others are lost."""
    listing = spark.range(40_000).select(F.concat(F.lit("1/"), "id").alias("path"))
    ledger = listing.where("hash(path) % 2 = 0")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for threshold in (before, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            left = bloom_skip_processed(listing, ledger)
            new = listing.count() - ledger.count()
            assert left.join(ledger, "path", "left_semi").count() == 0
            assert new * 0.995 < left.count() <= new
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert bloom_skip_processed(listing, ledger.limit(0)).count() == 40_000

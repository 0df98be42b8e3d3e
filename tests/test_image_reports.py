"""Decode-based jobs agree with plain-Python versions of the same rules on every scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from exemeta import jobs
from exemeta.functions import pe as P
from exemeta.functions.peformat import header_status
from exemeta.operators import graph
from exemeta.sources.tables import Collection
from tests import brute
from tests.conftest import as_multiset

SCALES = ["sf0.001", "sf0.01", "odd"]
EXACT = [
    "analyze_collection",
    "decode_headers",
    "status_breakdown",
    "architecture_by_machine",
    "driver_images",
    "section_name_frequency",
    "ordinal_import_share",
    "import_library_usage",
    "top_libraries_per_class",
    "import_count_histogram",
    "import_profile_groups",
    "export_heavy_files",
    "extension_type_mismatch",
    "dependency_edges",
    "dependency_closure",
    "clean_importing_malicious_names",
    "ledger_value_mismatch",
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", EXACT)
def test_matches_brute_force(spark, tables, scale, name):
    folder = tables(scale)
    got = getattr(jobs, name)(spark, folder).collect()
    assert as_multiset(got) == as_multiset(getattr(brute, name)(folder))


@pytest.mark.parametrize("scale", SCALES)
def test_native_header_status_agrees_with_decoder(spark, tables, scale):
    store = Collection(spark, tables(scale)).store()
    rows = store.select("path", "content", P.header_status("content").alias("s")).collect()
    assert rows
    for r in rows:
        assert r["s"] == header_status(bytes(r["content"]))[0], r["path"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_symbols_within_five_percent(spark, tables, scale):
    folder = tables(scale)
    exact = brute.exact_distinct_symbols(folder)
    got = {r["label"]: (r["images"], r["distinct_symbols"]) for r in jobs.approx_distinct_symbols(spark, folder).collect()}
    assert set(got) == set(exact)
    for lab, (images, distinct) in exact.items():
        assert got[lab][0] == images
        assert abs(got[lab][1] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_libraries_bounds(spark, tables, scale):
    folder = tables(scale)
    usage = brute.import_library_usage(folder)
    totals = {}
    for img in brute.class_ok(folder):
        totals[img.label] = totals.get(img.label, 0) + 1
    exact = {(lab, lib): n / totals[lab] for lab, lib, n, _ in usage}
    got = {(r["label"], r["library"]): r["share"] for r in jobs.approx_top_libraries(spark, folder).collect()}
    for key, share in exact.items():
        if share >= 0.05:
            assert key in got
        if share < 0.04:
            assert key not in got
    for key, share in got.items():
        assert abs(share - exact[key]) <= 0.005


@pytest.mark.parametrize("scale", SCALES)
def test_approx_size_quantiles_ranks(spark, tables, scale):
    folder = tables(scale)
    sizes = {}
    for r in brute.read(folder, "store_objects"):
        lab = brute.label(r["path"])
        if lab is not None:
            sizes.setdefault(lab, []).append(len(r["content"]))
    for r in jobs.approx_size_quantiles(spark, folder).collect():
        s = sizes[r["label"]]
        assert r["objects"] == len(s)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert brute.quantile_rank_ok(s, r[col], q)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_contents(spark, tables, scale):
    folder = tables(scale)
    contents = [r["content"] for r in brute.read(folder, "store_objects")]
    r = jobs.approx_distinct_contents(spark, folder).first()
    assert r["objects"] == len(contents)
    assert abs(r["distinct_contents"] - len(set(contents))) <= 0.02 * len(set(contents))


@pytest.mark.parametrize("scale", SCALES)
def test_approx_daily_active_paths(spark, tables, scale):
    folder = tables(scale)
    events = brute.read(folder, "object_events")
    firsts = {}
    for e in sorted(events, key=lambda e: (e["received_at"], e["sequencer"])):
        firsts.setdefault(e["event_id"], e)
    per_day = {}
    for e in firsts.values():
        day = e["event_time"].date()
        n, paths = per_day.setdefault(day, [0, set()])
        per_day[day][0] = n + 1
        paths.add(e["path"])
    got = {r["day"]: (r["events"], r["paths"]) for r in jobs.approx_daily_active_paths(spark, folder).collect()}
    assert set(got) == set(per_day)
    for day, (n, paths) in per_day.items():
        assert got[day][0] == n
        assert abs(got[day][1] - len(paths)) <= 0.02 * len(paths)


def test_driver_and_type_rules_on_built_images(spark):
    from tests.pe_builder import Library, build

    cases = {
        # Made-up images for the rules: path -> (bytes, expected file_type).
        "0/exe": (build(characteristics=0x0102, libraries=[Library("kernel32.dll", ["a"])]), "exe"),
        "0/dll": (build(characteristics=0x2102), "dll"),
        "0/kernel_import": (
            build(characteristics=0x0102, libraries=[Library("NTOSKRNL.EXE", ["x"])]),
            None,
        ),
        "0/paged_native": (
            build(characteristics=0x0102, subsystem=1, extra_sections=["paged"],
                  libraries=[Library("a.dll", ["x"])]),
            None,
        ),
        "0/paged_gui": (
            build(characteristics=0x0102, subsystem=2, extra_sections=["PAGE"],
                  libraries=[Library("a.dll", ["x"])]),
            "exe",
        ),
        "0/paged_no_imports": (build(characteristics=0x0102, subsystem=1, extra_sections=["PAGE"]), "exe"),
        "0/driver_dll": (
            build(characteristics=0x2102, libraries=[Library("hal.dll", ["x"])]),
            "dll",
        ),
        "0/neither": (build(characteristics=0x0100), None),
    }
    df = spark.createDataFrame([(p, b) for p, (b, _) in cases.items()], "path string, content binary")
    from exemeta.operators.analysis import decode_objects

    got = {r["path"]: r["file_type"] for r in decode_objects(df).collect()}
    assert got == {p: t for p, (_, t) in cases.items()}


def test_large_quota_ranks_match_small_quota_ranks(spark, tables):
    from exemeta.operators import graph, selection

    listing = Collection(spark, tables("sf0.01")).listing()
    paths = selection.list_class_objects(listing)
    window = {(r["path"], r["rank"]) for r in selection.rank_per_label(paths, 1000).collect()}
    ranges = {(r["path"], r["rank"]) for r in selection._rank_by_ranges(paths, 1000).collect()}
    assert window == ranges
    capped = {(r["path"], r["rank"]) for r in selection._rank_by_ranges(paths, 7).collect()}
    assert capped == {x for x in window if x[1] <= 7}


def test_size_summary_median_across_size_buckets(spark):
    from exemeta.operators.collection import size_summary_by_class

    mib = 1 << 20
    # Made-up objects whose sizes straddle the median's coarse buckets, with repeats, an empty
    # object, a one-object class and keys outside any class.
    sizes = {
        "0/": [0, 5, mib - 1, mib, mib, mib + 7, 3 * mib, 3 * mib, 2 * mib + 1],
        "1/": [4 * mib + 3],
        "10/": [9],
        "tmp/0/": [11],
    }
    rows = [
        (f"{prefix}{i}", bytearray(n))
        for prefix, ns in sizes.items()
        for i, n in enumerate(ns)
    ]
    store = spark.createDataFrame(rows, "path string, content binary")
    got = {r["label"]: r.asDict() for r in size_summary_by_class(store).collect()}
    assert set(got) == {0, 1}
    for label, prefix in [(0, "0/"), (1, "1/")]:
        s = sorted(sizes[prefix])
        r = got[label]
        assert r["objects"] == len(s)
        assert r["total_bytes"] == sum(s)
        assert (r["min_size"], r["max_size"]) == (s[0], s[-1])
        assert r["median_size"] == s[(len(s) + 1) // 2 - 1]
        assert r["mean_size"] == sum(s) / len(s)


def test_section_entropy_of_overlapping_and_cut_off_sections(spark):
    """Section pointers and sizes are overwritten in a made-up image, also past its end."""
    import struct
    from collections import Counter
    from math import log2

    from exemeta.operators.images import section_entropy
    from tests.pe_builder import build

    image = bytearray(build(extra_sections=["a", "b", "c", "d"]) + bytes(range(256)) * 4)
    table, size = 0x80 + 24 + 224, len(image)
    ranges = [(size - 1024, 1024), (size - 1000, 100), (size - 10, 0xFFFFFFFF), (0xFFFFFFFF, 5), (0, 0x80)]
    for i, (start, length) in enumerate(ranges):
        struct.pack_into("<II", image, table + 40 * i + 16, length, start)
    struct.pack_into("<I", image, table + 40 + 36, 0x20000000)
    store = spark.createDataFrame([("x", bytes(image)), ("text", b"MZ"), ("none", b"")], "path string, content binary")
    rows = sorted(section_entropy(store).collect(), key=lambda r: r["position"])
    assert [(r["path"], r["position"], r["section_name"], r["executable"]) for r in rows] == [
        ("x", 1, ".rdata", False), ("x", 2, "a", True), ("x", 3, "b", False), ("x", 4, "c", False), ("x", 5, "d", False)]
    for row, (start, length) in zip(rows, ranges, strict=True):
        part = bytes(image[start:start + length])
        entropy = -sum(n / len(part) * log2(n / len(part)) for n in Counter(part).values())
        assert row["stored_bytes"] == len(part) and abs(row["entropy"] - entropy) < 1e-9


def test_file_fingerprints(spark):
    """Built images that import the same symbols are variants; copies of one file count once."""
    from hashlib import md5, sha256

    from exemeta.operators.images import file_fingerprints
    from tests.pe_builder import Library, build

    first = [Library("KERNEL32.dll", ["ReadFile", 7]), Library("a.b.OCX", ["É#5"]), Library("Tool.exe", ["x"])]
    image, rebuilt = build(libraries=first), build(libraries=first, pe_plus=True, machine=0x8664)
    other = build(libraries=[Library("kernel32.DLL", ["readfile"])])
    files = {"1": image, "2": image, "3": rebuilt, "4": other, "5": build(), "6": b"", "7": b"MZ"}
    names = {k: "kernel32.readfile,kernel32.ord7,a.b.É#5,tool.exe.x" for k in "123"} | {"4": "kernel32.readfile"}
    variants = {"1": 2, "2": 2, "3": 2, "4": 1}
    store = spark.createDataFrame([(k, bytes(v)) for k, v in files.items()], "path string, content binary")
    got = {r["path"]: tuple(r)[1:] for r in file_fingerprints(store).collect()}
    assert got == {k: (md5(v).hexdigest(), sha256(v).hexdigest(),
                       md5(names[k].encode()).hexdigest() if k in names else None, variants.get(k))
                   for k, v in files.items()}


@pytest.mark.parametrize("broadcast", [0, 100])
def test_closure_searches_between_stored_libraries_only(spark, monkeypatch, broadcast):
    """Made-up graph: 300 names import the start of a chain of libraries that ends in a cycle."""
    monkeypatch.setattr(graph, "BROADCAST_PAIRS", broadcast)
    monkeypatch.setattr(graph, "TASK_EDGES", 50)
    rows, pin = [], graph.pin
    monkeypatch.setattr(graph, "pin", lambda df: rows.append((pinned := pin(df)).count()) or pinned)
    chain = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "c")]
    edges = spark.createDataFrame([(f"n{i}", "a") for i in range(300)] + chain, "name string, library string")
    got = {r["name"]: (r["reachable"], r["depth"]) for r in graph.dependency_closure(edges).collect()}
    assert got == {f"n{i}": (4, 4) for i in range(300)} | {"a": (3, 3), "b": (2, 2), "c": (2, 2), "d": (2, 2)}
    assert sum(rows) < 400

"""Ledger-writing jobs on working copies of the ledger, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from exemeta.session import new_work_dir
from exemeta.sources.tables import Collection
from tests import brute

SCALES = ["sf0.001", "sf0.01", "odd"]


def _ledger_rows(ledger):
    return [tuple(r) for r in ledger.read().collect()]


def expected_batch(folder, recorded: set, n: int) -> list[tuple]:
    """The rows one run takes: per label the n//2 smallest unrecorded listed paths, analyzed."""
    analyzed = {r[0]: r for r in brute.analyze_collection(folder)}
    out = []
    for lab in (0, 1):
        cands = sorted(
            (p for p, r in analyzed.items() if r[1] == lab and p not in recorded),
            key=lambda p: p.encode(),
        )
        out.extend(analyzed[p] for p in cands[: n // 2])
    return out


def _collect_nodes(plan, found):
    if "FileSourceScanExec" in plan.getClass().getName():
        found.append(plan)
    children = plan.children()
    for i in range(children.size()):
        _collect_nodes(children.apply(i), found)
    return found


def test_bounded_selection_skips_row_groups_of_a_sorted_store(spark, tables):
    """A run's selection (the smallest keys of a class, one of them missing) reads few row groups."""
    from exemeta.operators.analysis import analyze_paths

    c = Collection(spark, tables("sf0.01"))
    folder = new_work_dir(spark, "sorted-store")
    # Many small row groups in key order, as a store written sorted by path would have.
    (
        c.store().orderBy("path").coalesce(1).write.option("parquet.block.row.count.limit", 20)
        .parquet(folder)
    )
    store = spark.read.parquet(folder)
    chosen = [(r["path"], r["label"]) for r in
              c.listing().select("path").where("path like '0/%'").distinct().orderBy("path").limit(3)
              .selectExpr("path", "0 as label").collect()]
    # A made-up missing key that sorts among the chosen ones.
    missing = "0/00 not stored"
    selection = spark.createDataFrame(chosen + [(missing, 0)], "path string, label int")
    prev = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        narrowed = analyze_paths(selection, store, max_rows=4)
        got = sorted(tuple(r) for r in narrowed.collect())
        scans = _collect_nodes(narrowed._jdf.queryExecution().executedPlan(), [])
        read = sum(n.metrics().get("numOutputRows").get().value() for n in scans)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", prev)
    whole = sorted(tuple(r) for r in analyze_paths(selection, store).collect())
    assert got == whole
    assert {r[0] for r in got} == {p for p, _ in chosen} | {missing}
    assert [r[2] for r in got if r[0] == missing] == ["not_found"]
    assert read < store.count() / 4

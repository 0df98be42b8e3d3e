"""Ingest runs that survive interruption, and replaying a queue of run requests in order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exemeta import schema as S
from exemeta.functions.paths import class_label
from exemeta.operators.analysis import analyze_paths
from exemeta.operators.manifests import manifest_paths
from exemeta.operators.selection import new_paths, quota, rank_per_label, select_balanced
from exemeta.plans.ingest import store_analyzed
from exemeta.session import new_work_dir, pin
from exemeta.sources.ledger import ParquetLedger
from exemeta.sources.tables import path_exists

# Ranks counted together when a replayed run looks for the end of its quota.
RANK_BLOCK = 4096


class RunStopped(RuntimeError):
    """Raised when a run stops after its allowed number of chunks, with work left."""


@dataclass
class ResumableIngest:
    """An ``ingest_next_batch`` run whose selection and analysis are kept in ``run_dir``.

    The first attempt writes the run's selection and its analyzed rows (no bytes) as tables in
    the shared folder. Rows are then appended to the ledger in ``chunks`` groups, each its own
    commit. A restart reuses the same selection and rows, skips paths already recorded, and
    finishes the rest, so the run as a whole stores each selected path exactly once and never
    takes other paths in place of committed ones.
    """

    spark: SparkSession
    run_dir: str
    listing: DataFrame
    store: DataFrame
    ledger: ParquetLedger
    n: int = 10
    chunks: int = 4

    @property
    def _selection_path(self) -> str:
        return f"{self.run_dir}/selection"

    @property
    def _rows_path(self) -> str:
        return f"{self.run_dir}/analyzed"

    def _written(self, path: str) -> bool:
        return path_exists(self.spark, f"{path}/_SUCCESS")

    def selection(self) -> DataFrame:
        if not self._written(self._selection_path):
            chosen = select_balanced(self.listing, self.ledger.read(), self.n)
            chosen.write.mode("overwrite").parquet(self._selection_path)
        return self.spark.read.schema("path string, label int, rank int").parquet(
            self._selection_path
        )

    def analyzed(self) -> DataFrame:
        if not self._written(self._rows_path):
            chosen = self.selection()
            bound = 2 * (self.n // 2)
            rows = analyze_paths(chosen.select("path", "label"), self.store, max_rows=bound)
            rows.withColumn("_chunk", F.pmod(F.xxhash64("path"), F.lit(self.chunks))).write.mode(
                "overwrite"
            ).parquet(self._rows_path)
        return self.spark.read.parquet(self._rows_path)

    def run(self, max_chunks: int | None = None) -> DataFrame:
        """Append pending chunks (at most ``max_chunks`` this time); return the run's rows."""
        rows = self.analyzed()
        done = 0
        for chunk in range(self.chunks):
            pending = (
                rows.where(F.col("_chunk") == chunk)
                .drop("_chunk")
                .join(self.ledger.read().select("path"), "path", "left_anti")
            )
            if pending.where(~F.col("status").isin(*S.NOT_STORED)).isEmpty():
                continue
            if max_chunks is not None and done >= max_chunks:
                raise RunStopped(f"run in {self.run_dir} stopped after {done} chunk(s)")
            store_analyzed(self.ledger, pending)
            done += 1
        return rows.drop("_chunk")

    def stored_rows(self) -> DataFrame:
        """The ledger rows holding this run's selected paths."""
        chosen = self.selection().select("path")
        return self.ledger.read().join(chosen, "path", "left_semi").select(*S.LEDGER_COLUMNS)


def _run_candidates(
    requests: DataFrame, manifests: DataFrame, listing: DataFrame, store: DataFrame, ledger: ParquetLedger
) -> tuple[DataFrame, DataFrame]:
    """Every path that some request can take, analyzed once, with the id under which it would be stored.

    The first table has a row per path; ``rank`` is its place among the unrecorded listed paths of its class, and
    ``named_at`` the position of the first request for a manifest with it. The second has those of each manifest.
    """
    recorded = ledger.read()
    asked = requests.where("mode = 'manifest'").groupBy("manifest_id").agg(F.min("position").alias("position"))
    lines = manifest_paths(manifests).join(asked, "manifest_id").join(recorded.select("path"), "path", "left_anti")
    lines = pin(lines.select("manifest_id", "path", "position"))
    named = pin(lines.groupBy("path").agg(F.min("position").alias("named_at")))
    # Manifests record some paths first, so that later runs reach further down the listing.
    quotas = requests.where("mode = 'count' AND n > 1").agg(F.sum(F.expr("n div 2"))).first()[0] or 0
    reach = quotas + named.count() if quotas else 0
    ranked = rank_per_label(new_paths(listing, recorded), reach).select("path", "rank")
    work = pin(ranked.join(named, "path", "full").withColumn("label", class_label("path")))
    analyzed = analyze_paths(work.select("path", "label"), store, work.count(), class_only=False)
    numbered = pin(work.join(analyzed.drop("label"), "path").repartitionByRange("label", "rank").select(
        (F.lit(ledger.max_id() + 1) + F.monotonically_increasing_id()).alias("id"), *S.ANALYZED_COLUMNS, "rank", "named_at",
        (F.col("status") != S.NOT_FOUND).alias("found")))
    spark, place = ledger.spark, new_work_dir(ledger.spark, "run-candidates")
    numbered.write.parquet(f"{place}/paths")
    numbered.join(lines.select("manifest_id", "path"), "path").repartitionByRange("manifest_id").sortWithinPartitions(
        "manifest_id").write.parquet(f"{place}/manifests")
    return spark.read.parquet(f"{place}/paths"), spark.read.parquet(f"{place}/manifests")


def _last_ranks(free: DataFrame, q: int) -> tuple[dict[int, int], int, int]:
    """Per label the rank of the ``q``-th row of ``free``, or of its last one; how many of these rows are found, and not.

    Ranks are counted in blocks first, and only the block that holds the ``q``-th row is looked at.
    """
    block = F.floor(F.col("rank") / RANK_BLOCK)
    counts = free.groupBy("label", block.alias("block")).agg(F.count("*").alias("rows"), F.count_if("found").alias("found"))
    last, taken, found, cut = {}, {}, 0, {}
    for row in sorted(counts.collect(), key=lambda r: (r["label"], r["block"])):
        label, before = row["label"], taken.get(row["label"], 0)
        if label in cut or before == q:
            continue
        if before + row["rows"] > q:
            cut[label] = row["block"]
            continue
        taken[label] = before + row["rows"]
        found += row["found"]
        last[label] = (row["block"] + 1) * RANK_BLOCK - 1
    if cut:
        inside = F.lit(False)
        for label, at in cut.items():
            inside |= (F.col("label") == label) & F.col("rank").between(at * RANK_BLOCK, (at + 1) * RANK_BLOCK - 1)
        for row in sorted(free.where(inside).select("label", "rank", "found").collect()):
            if taken.get(row["label"], 0) < q:
                taken[row["label"]] = taken.get(row["label"], 0) + 1
                found += row["found"]
                last[row["label"]] = row["rank"]
    return last, found, sum(taken.values()) - found


def replay_ingest_runs(
    runs: DataFrame,
    manifests: DataFrame,
    listing: DataFrame,
    store: DataFrame,
    ledger: ParquetLedger,
) -> DataFrame:
    """Apply every requested run in order of ``requested_at`` then ``run_id``.

    Each run sees the ledger left by the ones before. Count runs take what
    :func:`ingest_next_batch` would (a null or negative ``n`` stores nothing), manifest runs what
    :func:`ingest_manifest` would. Returns one row per run: rows appended and ``not_found`` rejects.

    All paths that the requests can reach are analyzed once, before the first run. A run then only picks its
    rows and appends them. A count run takes all found paths up to some rank, so the last rank per class and the
    manifests applied tell which paths are recorded.
    """
    spark = runs.sparkSession
    order = F.row_number().over(Window.orderBy("requested_at", "run_id"))
    requests = pin(runs.select("run_id", "mode", "n", "manifest_id", order.alias("position")))
    paths, named = _run_candidates(requests, manifests, listing, store, ledger)
    reached: dict[int, int] = {}
    report = []
    for req in requests.orderBy("position").toLocalIterator():
        appended = rejected = 0
        behind = F.col("rank").isNull()
        for label in (0, 1):
            behind |= (F.col("label") == label) & (F.col("rank") > reached.get(label, 0))
        unnamed = F.col("named_at").isNull() | (F.col("named_at") >= req["position"])
        free = ~F.col("found") | (behind & unnamed)
        taken = None
        if req["mode"] == "count" and req["n"] is not None and req["n"] > 1:
            listed = paths.where(F.col("rank").isNotNull() & free)
            last, appended, rejected = _last_ranks(listed, quota(int(req["n"])))
            upto = F.lit(False)
            for label, rank in last.items():
                upto |= (F.col("label") == label) & (F.col("rank") <= rank)
                reached[label] = max(reached.get(label, 0), rank)
            taken = listed.where(upto)
        elif req["mode"] == "manifest" and req["manifest_id"] is not None:
            taken = named.where((F.col("manifest_id") == req["manifest_id"]) & free)
            appended, rejected = taken.agg(F.count_if("found"), F.count_if(~F.col("found"))).first()
        if appended:
            ledger.append(taken.where("found"))
        report.append((int(req["run_id"]), appended, rejected))
    return spark.createDataFrame(report, "run_id bigint, appended bigint, rejected bigint")

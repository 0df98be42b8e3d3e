"""A ledger stored in parts by path hash, so that changing some paths rewrites only their parts.

Layout under ``root``: every commit writes the parts it changed to ``data/<commit>/part=<k>`` and then creates
``commits/<commit>``, a small file that says which commit holds each part's rows. The highest commit is the live
table, and readers of an older one keep their files. A second writer that publishes the same commit fails.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exemeta import schema as S
from exemeta.session import pin

# Parts of a new ledger. A large one should have parts of a few hundred MB; Spark looks up to 32 folders up fastest.
PARTS = 32


class PartedLedger:
    """A ledger table of ``parts`` parts, each rewritten as a whole. The number is fixed by the first commit."""

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.parts = self._state(0)["parts"] if self.current() is not None else parts

    # -- commits ------------------------------------------------------------------------------

    def current(self) -> int | None:
        """The live commit, or None before the first."""
        found = self._fs.globStatus(self._Path(f"{self.root}/commits/[0-9]*"))
        return max((int(f.getPath().getName()) for f in found or []), default=None)

    def _state(self, commit: int | None) -> dict:
        """A commit's ``held`` (part to the commit that wrote it), largest id and number of parts."""
        if commit is None:
            return {"held": {}, "max_id": 0, "parts": self.parts}
        return json.loads("".join(r[0] for r in self.spark.read.text(f"{self.root}/commits/{commit}").collect()))

    def _publish(self, commit: int, state: dict) -> None:
        out = self._fs.create(self._Path(f"{self.root}/commits/{commit}"), False)
        try:
            out.write(bytearray(json.dumps(state).encode()))
        finally:
            out.close()

    # -- reads ----------------------------------------------------------------------------------

    def part_of(self, path: Column | str = "path") -> Column:
        return F.pmod(F.xxhash64(path), F.lit(self.parts)).cast("int")

    def read(self, commit: int | None = None, parts: list[int] | None = None) -> DataFrame:
        """The rows of the live table or of an earlier commit, or only those of some parts."""
        held = self._state(self.current() if commit is None else commit)["held"]
        folders = [f"{self.root}/data/{c}/part={p}" for p, c in held.items() if parts is None or int(p) in parts]
        if not folders:
            return self.spark.createDataFrame([], S.LEDGER_SCHEMA)
        return self.spark.read.schema(S.LEDGER_SCHEMA).parquet(*folders)

    # -- writes ---------------------------------------------------------------------------------

    def _write(self, rows: DataFrame, touched: list[int], state: dict) -> int:
        commit = (self.current() if self.current() is not None else -1) + 1
        place = f"{self.root}/data/{commit}"
        (rows.select(*S.LEDGER_COLUMNS, self.part_of().alias("part")).repartition("part")
         .write.mode("overwrite").partitionBy("part").parquet(place))
        written = self.spark.read.schema(T.StructType([*S.LEDGER_SCHEMA, T.StructField("part", T.IntegerType())])).parquet(place)
        found = written.groupBy("part").agg(F.max("id").alias("id")).collect()
        held = {p: c for p, c in state["held"].items() if int(p) not in touched} | {str(r["part"]): commit for r in found}
        self._publish(commit, {"held": held, "max_id": max([state["max_id"], *(r["id"] for r in found)]), "parts": self.parts})
        return commit

    def replace(self, rows: DataFrame) -> int:
        """Make ``rows`` (ledger columns) the whole table."""
        return self._write(rows, list(range(self.parts)), self._state(self.current()))

    def replace_paths(self, paths: DataFrame, rows: DataFrame) -> int | None:
        """Give ``paths`` exactly the ledger rows ``rows``, whose null ids become new ones; other rows stay.

        Only parts that hold rows to add or to drop are rewritten, and without any nothing is committed. Both
        arguments are read several times and should be pinned or stored.
        """
        state = self._state(self.current())
        asked = paths.select("path").distinct()
        parts = [r[0] for r in asked.select(self.part_of().alias("part")).distinct().collect()]
        before = self.read(parts=parts).join(asked, "path", "left_semi").select(*S.LEDGER_COLUMNS)
        # A row that is already there as wanted touches nothing.
        change = before.exceptAll(rows.select(*S.LEDGER_COLUMNS)).unionByName(rows.select(*S.LEDGER_COLUMNS).exceptAll(before))
        touched = [r[0] for r in change.select(self.part_of().alias("part")).distinct().collect()]
        if not touched:
            return None
        in_touched = self.part_of().isin(touched)
        new_id = F.lit(state["max_id"] + 1) + F.monotonically_increasing_id()
        numbered = pin(rows.where(in_touched).withColumn("id", F.coalesce("id", new_id)).select(*S.LEDGER_COLUMNS))
        kept = self.read(parts=touched).join(asked, "path", "left_anti").select(*S.LEDGER_COLUMNS)
        return self._write(kept.unionByName(numbered), touched, state)


def parted_ledger(spark: SparkSession, root: str, table: DataFrame, parts: int = PARTS) -> PartedLedger:
    """A new ledger at ``root`` holding ``table``'s rows."""
    ledger = PartedLedger(spark, root, parts)
    ledger.replace(table)
    return ledger

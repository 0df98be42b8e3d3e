"""Skipping recorded paths with a Bloom filter instead of an exact join.

The filter is a table. Every recorded path belongs to one block of 512 bits by its hash and sets some of them; blocks
are combined by a partially aggregated ``groupBy``. A candidate is looked up in its block alone, so the filter never
has to fit into one machine: Spark broadcasts a small one and joins a large one by block. Either way it is about two bytes
a path, where an exact join moves whole paths. A recorded path always tests positive, so no recorded file is
ever selected again; a false positive only postpones an unrecorded path to a later run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exemeta.operators.selection import list_class_objects

# 64-bit words in a block.
WORDS = 8

# Paths fall on blocks unevenly; this much more room makes up for the fuller ones.
SPARE = 1.3


def filter_shape(items: int, fpp: float) -> tuple[int, int]:
    """Bits ``m`` (a multiple of 64) and hash count ``k`` for ``items`` at rate ``fpp``."""
    items = max(items, 1)
    bits = max(64, math.ceil(-items * math.log(fpp) / (math.log(2) ** 2)))
    bits = ((bits + 63) // 64) * 64
    hashes = max(1, round(bits / items * math.log(2)))
    return bits, hashes


def path_bits(path: Column, hashes: int) -> list[Column]:
    """The words of a path's block with the path's own bits set."""
    places = F.transform(
        F.sequence(F.lit(1), F.lit(hashes)), lambda i: F.pmod(F.xxhash64(i, path), F.lit(64 * WORDS)).cast("int")
    )

    def word(w: int) -> Column:
        return F.aggregate(places, F.lit(0).cast("long"), lambda bits, p: F.when(
            F.shiftright(p, 6) == w, bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), p.bitwiseAND(F.lit(63))))
        ).otherwise(bits))

    return [word(w).alias(f"w{w}") for w in range(WORDS)]


def bloom_skip_processed(listing: DataFrame, ledger: DataFrame, fpp: float = 0.001) -> DataFrame:
    """Listed class paths that the ledger's Bloom filter says are not recorded."""
    recorded = ledger.select("path").distinct()
    bits, hashes = filter_shape(recorded.count(), fpp)
    blocks = math.ceil(bits * SPARE / (64 * WORDS))
    block = F.pmod(F.xxhash64("path"), F.lit(blocks)).alias("block")
    names = [f"w{w}" for w in range(WORDS)]
    table = recorded.select(block, *path_bits(F.col("path"), hashes)).groupBy("block").agg(
        *[F.bit_or(n).alias(f"held_{n}") for n in names]
    )
    asked = list_class_objects(listing).select("path", "label", block, *path_bits(F.col("path"), hashes))
    held = F.lit(True)
    for n in names:
        held &= F.col(n).bitwiseAND(F.coalesce(f"held_{n}", F.lit(0))) == F.col(n)
    return asked.join(table, "block", "left").where(~held).select("path", "label")

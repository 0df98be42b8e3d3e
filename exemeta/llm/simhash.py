"""SimHash near-duplicates: fingerprints of word shingles, linked within a small bit distance.

Pairs are found by the generalised pigeonhole principle. The fingerprint's bits are dealt into
parts that hold correlated bits together. A query may then differ in ``t_i`` bits of part ``i``,
where the ``t_i`` add up to ``distance - parts + 1`` (-1 leaves a part out): two fingerprints
within the distance agree that closely in at least one part, so no pair is lost. Each fingerprint
gets the thresholds that promise it the fewest candidates.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exemeta.llm.common import documents, ship, stored
from exemeta.llm.components import connected_components

BITS = 64
#: Bits of the blocks whose value counts estimate how many candidates a probe meets.
BLOCK = 8


def fingerprint(text: str | None, words: int) -> int:
    """Bit i is set if more than half of the shingles' hashes have it set; 0 without a word."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    last = ends[-n:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                       for a, b in zip(starts[:n].tolist(), last, strict=True)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 4096):
        block = np.unpackbits(hashes[i:i + 4096].view(np.uint8), bitorder="little")
        ones += block.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int((1 << np.flatnonzero(ones * 2 > n).astype(object)).sum())


def _fingerprints(batches, words: int):
    for batch in batches:
        values = [fingerprint(t.as_py(), words) for t in batch.column(1)]
        signed = np.array(values, np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["id", "fp"])


def _bits(values: np.ndarray) -> np.ndarray:
    """Rows of 64 zeros and ones, lowest bit first."""
    raw = np.ascontiguousarray(values, "<i8").view(np.uint8)
    return np.unpackbits(raw, bitorder="little").reshape(-1, BITS)


def _together(batches):
    """How often two bits are set together, summed over the fingerprints of a task."""
    total = np.zeros((BITS, BITS), np.int64)
    for batch in batches:
        for i in range(0, len(batch), 65536):
            x = _bits(batch.column(0).to_numpy()[i:i + 65536]).astype(np.float32)
            total += np.rint(x.T @ x).astype(np.int64)
    yield pa.RecordBatch.from_pydict({"cell": np.arange(BITS * BITS), "n": total.ravel()})


def _block_values(batches, blocks: list[list[int]]):
    """How often each block of bits takes each value."""
    counts = np.zeros((len(blocks), 1 << BLOCK), np.int64)
    for batch in batches:
        x = _bits(batch.column(0).to_numpy())
        for k, block in enumerate(blocks):
            counts[k] += np.bincount(x[:, block] @ (1 << np.arange(len(block))), minlength=1 << BLOCK)
    yield pa.RecordBatch.from_pydict({"cell": np.arange(counts.size), "n": counts.ravel()})


def _summed(df: DataFrame, task, size: int) -> np.ndarray:
    rows = df.mapInArrow(task, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(size)
    for cell, n in rows:
        out[cell] = n
    return out


def correlated_parts(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts; each part grows by the free bit most correlated with it."""
    share = np.diag(together) / max(n, 1)
    cov = together / max(n, 1) - np.outer(share, share)
    spread = np.sqrt(np.maximum(np.diag(cov), 1e-12))
    strength = np.abs(cov / np.outer(spread, spread))
    np.fill_diagonal(strength, 0)
    free, out = list(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        part = [max(free, key=lambda b: strength[b, free].sum())]
        while len(part) < size:
            rest = [b for b in free if b not in part]
            part.append(max(rest, key=lambda b: strength[b, part].sum()))
        out.append(sorted(part))
        free = [b for b in free if b not in part]
    return out


def _near_shares(bits: np.ndarray, blocks: list[list[int]], counts: np.ndarray, far: int) -> np.ndarray:
    """Expected share of fingerprints within 0..far bits of each row in one part.

    Blocks count as independent, so their distance distributions convolve.
    """
    apart = np.bitwise_count(np.arange(1 << BLOCK)[:, None] ^ np.arange(1 << BLOCK))
    out = np.zeros((len(bits), far + 1))
    out[:, 0] = 1
    for block, n in zip(blocks, counts, strict=True):
        by = np.stack([(apart == d) @ n for d in range(far + 1)], 1) / max(n.sum(), 1)
        mine = by[bits[:, block] @ (1 << np.arange(len(block)))]
        out = np.stack([sum(out[:, j] * mine[:, d - j] for j in range(d + 1)) for d in range(far + 1)], 1)
    return out.cumsum(1)


def thresholds(shares: list[np.ndarray], distance: int) -> np.ndarray:
    """Per row the part thresholds, -1 or more, with the right sum and the least expected work.

    Dynamic programming over the parts and the sum spent so far.
    """
    rows, parts = len(shares[0]), len(shares)
    budget = distance + 1  # thresholds shifted by one: each is 0 or more
    best = np.full((rows, budget + 1), np.inf)
    best[:, 0] = 0
    choice = np.zeros((parts, rows, budget + 1), np.int8)
    for i, share in enumerate(shares):
        cost = np.concatenate([np.zeros((rows, 1)), share + 1e-9 * np.arange(1, budget + 1)], 1)
        new = np.full_like(best, np.inf)
        for total in range(budget + 1):
            options = np.stack([best[:, total - t] + cost[:, t] for t in range(total + 1)], 1)
            choice[i, :, total] = options.argmin(1)
            new[:, total] = options.min(1)
        best = new
    out, left = np.zeros((rows, parts), np.int64), np.full(rows, budget)
    for i in reversed(range(parts)):
        out[:, i] = choice[i, np.arange(rows), left]
        left -= out[:, i]
    return out - 1


def _keys(batches, parts, blocks, counts, distance: int):
    """Rows (part, key, fp, probe): a fingerprint's own keys, and the keys it probes."""
    for batch in batches:
        values = batch.column(0).to_numpy()
        for i in range(0, len(values), 8192):
            fps = values[i:i + 8192]
            bits = _bits(fps)
            near = [_near_shares(bits, b, c, distance) for b, c in zip(blocks, counts, strict=True)]
            allowed = thresholds(near, distance)
            for p, part in enumerate(parts):
                keys = bits[:, part].astype(np.int64) @ (1 << np.arange(len(part)))
                yield _rows(p, keys, fps, False)
                for flips in range(distance + 1):
                    on = allowed[:, p] >= flips
                    for chosen in combinations(range(len(part)), flips):
                        if on.any():
                            yield _rows(p, keys[on] ^ sum(1 << b for b in chosen), fps[on], True)


def _rows(part: int, keys: np.ndarray, fps: np.ndarray, probe: bool) -> pa.RecordBatch:
    n = len(keys)
    return pa.RecordBatch.from_pydict({
        "part": np.full(n, part, np.int32), "key": keys, "fp": fps, "probe": np.full(n, probe)})


def close_fingerprints(fps: DataFrame, distance: int, parts: int = 3) -> DataFrame:
    """All pairs ``(a, b)`` of distinct values in column ``fp`` at most ``distance`` bits apart.

    A pair may appear twice, once from either side.
    """
    fps = fps.select("fp")
    together = _summed(fps, _together, BITS * BITS).reshape(BITS, BITS)
    n = fps.count()
    groups = correlated_parts(together, n, parts)
    blocks = [[g[i:i + BLOCK] for i in range(0, len(g), BLOCK)] for g in groups]
    flat = [b for part in blocks for b in part]
    counted = _summed(fps, partial(_block_values, blocks=flat), len(flat) << BLOCK).reshape(len(flat), -1)
    cuts = np.cumsum([len(b) for b in blocks])[:-1]
    counts = np.split(counted, cuts)
    keys = fps.mapInArrow(
        partial(_keys, parts=groups, blocks=blocks, counts=counts, distance=distance),
        "part int, key long, fp long, probe boolean")
    own = keys.where("not probe").select("part", "key", F.col("fp").alias("a"))
    probes = keys.where("probe").select("part", "key", F.col("fp").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return probes.join(own, ["part", "key"]).where((F.col("a") != F.col("b")) & close).select("a", "b")


def simhash_groups(docs: DataFrame, words: int = 3, distance: int = 2, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(id, fp, component)`` per row: its fingerprint and the smallest id it reaches by links.

    Documents link if their fingerprints differ in at most ``distance`` bits. Words are runs
    without ASCII white space, lower-cased in A-Z; a text of fewer than ``words`` words is one
    shingle, and a null or blank text has fingerprint 0. Equal fingerprints are merged before
    the search, so a group of copies costs one row there whatever its size. Repeated rows keep
    their number; an empty table gives an empty result; other columns are ignored.
    """
    ship(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stored(rows.mapInArrow(partial(_fingerprints, words=words), "id long, fp long"), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("first")), "simhash-distinct")
    pairs = close_fingerprints(distinct, distance)
    edges = (pairs.join(distinct.select(F.col("fp").alias("a"), F.col("first").alias("u")), "a")
             .join(distinct.select(F.col("fp").alias("b"), F.col("first").alias("v")), "b"))
    roots = connected_components(edges)
    named = distinct.join(roots, distinct["first"] == roots["node"], "left").select(
        "fp", F.coalesce("component", "first").alias("component"))
    return prints.join(named, "fp").select("id", "fp", "component")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, 2 bits apart or fewer."""
    found = simhash_groups(documents(spark, folder), words=3, distance=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def keep_first_of_groups(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` without the documents whose group has a smaller doc_id."""
    found = simhash_groups(docs, words, distance).where("id != component").select(F.col("id").alias("doc_id"))
    return docs.join(found.distinct(), "doc_id", "left_anti").select(*docs.columns)

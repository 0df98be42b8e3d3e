"""Near-duplicate embeddings: learnt binary codes, multi-index Hamming tables, exact cosine.

Iterative quantisation learns a rotation that spreads the vectors evenly over binary codes. A code
is cut into parts, each the key of a hash table. Two unit vectors with cosine ``c`` or more lie
within ``2 - 2c`` squared. In at least one part they use up no more than an equal share of it. Where
their bits differ there, they lie on both sides of zero, so their squared distances from zero add up to
that share at most, and those of one of the two to half of it. Every vector therefore probes the keys
that flip such bits, and no link is lost. It is sent once for all keys that begin alike, and the task that
holds them looks up the other bits. Candidates are checked with the original vectors in double precision.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exemeta.llm.common import ship, stored
from exemeta.llm.components import connected_components

#: Vectors of one crowded table cell that a task compares at a time.
BLOCK = 1500

#: Leading key bits that decide which task looks a probe up.
PREFIX_BITS = 10

#: Vectors of one table and prefix that a task holds, and candidates it makes at a time.
RESIDENTS, CANDIDATES = 50_000, 1 << 18

#: Probes also tell a vector's distance from zero in each bit, rounded down to these steps and at most 15 of them.
LEVELS = 60


def learn_rotation(sample: np.ndarray, rounds: int = 30, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Mean and rotation (at most 64 columns) that make the signs of rotated vectors balanced bits.

    Starts from the principal axes under a random turn, then alternates between the nearest corners
    of the cube and the rotation that fits them best.
    """
    mean = sample.mean(0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :64]
    projected = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        corners = np.where(projected @ turn >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(projected.T @ corners)
        turn = left @ right
    return mean, axes @ turn


def _unit(batch: pa.RecordBatch, column: int) -> np.ndarray:
    x = batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _flips(near: np.ndarray, allowed: np.ndarray | float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (row, mask, spent) whose flipped bits' squared distances from zero add up to ``allowed`` at most."""
    rows, masks, spent = np.arange(len(near)), np.zeros(len(near), np.int64), np.zeros(len(near))
    allowed = np.broadcast_to(allowed, len(near))
    for bit in range(near.shape[1]):
        more = spent + near[rows, bit]
        ok = more <= allowed[rows]
        rows, spent = np.concatenate([rows, rows[ok]]), np.concatenate([spent, more[ok]])
        masks = np.concatenate([masks, masks[ok] | (1 << bit)])
    return rows, masks, spent


def _coded(batches, mean: np.ndarray, rotation: np.ndarray, allowed: float):
    """Rows (id, code, most, levels, near): a vector's bits, and its distance from zero in each, in steps and squared.

    ``most`` is how many bits a link may flip on this vector's side, for all its parts together.
    """
    for batch in batches:
        for i in range(0, len(batch), 2000):
            some = batch.slice(i, 2000)
            z = (_unit(some, 1) - mean) @ rotation
            code = np.packbits(np.pad(z >= 0, ((0, 0), (0, 64 - z.shape[1]))), axis=1, bitorder="little").view("<i8")[:, 0]
            most = (np.cumsum(np.sort(z ** 2, 1), 1) <= allowed * 1.000001).sum(1).astype(np.int32)
            near = pa.array([row.tobytes() for row in (z ** 2).astype("<f4")], pa.binary())
            steps = np.minimum(np.abs(z) * LEVELS, 15).astype(np.uint8)
            steps = np.pad(steps, ((0, 0), (0, 64 - z.shape[1])))
            levels = pa.array([row.tobytes() for row in steps[:, :32] | steps[:, 32:] << 4], pa.binary())
            yield pa.RecordBatch.from_pydict({"id": some.column(0), "code": code, "most": most, "levels": levels, "near": near})


def _levels(packed: np.ndarray) -> np.ndarray:
    both = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), 32)
    return np.concatenate([both & 15, both >> 4], axis=1)


def _key(code: np.ndarray, part: range) -> np.ndarray:
    return code >> part.start & ((1 << len(part)) - 1)


def _probes(batches, parts: list[range], allowed: float):
    """Rows (part, prefix, id, code, most, levels, left), one for every prefix that a vector probes.

    ``left`` is what the other bits of the key may still use up.
    """
    for batch in batches:
        for i in range(0, len(batch), 2000):
            some = batch.slice(i, 2000)
            code = some.column(1).to_numpy()
            near = np.frombuffer(b"".join(some.column(4).to_pylist()), "<f4").reshape(len(some), -1)
            for p, part in enumerate(parts):
                bits = part[:PREFIX_BITS]
                rows, masks, spent = _flips(near[:, bits], allowed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), p, np.int32)), pa.array((_key(code, bits)[rows] ^ masks).astype(np.int32)),
                     *(some.column(c).take(pa.array(rows)) for c in range(4)), pa.array((allowed - spent).astype(np.float32))],
                    ["part", "prefix", "id", "code", "most", "levels", "left"])


def _looked_up(held: dict[str, np.ndarray], probes: dict[str, np.ndarray], parts: list[range], apart_by: float):
    """Pairs (a, b) of probing and held vectors that share a probed key and may link, but no table's own key.

    Where their bits differ, the distances of both from zero add up, and the squares of the sums to ``apart_by`` at most.
    """
    part = parts[probes["part"][0]]
    bits = part[:PREFIX_BITS]
    steps = _levels(probes["levels"])
    # Rounding may make a flip look dearer than it is.
    rows, masks, _ = _flips((steps[:, part[PREFIX_BITS:]] / LEVELS) ** 2, probes["left"] * 1.00001 + 1e-7)
    elsewhere = (masks != 0) | (_key(probes["code"], bits) != probes["prefix"])[rows]
    rows, masks = rows[elsewhere], masks[elsewhere]
    wanted = _key(probes["code"], part)[rows] >> len(bits) ^ masks
    low, high = (np.searchsorted(held["rest"], wanted, side) for side in ("left", "right"))
    hit = high > low
    rows, low, sizes = rows[hit], low[hit], (high - low)[hit]
    ends = np.cumsum(sizes)
    start = 0
    while start < len(rows):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - sizes[start] + CANDIDATES, "right")))
        some = sizes[start:stop]
        a = np.repeat(rows[start:stop], some)
        b = np.arange(len(a)) - np.repeat(np.cumsum(some) - some, some) + np.repeat(low[start:stop], some)
        apart = probes["code"][a] ^ held["code"][b]
        keep = np.bitwise_count(apart.view(np.uint64)) <= np.maximum(probes["most"][a], held["most"][b])
        for other in parts:
            keep &= _key(apart, other) != 0
        a, b = a[keep], b[keep]
        differ = np.unpackbits(apart[keep].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        both = ((steps[a] + held["steps"][b]) * differ).astype(np.float32)
        near = np.einsum("ij,ij->i", both, both) <= apart_by * LEVELS ** 2 * 1.0001
        a, b = probes["id"][a[near]], held["id"][b[near]]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
        start = stop


def _look_up(batches, parts: list[range], apart_by: float):
    """Look probes up among the vectors of their table, prefix and block, which arrive before them."""
    cell, found = None, []
    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
        change = np.any([np.diff(rows[n]) != 0 for n in ("part", "prefix", "block", "probes")], axis=0)
        edges = [0, *(np.flatnonzero(change) + 1).tolist(), len(batch)]
        for i, j in zip(edges[:-1], edges[1:], strict=True):
            some = {n: v[i:j] for n, v in rows.items()}
            here = tuple(int(some[n][0]) for n in ("part", "prefix", "block"))
            if here != cell:
                cell, found, held = here, [], None
            if not some["probes"][0]:
                found.append(some)
            elif found:
                if held is None:
                    part = parts[cell[0]]
                    held = {n: np.concatenate([f[n] for f in found]) for n in ("id", "code", "most", "levels")}
                    held["steps"] = _levels(held.pop("levels"))
                    held["rest"] = _key(held["code"], part) >> len(part[:PREFIX_BITS])
                    order = np.argsort(held["rest"], kind="stable")
                    held = {n: v[order] for n, v in held.items()}
                for k in range(0, j - i, 20_000):
                    yield from _looked_up(held, {n: v[k:k + 20_000] for n, v in some.items()}, parts, apart_by)


def _labels(links: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches within a block of links."""
    far, a, b = np.iinfo(np.int64).max, a.copy(), b.copy()
    while True:
        new_b = np.minimum(b, np.where(links, a[:, None], far).min(0, initial=far))
        new_a = np.minimum(a, np.where(links, new_b, far).min(1, initial=far))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def _compare(rows: dict[str, np.ndarray], cosine: float, masks: list[int]) -> tuple[np.ndarray, ...]:
    """Links among the vectors of one pair of blocks: ids, numbers of links, smallest ids reached.

    A pair that shares the key of an earlier table is left to that table.
    """
    alone = rows["low"][0] == rows["high"][0]
    first = np.flatnonzero(rows["block"] == rows["low"][0])
    second = first if alone else np.flatnonzero(rows["block"] == rows["high"][0])
    links = rows["unit"][first] @ rows["unit"][second].T >= cosine
    apart = rows["code"][first][:, None] ^ rows["code"][second]
    for mask in masks[:rows["part"][0]]:
        links &= (apart & mask) != 0
    if alone:
        np.fill_diagonal(links, False)
    if not links.any():
        return (np.zeros(0, np.int64),) * 3
    a, b, copies = rows["id"][first], rows["id"][second], rows["copies"]
    reach_a, reach_b = _labels(links, a, b)
    if alone:
        return a, links @ copies[second], np.minimum(reach_a, reach_b)
    return (np.concatenate([a, b]), np.concatenate([links @ copies[second], links.T @ copies[first]]),
            np.concatenate([reach_a, reach_b]))


def _compare_cells(batches, cosine: float, masks: list[int]):
    """Compare the rows of each pair of blocks, which arrive sorted, one after the other."""
    names = ("part", "key", "low", "high")

    def compared(batch: pa.RecordBatch, starts: np.ndarray):
        rows = {n: batch.column(n).to_numpy() for n in (*names, "block", "id", "code", "copies")}
        rows["unit"] = _unit(batch, batch.schema.get_field_index("embedding"))
        found = [_compare({n: v[i:j] for n, v in rows.items()}, cosine, masks)
                 for i, j in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True) if j - i > 1]
        if found:
            ids, n, reach = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(x).filter(pa.array(n > 0)) for x in (ids, n, reach)],
                                             ["id", "n", "reach"])
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        new = np.any([np.diff(batch.column(n).to_numpy()) != 0 for n in names], axis=0)
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        yield from compared(batch, starts)
        rest = batch.slice(int(starts[-1]))
    if rest is not None:
        yield from compared(rest, np.array([0, len(rest)]))


def _verified(batches, cosine: float):
    for batch in batches:
        if len(batch):
            near = (_unit(batch, 1) * _unit(batch, 4)).sum(1) >= cosine
            keep = pa.array(near)
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(keep) for i in (0, 2, 3, 5)],
                                             ["a", "copies_a", "b", "copies_b"])


def _usable(vector: Column) -> Column:
    """True for a vector of finite components that aren't all zero."""
    big = float("inf")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < big))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def embedding_groups(vectors: DataFrame, cosine: float = 0.95, sample: int = 10_000, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """``(id, n_links, component)`` per row: vectors linked directly, and the smallest id reached.

    Vectors link at a cosine of ``cosine`` or more. Null and zero vectors and those with a null or
    non-finite component link with nothing, and vectors of different lengths not with each other. Equal vectors are merged before the search and count as links of each other afterwards. The
    rotation is learnt from at most ``sample`` vectors of a length, which affects speed only; every vector is
    coded, probed and checked. Vectors in the same table cell are compared in blocks inside tasks,
    so a crowd of near copies is never listed pair by pair; only pairs that share no key are.
    """
    spark = vectors.sparkSession
    ship(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("embedding"))
    usable = rows.where(_usable(F.col("embedding")))
    widths = [r[0] for r in usable.select(F.size("embedding")).distinct().collect()]
    if not widths:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    known = reduce(DataFrame.unionByName, [
        _linked(usable.where(F.size("embedding") == width), cosine, sample) for width in sorted(widths)])
    usable_key = F.when(_usable(F.col("embedding")), F.col("embedding"))
    found = rows.select("id", usable_key.alias("embedding")).join(known, "embedding", "left")
    return found.select("id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                        F.coalesce("component", "id").alias("component"))


def _linked(usable: DataFrame, cosine: float, sample: int) -> DataFrame:
    """``(embedding, n_links, component)`` per distinct vector; all have the same length."""
    drawn = usable.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()["embedding"].tolist()
    x = np.stack(drawn).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    mean, rotation = learn_rotation(x / np.linalg.norm(x, axis=1, keepdims=True))
    distinct = stored(usable.groupBy("embedding").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    bits = rotation.shape[1]
    n_parts = max(1, min(bits, round(bits / math.log2(max(distinct.count(), 4)))))
    cuts = np.linspace(0, bits, n_parts + 1).astype(int)
    parts = [range(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    masks = [int(np.array([sum(1 << b for b in p)], np.uint64).view(np.int64)[0]) for p in parts]
    allowed = (1 - cosine) * 1.00001
    coded = stored(distinct.select("id", "embedding").mapInArrow(
        partial(_coded, mean=mean, rotation=rotation, allowed=allowed), "id long, code long, most int, levels binary, near binary"), "codes")
    keys = F.array(*[F.shiftrightunsigned("code", p.start).bitwiseAND(F.lit((1 << len(p)) - 1)) for p in parts])
    own = coded.select("id", "code", "most", "levels", F.posexplode(keys).alias("part", "key"))

    # Pairs with a key in common, compared block against block.
    crowd = own.groupBy("part", "key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    cells = (own.join(crowd, ["part", "key"]).join(distinct, "id")
             .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    cell = ["part", "key", "low", "high"]
    inside = cells.repartition(*cell).sortWithinPartitions(*cell).select(
        *cell, "block", "id", "code", "copies", "embedding").mapInArrow(
        partial(_compare_cells, cosine=cosine, masks=masks), "id long, n long, reach long")

    # Pairs without one, found by probing. Every prefix of a table has a row in ``sizes``, however many vectors there are.
    held = own.select("part", F.col("key").bitwiseAND(F.lit((1 << PREFIX_BITS) - 1)).cast("int").alias("prefix"), "id", "code", "most", "levels")
    sizes = held.groupBy("part", "prefix").agg(F.ceil(F.count("*") / RESIDENTS).cast("int").alias("blocks"))
    probes = coded.mapInArrow(partial(_probes, parts=parts, allowed=allowed / n_parts),
                              "part int, prefix int, id long, code long, most int, levels binary, left float")
    placed = held.join(F.broadcast(sizes), ["part", "prefix"]).select(
        "part", "prefix", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(False).alias("probes"),
        "id", "code", "most", "levels", F.lit(0).cast("float").alias("left"))
    sent = probes.join(F.broadcast(sizes), ["part", "prefix"]).select(
        "part", "prefix", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("probes"),
        "id", "code", "most", "levels", "left")
    cell = ["part", "prefix", "block"]
    pairs = placed.unionByName(sent).repartition(*cell).sortWithinPartitions(*cell, "probes").mapInArrow(
        partial(_look_up, parts=parts, apart_by=2 - 2 * cosine), "a long, b long").distinct()
    left = distinct.select(F.col("id").alias("a"), F.col("embedding").alias("va"), F.col("copies").alias("copies_a"))
    right = distinct.select(F.col("id").alias("b"), F.col("embedding").alias("vb"), F.col("copies").alias("copies_b"))
    outside = pairs.join(left, "a").join(right, "b").select("a", "va", "copies_a", "b", "vb", "copies_b").mapInArrow(
        partial(_verified, cosine=cosine), "a long, copies_a long, b long, copies_b long")
    each = F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.col("copies_b").alias("n"), F.col("b").alias("reach")),
        F.struct(F.col("b").alias("id"), F.col("copies_a").alias("n"), F.col("a").alias("reach")))).alias("s")
    links = stored(inside.unionByName(outside.select(each).select("s.*")), "vector-links")

    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    roots = connected_components(links.select(F.col("id").alias("u"), F.col("reach").alias("v")))
    return distinct.join(counts, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and keeper of every embedding at a cosine of 0.95."""
    found = embedding_groups(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))

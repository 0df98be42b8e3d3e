"""Remove passages that occur earlier in the corpus, byte by byte, however documents overlap.

A string of ``length`` bytes is removed wherever it also starts earlier. Suffix sorting finds such
strings, but no single sort could hold the corpus. So every string is given an anchor that depends
on its bytes alone: the place within it whose next 24 bytes hash lowest. Equal strings have equal
anchors, so anchors seen once are dropped. Digests tell which of the others have equal text around
them, and where that text differs, it is dealt out by anchor. Text around a very common anchor is first
parted by a second, longer one. Each task then builds Burrows-Wheeler
transforms of the pieces it got and expands common prefixes by increasing length up to ``length``,
which groups the equal strings exactly.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exemeta.llm.bwt import BREAK, same_strings
from exemeta.llm.common import documents, ship, stored
from exemeta.llm.tokens import in_parts

#: Bytes hashed for an anchor.
GRAM = 24

#: Bytes in one transform, a bound on memory. More pieces than that with the same anchors are compared string by string.
TRANSFORM = 1 << 20

#: Runs gathered before they leave a task.
MANY = 10_000

#: Kinds of pieces around an anchor from which they are parted by a second anchor.
CROWD = 1000


def _hashes(raw: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """Hash of the ``gram`` bytes from each position."""
    x = raw.astype(np.uint64)
    for k in (1, 2, 4):
        x = x[:-k] | (x[k:] << np.uint64(8 * k))
    n = len(raw) - gram + 1
    h = x[:n] * np.uint64(0x9E3779B97F4A7C15)
    for k in sorted({*range(8, gram - 7, 8), gram - 8}):
        h = (h ^ (h >> np.uint64(29)) ^ x[k:k + n]) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def anchors(raw: np.ndarray, length: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share an anchor: the anchor's hash, the first start, their number.

    ``raw`` holds texts with a break after each. Strings across a break are left out. Of equal
    hashes the leftmost counts, whose place in the low bits of the key keeps it apart.
    """
    found = []
    bits = np.uint64((1 << 20) - 1)
    step = (1 << 20) - length
    breaks = np.flatnonzero(raw == BREAK)
    for at in range(0, max(len(raw) - length + 1, 0), step):
        part = raw[at:at + step + length - 1]
        h = _hashes(part, gram)
        low = (h & ~bits) | np.arange(len(h), dtype=np.uint64)
        span, width = length - gram + 1, 1
        while width * 2 <= span:
            low, width = np.minimum(low[:-width], low[width:]), width * 2
        if span > width:
            low = np.minimum(low[:width - span], low[span - width:])
        place = (low & bits).astype(np.int64)
        start = np.arange(len(place)) + at
        ahead = np.append(breaks, len(raw))[np.searchsorted(breaks, start)]
        whole = ahead >= start + length
        change = np.ones(len(place), bool)
        change[1:] = (np.diff(place) != 0) | ~whole[:-1]
        first = np.flatnonzero(change & whole)
        # A run ends at the next change or where strings stop being whole.
        stop = np.append(np.flatnonzero(change | ~whole), len(place))
        n = stop[np.searchsorted(stop, first, side="right")] - first
        found.append((h[place[first]].view(np.int64), first + at, n))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _raw(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _anchored(batches, length: int, digests: bool = False):
    """Rows (anchor, id, start, n) for every document, and a digest of the text they span if asked for."""
    for batch in in_parts(batches, 4 << 20):
        texts = [_raw(t.as_py()) + b"\xff" for t in batch.column(1)]
        begins = np.cumsum([0, *map(len, texts)])
        text = b"".join(texts)
        anchor, start, n = anchors(np.frombuffer(text, np.uint8), length)
        row = np.searchsorted(begins, start, side="right") - 1
        found = {"anchor": pa.array(anchor), "id": batch.column(0).take(pa.array(row)),
                 "start": pa.array((start - begins[row]).astype(np.int32)), "n": pa.array(n.astype(np.int16))}
        if digests:
            spans = zip(start.tolist(), (start + n + length - 1).tolist(), strict=True)
            digest = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in spans), np.uint64, len(start))
            found["digest"] = pa.array(digest.view(np.int64))
        yield pa.RecordBatch.from_pydict(found)


def _zipped(batches):
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        zipped = pa.array([pack(_raw(t.as_py())) for t in batch.column(1)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), zipped, *batch.columns[2:]],
                                         ["id", "zipped", *batch.schema.names[2:]])


_unzip = zstandard.ZstdDecompressor().decompress


def _parted(pieces: list[bytes], length: int, gram: int):
    """Runs of strings in these pieces that share an anchor of ``gram`` bytes: the anchor, piece, start and number."""
    begins = np.cumsum([0, *(len(p) + 1 for p in pieces)])
    anchor, start, n = anchors(np.frombuffer(b"\xff".join([*pieces, b""]), np.uint8), length, gram)
    piece = np.searchsorted(begins, start, side="right") - 1
    return anchor, piece, start - begins[piece], n


def _cut_out(batches, length: int, crowd: int):
    """Rows (anchor, second, id, start, piece): the text around each anchor of a document's list."""
    for batch in in_parts(batches):
        batch = batch.filter(batch.column(2).is_valid())
        lists = batch.column(2)
        found = lists.flatten()
        anchor, start, n, kinds = (found.field(c).to_numpy() for c in ("anchor", "start", "n", "kinds"))
        row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        texts = [_unzip(z.as_py()) for z in batch.column(1)]
        spans = zip(row.tolist(), start.tolist(), (start + n + length - 1).tolist(), strict=True)
        pieces = [texts[r][a:b] for r, a, b in spans]
        few, crowded = np.flatnonzero(kinds < crowd), np.flatnonzero(kinds >= crowd)
        # Few different strings share four fifths of their bytes.
        second, piece, ahead, n = _parted([pieces[i] for i in crowded.tolist()], length, max(GRAM, length * 4 // 5))
        at = np.concatenate([few, crowded[piece]])
        spans = zip(crowded[piece].tolist(), ahead.tolist(), (ahead + n + length - 1).tolist(), strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[at]), pa.array(np.concatenate([np.zeros(len(few), np.int64), second])),
             batch.column(0).take(pa.array(row[at])),
             pa.array(start[at] + np.concatenate([np.zeros(len(few), np.int64), ahead])),
             pa.array([*(pieces[i] for i in few.tolist()), *(pieces[i][a:b] for i, a, b in spans)], pa.binary())],
            ["anchor", "second", "id", "start", "piece"])


def _repeats(pieces: list[bytes], ids: np.ndarray, starts: np.ndarray, length: int):
    """Rows (id, start, n) of strings in these distinct pieces that also start earlier in another.

    ``ids`` and ``starts`` tell where each piece occurs first.
    """
    sizes = np.array([len(p) + 1 for p in pieces])
    begins = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"\xff".join([*pieces, b""]), np.uint8)
    order, group = same_strings(text, length)
    piece = np.searchsorted(begins, order, side="right") - 1
    whole = order - begins[piece] + length < sizes[piece]
    order, group, piece = order[whole], group[whole], piece[whole]
    at = starts[piece] + order - begins[piece]
    ranked = np.lexsort((at, ids[piece], group))
    order, group = order[ranked], group[ranked]
    again = np.sort(order[1:][np.diff(group) == 0])
    if not len(again):
        return (np.zeros(0, np.int64),) * 3
    first = np.concatenate([[0], np.flatnonzero(np.diff(again) != 1) + 1])
    n = np.diff(np.append(first, len(again)))
    begin = again[first]
    piece = np.searchsorted(begins, begin, side="right") - 1
    return ids[piece], starts[piece] + begin - begins[piece], n


def _add(group: dict[bytes, tuple[int, int]], piece: bytes, place: tuple[int, int], length: int):
    """Keep the place where a piece occurs first, and return its other places as runs (id, start, n)."""
    first = group.get(piece)
    if first is None:
        group[piece] = place
        return []
    group[piece] = min(first, place)
    return [(*max(first, place), len(piece) - length + 1)]


def _by_string(group: dict[bytes, tuple[int, int]], length: int):
    """Runs (id, start, n) of strings that also start earlier in another of these pieces, one string each."""
    pieces = [*group]
    own, piece, start, _ = _parted(pieces, length, length)
    order = np.argsort(own)
    same = np.diff(own[order]) == 0
    order = order[np.append(same, False) | np.append(False, same)]
    strings: dict[bytes, tuple[int, int]] = {}
    last = None
    for h, p, a in zip(own[order].tolist(), piece[order].tolist(), start[order].tolist(), strict=True):
        if h != last:
            strings, last = {}, h
        doc, begin = group[pieces[p]]
        yield from _add(strings, pieces[p][a:a + length], (doc, begin + a), length)


def _transformed(batches, length: int, most: int):
    """Search the pieces, which arrive sorted by their anchors, about ``most`` bytes at a time.

    Equal strings share their anchors and their place beside them, so a piece alone with its anchors
    holds nothing to find.
    """
    held: list[tuple[bytes, tuple[int, int]]] = []
    group: dict[bytes, tuple[int, int]] = {}
    again: list[tuple[int, int, int]] = []
    size, key = 0, None

    def rows(columns):
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["id", "start", "n"])

    def search(pieces):
        ids, starts = (np.array([place[i] for _, place in pieces]) for i in (0, 1))
        return rows(_repeats([piece for piece, _ in pieces], ids, starts, length))

    def finished():
        """Search what is held once it suffices, and a large group by itself."""
        nonlocal held, size
        more = sum(map(len, group)) + len(group)
        if more > most:
            for run in _by_string(group, length):
                again.append(run)
                if len(again) >= MANY:
                    yield rows(zip(*again, strict=True))
                    again.clear()
        elif len(group) > 1:
            held += group.items()
            size += more
        if size >= most:
            yield search(held)
            held, size = [], 0

    for batch in batches:
        for anchor, second, doc, start, piece in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
            if (anchor, second) != key:
                yield from finished()
                group, key = {}, (anchor, second)
            again += _add(group, piece, (doc, start), length)
            if len(again) >= MANY:
                yield rows(zip(*again, strict=True))
                again.clear()
    yield from finished()
    if held:
        yield search(held)
    if again:
        yield rows(zip(*again, strict=True))


def _repeated_passages(rows: DataFrame, zipped: DataFrame, length: int) -> DataFrame:
    """``(id, start, n)``: runs of ``n`` strings of ``length`` bytes that also start earlier.

    Earlier means in a row with a smaller id, or before in the same text. Runs may overlap. ``rows``
    and ``zipped`` hold the same texts, plain and packed.
    """
    # Counted apart: the anchors of all texts are cheaper to find twice than to keep.
    times = rows.mapInArrow(partial(_anchored, length=length), "anchor long, id long, start int, n short").groupBy(
        "anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    found = stored(rows.mapInArrow(
        partial(_anchored, length=length, digests=True), "anchor long, id long, start int, n short, digest long").join(
        times, "anchor"), "passage-anchors")

    # Equal pieces of text are searched once, where they occur first; their other occurrences go whole.
    key = ["anchor", "digest"]
    place = F.struct("id", "start")
    distinct = stored(found.groupBy(*key).agg(
        F.min(F.struct("id", "start", "n")).alias("first"), F.count("*").alias("times")), "passage-kinds")
    later = found.join(distinct.where("times > 1").select(*key, "first"), key).where(
        place != F.struct("first.id", "first.start"))

    # A piece whose anchor has no other kind of piece shares no string with one.
    mixed = distinct.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = distinct.join(mixed, "anchor").groupBy("first.id").agg(
        F.collect_list(F.struct("anchor", "first.start", "first.n", "kinds")).alias("found"))
    # All columns and rows go through this join, so that the caller's join reuses its shuffle.
    inside = zipped.join(wanted, "id", "left").select("id", "zipped", "found", "row").mapInArrow(
        partial(_cut_out, length=length, crowd=CROWD), "anchor long, second long, id long, start long, piece binary").repartition(
        "anchor", "second").sortWithinPartitions("anchor", "second").mapInArrow(
        partial(_transformed, length=length, most=TRANSFORM), "id long, start long, n long")
    return inside.unionByName(later.select("id", F.col("start").cast("long"), F.col("n").cast("long")))


def _kept(raw: bytes, runs: list[dict] | None, length: int, whole: bool) -> tuple[bytes, int, int]:
    """The bytes outside all runs, how many the runs hold, and in how many spans.

    With ``whole``, characters that a run cuts in half go too.
    """
    kept, done, removed, spans = [], 0, 0, 0
    end = -1
    for run in sorted(runs or [], key=lambda r: r["start"]):
        start, stop = run["start"], run["start"] + run["n"] + length - 1
        if start > end:
            kept.append(raw[done:start])
            spans += 1
            end = start
        removed += max(stop - max(start, end), 0)
        end = done = max(end, stop)
    kept.append(raw[done:])
    if whole and runs:
        kept = [part.decode("utf-8", "ignore").encode() for part in kept]
    return b"".join(kept), removed, spans


def _without(batches, length: int, whole: bool):
    for batch in batches:
        out = []
        for zipped, runs in zip(batch.column(1), batch.column(2), strict=True):
            raw = _unzip(zipped.as_py())
            out.append((len(raw), *_kept(raw, runs.as_py(), length, whole)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([b for b, *_ in out], pa.int64()), pa.array([n for _, _, n, _ in out], pa.int64()),
             pa.array([s for *_, s in out], pa.int64()), pa.array([k for _, k, *_ in out], pa.binary()), *batch.columns[3:]],
            ["id", "n_bytes", "n_removed", "n_spans", "kept", *batch.schema.names[3:]])


def remove_repeated_passages(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                             text_col: str = "text", whole: bool = False) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept, row)`` per row; ``kept`` is what remains, in bytes.

    With ``whole``, ``kept`` is without the rest of characters that were cut in half.
    ``row`` holds the row's other columns. Texts are compared as UTF-8, a null one as empty, and
    matches never cross documents. Strings are judged on the input, so overlaps go whole. Ids should
    be unique: rows that share one lose each other's passages, and a repeated row counts as the same
    document.
    """
    ship(docs.sparkSession)
    others = [F.col(c) for c in docs.columns if c not in (id_col, text_col)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.struct(F.col(text_col).isNull().alias("no_text"), *others).alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    zipped = rows.mapInArrow(_zipped, f"id long, zipped binary, row {kind}")
    runs = _repeated_passages(rows.select("id", "text"), zipped, length).groupBy("id").agg(
        F.collect_set(F.struct("start", "n")).alias("runs"))
    return zipped.join(runs, "id", "left").select("id", "zipped", "runs", "row").mapInArrow(
        partial(_without, length=length, whole=whole),
        f"id long, n_bytes long, n_removed long, n_spans long, kept binary, row {kind}")


def cut_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; characters cut in half go whole."""
    found = remove_repeated_passages(docs, length, whole=True)
    text = F.when(~F.col("row.no_text"), F.expr("make_valid_utf8(cast(kept as string))")).alias("text")
    own = {"doc_id": F.col("id").alias("doc_id"), "text": text}
    return found.select(*[own.get(c, F.col("row")[c].alias(c)) for c in docs.columns])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains."""
    found = remove_repeated_passages(documents(spark, folder))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))

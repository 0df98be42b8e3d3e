"""Benchmark passages in training text: an FM-index per shard of documents, searched for every phrase.

A phrase is ``WINDOW`` consecutive words of a benchmark item, or all words of a shorter item. Documents
stay where they are scanned. Each shard of them becomes an index over word numbers. All phrases are looked up
in it together, one word further back at a time, through the ranks of a wavelet tree, and their places follow
from sampled suffix positions. Only words of the benchmark have numbers: any other word ends a text, and
a stretch of words shorter than the shortest phrase isn't indexed, since neither can hold a phrase.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exemeta.llm.common import documents, ship, stored
from exemeta.llm.fmindex import FMIndex
from exemeta.llm.terms import word_lists, word_table
from exemeta.llm.tokens import in_parts

#: Words in a phrase, unless the item has fewer.
WINDOW = 10

#: Text in a shard, unless one document has more.
SHARD_BYTES = 32 << 20

#: Benchmark text that every task holds at a time, about; a larger benchmark is searched block by block.
BLOCK_BYTES = 8 << 20

#: Words of an item kept in one row; a longer item is cut into overlapping pieces.
PIECE = 20_000

_TABLE = word_table(digits=True)
_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _item_pieces(batches):
    """Rows (item, words): the words of each item, cut into pieces that share ``WINDOW - 1`` words."""
    for batch in batches:
        items, pieces = [], []
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words: list[bytes] = []
            for some in word_lists(text or b"", _TABLE):
                words += some
                while len(words) > PIECE + WINDOW:
                    items.append(item)
                    pieces.append(b" ".join(words[:PIECE]))
                    words = words[PIECE - WINDOW + 1:]
            if words:
                items.append(item)
                pieces.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(pieces, pa.binary())], ["item", "words"])


class Phrases:
    """The distinct phrases of some benchmark items, as right-aligned rows of word numbers from 1."""

    def __init__(self, pieces: list[tuple[str, bytes]]):
        self.items = sorted({item for item, _ in pieces})
        number = {item: i for i, item in enumerate(self.items)}
        self.words: dict[bytes, int] = {}
        rows, owners = [], []
        for item, text in pieces:
            ids = np.array([self.words.setdefault(w, len(self.words) + 1) for w in text.split()])
            if len(ids) < WINDOW:
                found = np.pad(ids, (WINDOW - len(ids), 0))[None]
            else:
                found = np.lib.stride_tricks.sliding_window_view(ids, WINDOW)
            rows.append(found.astype(np.int32))
            owners.append(np.full(len(found), number[item]))
        self.rows, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.lengths = (self.rows > 0).sum(1)
        # The items of phrase i: owners[first[i]:first[i + 1]].
        pairs = np.unique(np.stack([which.reshape(-1), np.concatenate(owners)]), axis=1)
        self.first, self.owners = np.searchsorted(pairs[0], np.arange(len(self.rows) + 1)), pairs[1]


def _expanded(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of the ranges ``low`` to ``high``, and the range it belongs to."""
    sizes = high - low
    owner = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner], owner


def _stretches(ids: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``shortest`` or more known words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], ids != 0, [0]])))
    start, end = edges[::2], edges[1::2]
    long = end - start >= shortest
    return start[long], end[long]


def _shard_hits(texts: list[bytes | None], phrases: Phrases) -> tuple[list[int], dict[int, list], dict[int, list]]:
    """Words per text; spans (start, end) in words and item numbers of the texts that hold phrases."""
    shortest, known = int(phrases.lengths.min()), phrases.words.get
    counts, parts, doc, place = [], [], [], []
    for i, text in enumerate(texts):
        ids = [np.fromiter(map(known, words, repeat(0)), np.int32, len(words))
               for words in word_lists(text or b"", _TABLE)]
        ids = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        counts.append(len(ids))
        for a, b in zip(*(x.tolist() for x in _stretches(ids, shortest)), strict=True):
            parts += [ids[a:b], np.zeros(1, np.int32)]
            doc.append(i)
            place.append(a)
    if not parts:
        return counts, {}, {}
    index = FMIndex(np.concatenate(parts))
    low, high = index.search(phrases.rows, phrases.lengths)
    rows, phrase = _expanded(low, high)
    at = index.locate(rows)
    ends = np.cumsum([len(p) for p in parts])[1::2]
    starts = np.concatenate([[0], ends[:-1]])
    doc, place = np.array(doc), np.array(place)

    # Overlapping and adjoining phrases make one span.
    change = np.zeros(ends[-1] + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + phrases.lengths[phrase], -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0])))
    spans: dict[int, list] = {}
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        part = np.searchsorted(ends, a, side="right")
        shift = place[part] - starts[part]
        spans.setdefault(int(doc[part]), []).append((int(a + shift), int(b + shift)))

    pairs = np.unique(np.stack([doc[np.searchsorted(ends, at, side="right")], phrase]), axis=1)
    items, owner = _expanded(phrases.first[pairs[1]], phrases.first[pairs[1] + 1])
    found: dict[int, list] = {}
    for i, item in np.unique(np.stack([pairs[0][owner], phrases.owners[items]]), axis=1).T.tolist():
        found.setdefault(i, []).append(phrases.items[item])
    return counts, spans, found


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans in order, with overlapping and adjoining ones joined."""
    out: list[dict[str, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], b)
        else:
            out.append({"start": a, "end": b})
    return out


def _searched(batches, pieces: list[tuple[str, bytes]]):
    """Add this block's spans and items to rows (rest, text, n_words, spans, items)."""
    phrases = Phrases(pieces) if pieces else None
    for batch in in_parts(batches, SHARD_BYTES):
        texts = batch.column(1).to_pylist()
        if phrases:
            counts, spans, items = _shard_hits(texts, phrases)
        else:
            counts, spans, items = [sum(map(len, word_lists(t or b"", _TABLE))) for t in texts], {}, {}
        all_spans, all_items = batch.column(3).to_pylist(), batch.column(4).to_pylist()
        for i, found in spans.items():
            all_spans[i] = _merged([*((s["start"], s["end"]) for s in all_spans[i]), *found])
            all_items[i] = sorted({*all_items[i], *items[i]})
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
             pa.array(all_spans, batch.schema.field(3).type), pa.array(all_items, batch.schema.field(4).type)],
            batch.schema.names)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(doc, n_words, spans, items)`` per row of ``docs``, with its columns in the struct ``doc``.

    ``spans`` (start, end) number the words that lie in an occurrence of a phrase, in order and without
    overlap. ``items`` are the ids of the items whose phrases occur, as sorted strings. Null and blank
    texts have no words, repeated rows stay, items with an equal id are one, and an item without an id counts as the
    item ``''``. Without benchmark words nothing is found. Documents aren't shuffled. Every task holds one
    bounded block of the benchmark; a benchmark of several blocks takes one pass over the documents for each.
    """
    spark = docs.sparkSession
    ship(spark)
    pieces = stored(benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
        F.col(item_text_col).cast("binary").alias("text")).mapInArrow(_item_pieces, "item string, words binary"), "phrases")
    size = pieces.agg(F.sum(F.length("words") + F.length("item"))).first()[0] or 0
    blocks = int(-(-size // BLOCK_BYTES))
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text_col).cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"),
        F.array().cast("array<string>").alias("items"))
    for block in range(max(blocks, 1)):
        rows = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(max(blocks, 1))) == block).collect()
        searched = found.mapInArrow(partial(_searched, pieces=[(r.item, bytes(r.words)) for r in rows]), found.schema)
        found = stored(searched, "searched") if blocks > 1 else searched
    return found.drop("text")


def _without(batches):
    """Rows (text, spans, ...) with the spanned words cut out of the text, and what lies between them."""
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for i, spans in enumerate(batch.column(1).to_pylist()):
            if spans:
                text, parts, done = texts[i], [], 0
                places = [m.span() for m in _WORD.finditer(text.translate(_LOWER))]
                for span in spans:
                    parts.append(text[done:places[span["start"]][0]])
                    done = places[span["end"] - 1][1]
                texts[i] = "".join(parts) + text[done:]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *batch.columns[1:]], batch.schema.names)


_LOWER = {c: c + 32 for c in range(65, 91)}


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the words of their ``text`` that lie in a phrase of the benchmark; all rows stay."""
    found = find_benchmark_passages(docs, benchmark)
    rows = found.select(F.col("doc.text").alias("text"), "spans", "doc")
    cut = rows.mapInArrow(_without, rows.schema)
    return cut.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark phrases, and a digest of the items they come from."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        F.col("doc.doc_id").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))

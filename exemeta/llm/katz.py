"""Katz backoff language model: Good-Turing counts of word pairs, backing off to single words.

A pair seen ``r`` times keeps the share ``d_r`` of its relative frequency, with the discounts ``d_r``
from the counts of counts. What the pairs of a context give up goes to the words never seen after
it, in proportion to their own probabilities, so every context's probabilities add up to one.

A corpus has nearly as many pairs as words, too many for a row each. Documents are therefore read
in chunks; a chunk sends its distinct words, then its distinct pairs, as packed arrays to the
partition of the count table that holds them, and gets their corpus counts back. Pairs are dealt out by
both words, so that a word as common as "the" isn't left to one partition. Each partition adds up its
pairs by first word, and a third table combines these sums for the chunks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exemeta.llm.common import documents, ship, stored

#: Tokens in a chunk, unless one document has more.
CHUNK = 1_200_000

#: Pairs seen more often than this aren't discounted.
DISCOUNTED = 5

_zip = zstandard.ZstdCompressor(level=1).compress
_unzip = zstandard.ZstdDecompressor().decompress


def _packed(values: np.ndarray, kind: str = "<i8") -> bytes:
    """Compressed bytes of an array, with equal bytes of all values side by side."""
    raw = np.ascontiguousarray(values.astype(kind)).view(np.uint8).reshape(len(values), -1)
    return _zip(np.ascontiguousarray(raw.T).tobytes())


def _open(packed: bytes, kind: str = "<i8") -> np.ndarray:
    size = np.dtype(kind).itemsize
    raw = np.frombuffer(_unzip(packed), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(raw.T).view(kind).reshape(-1)


def _sums(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Exact integer sums by index."""
    return np.rint(np.bincount(index, values, size)).astype(np.int64)


def _chunks(batches):
    """Rows (chunk, docs, trains, sizes, tokens, words, known): texts as numbers of the chunk's words.

    ``known`` counts each word's tokens in training documents. Number 0 is the end of a text.
    """
    task, done, held = TaskContext.get().partitionId(), 0, 0

    def row():
        every = np.concatenate(tokens)
        hashes = np.array([0, *(xxhash.xxh64_intdigest(w) or 1 for w in list(words)[1:])], np.uint64).view(np.int64)
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        every = place[every]
        known = np.bincount(every[np.repeat(trains, sizes)], minlength=len(order))
        out = [(task << 32) + done, _packed(np.array(docs)), _packed(np.array(trains), "?"), _packed(np.array(sizes), "<i4"),
               _packed(every, "<i4"), _packed(hashes[order]), _packed(known)]
        return pa.RecordBatch.from_pydict(dict(zip(
            ("chunk", "docs", "trains", "sizes", "tokens", "words", "known"), ([v] for v in out), strict=True)))
    words, docs, trains, sizes, tokens = {b"": 0}, [], [], [], []
    for batch in batches:
        for doc, text, train in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
            found = (text.as_py() or "").encode("utf-8", "replace").lower().split()
            tokens.append(np.array([words.setdefault(w, len(words)) for w in found] + [0], np.int32))
            docs.append(doc)
            trains.append(train)
            sizes.append(len(found) + 1)
            held += sizes[-1]
            if held >= CHUNK:
                yield row()
                done, held = done + 1, 0
                words, docs, trains, sizes, tokens = {b"": 0}, [], [], [], []
    if docs:
        yield row()


def _word_rows(batches, parts: int):
    """A chunk's distinct words, dealt out to the partitions of the word table."""
    for batch in batches:
        for chunk, words, known in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            words, known = _open(words), _open(known)
            part = words % parts
            rows = [(chunk, p, _packed(words[part == p]), _packed(known[part == p])) for p in np.unique(part).tolist()]
            yield pa.RecordBatch.from_pydict(dict(zip(("chunk", "part", "words", "known"), zip(*rows, strict=True), strict=True)))


def _count_words(rows: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Corpus counts and ids of one partition's words, for each chunk that asked.

    The partition's own totals stand in its first row.
    """
    asked = [_open(w) for w in rows["words"]]
    every, index = np.unique(np.concatenate(asked), return_inverse=True)
    counts = _sums(index, np.concatenate([_open(k) for k in rows["known"]]), len(every))
    cuts = np.split(index, np.cumsum([len(a) for a in asked])[:-1])
    first = np.arange(len(rows)) == 0
    return pd.DataFrame({
        "chunk": rows["chunk"], "part": rows["part"], "ids": [_packed(i * parts + rows["part"].iloc[0]) for i in cuts],
        "counts": [_packed(counts[i]) for i in cuts],
        "n_tokens": np.where(first, counts.sum(), 0), "n_words": np.where(first, (counts > 0).sum(), 0)})


class _Chunk:
    """A chunk's tokens with what the word table knows of them."""

    def __init__(self, row: dict, parts: int):
        self.docs, self.trains, self.sizes = _open(row["docs"]), _open(row["trains"], "?"), _open(row["sizes"], "<i4")
        self.tokens, words = _open(row["tokens"], "<i4"), _open(row["words"])
        self.ids, self.counts = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        part = words % parts
        for found in row["found"]:
            mine = part == found["part"]
            self.ids[mine], self.counts[mine] = _open(found["ids"]), _open(found["counts"])
        self.row = np.repeat(np.arange(len(self.docs), dtype=np.int32), self.sizes)
        # Pairs of neighbours in one text: the place of the second, and the pair as one number.
        self.second = (np.flatnonzero(self.row[1:] == self.row[:-1]) + 1).astype(np.int32)
        pairs = self.tokens[self.second - 1].astype(np.int64)
        pairs *= len(words)
        pairs += self.tokens[self.second]
        self.pairs, self.pair_of = np.unique(pairs, return_inverse=True)
        self.pair_of = self.pair_of.astype(np.int32)
        self.context, self.word = (x.astype(np.int32) for x in np.divmod(self.pairs, len(words)))


def _part_of(context: np.ndarray, word: np.ndarray, parts: int) -> np.ndarray:
    """The partition that counts each pair, by a hash of both ids."""
    mixed = context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _pair_rows(batches, word_parts: int, parts: int):
    """A chunk's distinct pairs, dealt out by both words."""
    for batch in batches:
        for row in batch.to_pylist():
            c = _Chunk(row, word_parts)
            known = np.bincount(c.pair_of[c.trains[c.row[c.second]]], minlength=len(c.pairs))
            context, word, count = c.ids[c.context], c.ids[c.word], c.counts[c.word]
            part = _part_of(context, word, parts)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [(row["chunk"], p, *(_packed(x[order[a:b]]) for x in (context, word, known, count)))
                    for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(
                    ("chunk", "part", "context", "word", "known", "count"), zip(*rows, strict=True), strict=True)))


def _single(count, total: int, kinds: int):
    """Probability of a word by its own count; all unknown words together have the share of one."""
    return (count + 0.5) / (total + 0.5 * (kinds + 1))


def _count_pairs(rows: pd.DataFrame, total: int, kinds: int, word_parts: int) -> pd.DataFrame:
    """Corpus counts of one partition's pairs, and their sums by first word.

    Rows with a chunk hold ``seen``, the counts of its pairs. The others are for the partition ``part``
    of the word table: by context the number of pairs seen once, twice and so on (``few``), the tokens
    in more frequent pairs (``many``) and the single-word probability of all words seen after it
    (``covered``). ``kinds_of`` counts this partition's pairs by frequency, in its first row.
    """
    source = rows["part"].iloc[0]
    sizes = np.cumsum([len(_open(c)) for c in rows["context"]])[:-1]
    contexts, context = np.unique(np.concatenate([_open(x) for x in rows["context"]]), return_inverse=True)
    words, word = np.unique(np.concatenate([_open(x) for x in rows["word"]]), return_inverse=True)
    pairs, first, pair = np.unique(context * len(words) + word, return_index=True, return_inverse=True)
    seen = _sums(pair, np.concatenate([_open(x) for x in rows["known"]]), len(pairs))
    single = np.concatenate([_open(x) for x in rows["count"]])[first]
    owner, n = pairs // len(words), len(contexts)
    few = np.stack([np.bincount(owner[seen == r], minlength=n) for r in range(1, DISCOUNTED + 1)])
    many = _sums(owner, np.where(seen > DISCOUNTED, seen, 0), n)
    covered = np.bincount(owner, np.where(seen > 0, _single(single, total, kinds), 0), n)
    kinds_of = np.bincount(np.minimum(seen, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]
    out = [(chunk, source, source, _packed(seen[p]), None, None, None, None, (kinds_of if i == 0 else 0 * kinds_of).tolist())
           for i, (chunk, p) in enumerate(zip(rows["chunk"], np.split(pair, sizes), strict=True))]
    known = np.flatnonzero(covered > 0)
    part = contexts[known] % word_parts
    order = known[np.argsort(part, kind="stable")]
    for c in np.split(order, np.flatnonzero(np.diff(np.sort(part))) + 1) if len(order) else []:
        out.append((None, source, contexts[c[0]] % word_parts, None, _packed(contexts[c]), _packed(few[:, c].ravel()),
                    _packed(many[c]), _packed(covered[c], "<f8"), None))
    found = pd.DataFrame(out, columns=["chunk", "source", "part", "seen", "context", "few", "many", "covered", "kinds_of"])
    return found.astype({"chunk": "Int64"})


def _back_off(asked: pd.DataFrame, sums: pd.DataFrame, kept: np.ndarray) -> pd.DataFrame:
    """What the words of one partition need as contexts, for each chunk that has them.

    ``whole`` is the number of tokens after the word, ``backoff`` the factor for words never seen there.
    """
    # In a fixed order, so that rounding doesn't depend on which rows arrive first.
    sums = sums.sort_values("source")
    contexts, at = np.unique(np.concatenate([np.zeros(0, np.int64), *map(_open, sums["context"])]), return_inverse=True)
    n, times = len(contexts), np.arange(1, DISCOUNTED + 1)
    few, many, covered = np.zeros((DISCOUNTED, n), np.int64), np.zeros(n, np.int64), np.zeros(n)
    if n:
        parts = [_open(x).reshape(DISCOUNTED, -1) for x in sums["few"]]
        few = np.stack([_sums(at, x, n) for x in np.concatenate(parts, axis=1)])
        many = _sums(at, np.concatenate([_open(x) for x in sums["many"]]), n)
        covered = np.bincount(at, np.concatenate([_open(x, "<f8") for x in sums["covered"]]), n)
    left = times * (1 - kept[1:]) @ few
    # A context of frequent pairs alone gives up nothing; one more token makes room.
    extra = left <= 0
    whole = times @ few + many + extra
    # The last entries are for words that no training text goes on after.
    backoff = np.append((left + extra) / whole / np.maximum(1 - covered, 1e-300), 1.0)
    whole, contexts = np.append(whole, 1), np.append(contexts, -1)
    out = []
    for chunk, part, ids in zip(asked["chunk"], asked["part"], map(_open, asked["ids"]), strict=True):
        place = np.searchsorted(contexts[:-1], ids)
        place[contexts[place] != ids] = n
        out.append((chunk, part, _packed(whole[place]), _packed(backoff[place], "<f8")))
    return pd.DataFrame(out, columns=["chunk", "part", "whole", "backoff"])


def discounts(kinds_of: list[int]) -> np.ndarray:
    """The share that a pair keeps of its frequency, for 0 up to ``DISCOUNTED`` occurrences.

    Katz's form of Good-Turing, which leaves frequent pairs alone. Where the counts of counts are
    too few or uneven for it, half an occurrence is taken off instead.
    """
    n = np.array([0, *kinds_of], float)
    out = np.zeros(DISCOUNTED + 1)
    common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / max(n[1], 1)
    for r in range(1, DISCOUNTED + 1):
        better = (r + 1) * n[r + 1] / max(n[r], 1) / r
        kept = (better - common) / (1 - common) if common < 1 else 0
        out[r] = kept if 0 < kept < 1 else 1 - 0.5 / r
    return out


def _scored(batches, word_parts: int, parts: int, total: int, kinds: int, kept: np.ndarray):
    for batch in batches:
        for row in batch.to_pylist():
            c = _Chunk(row, word_parts)
            single = _single(c.counts, total, kinds)
            whole, backoff = np.ones(len(c.ids), np.int64), np.ones(len(c.ids))
            home = _open(row["words"]) % word_parts
            for found in row["contexts"]:
                mine = home == found["part"]
                whole[mine], backoff[mine] = _open(found["whole"]), _open(found["backoff"], "<f8")
            part = _part_of(c.ids[c.context], c.ids[c.word], parts)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            seen = np.empty(len(c.pairs), np.int64)
            for found in row["pairs"]:
                seen[order[cuts[found["part"]]:cuts[found["part"] + 1]]] = _open(found["seen"])
            share = np.where(seen > DISCOUNTED, 1.0, kept[np.minimum(seen, DISCOUNTED)])
            chance = np.where(seen > 0, share * seen / whole[c.context], backoff[c.context] * single[c.word])
            logs = np.log10(single)[c.tokens]
            base = np.bincount(c.row, logs, len(c.docs))
            logs[c.second] = np.log10(chance)[c.pair_of]
            yield pa.RecordBatch.from_pydict({
                "id": c.docs, "n_tokens": c.sizes.astype(np.int64),
                "n_known": np.bincount(c.row, c.counts[c.tokens] > 0, len(c.docs)).astype(np.int64),
                "train_tokens": np.full(len(c.docs), total), "base_score": base,
                "score": np.bincount(c.row, logs, len(c.docs))})


_RESULT = "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model learnt from the rows where ``train`` holds.

    Columns: id, n_tokens (words and one end), n_known (those seen in training), train_tokens,
    base_score (single words only) and score (the model's). Words are runs without ASCII white space,
    lower-cased in A-Z; a null text is empty. The first token of a text has no context. Repeated rows
    are scored, and learnt, as often as they occur.
    """
    ship(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("t"))
    chunks = stored(rows.mapInArrow(_chunks, "chunk long, docs binary, trains binary, sizes binary, tokens binary, "
                                    "words binary, known binary"), "text-chunks")
    parts = max(4, chunks.count())

    asked = chunks.select("chunk", "words", "known").mapInArrow(
        partial(_word_rows, parts=parts), "chunk long, part long, words binary, known binary")
    words = stored(asked.groupBy("part").applyInPandas(
        lambda rows: _count_words(rows, parts),
        "chunk long, part long, ids binary, counts binary, n_tokens long, n_words long"), "word-counts")
    total, kinds = words.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    found = words.groupBy("chunk").agg(F.collect_list(F.struct("part", "ids", "counts")).alias("found"))
    known = chunks.drop("known").join(found, "chunk")

    pairs = known.mapInArrow(partial(_pair_rows, word_parts=parts, parts=parts),
                             "chunk long, part long, context binary, word binary, known binary, count binary")
    counted = stored(pairs.groupBy("part").applyInPandas(
        lambda rows: _count_pairs(rows, total, kinds, parts),
        "chunk long, source long, part long, seen binary, context binary, few binary, many binary, covered binary, "
        "kinds_of array<long>"), "pair-counts")
    sums = counted.agg(*[F.coalesce(F.sum(F.col("kinds_of")[r]), F.lit(0)) for r in range(DISCOUNTED + 1)]).first()
    kept = discounts(list(sums))
    by_context = counted.where("chunk is null").select("source", "part", "context", "few", "many", "covered")
    contexts = words.select("chunk", "part", "ids").groupBy("part").cogroup(by_context.groupBy("part")).applyInPandas(
        lambda asked, sums: _back_off(asked, sums, kept), "chunk long, part long, whole binary, backoff binary")
    contexts = contexts.groupBy("chunk").agg(F.collect_list(F.struct("part", "whole", "backoff")).alias("contexts"))
    back = counted.where("chunk is not null").groupBy("chunk").agg(F.collect_list(F.struct("part", "seen")).alias("pairs"))
    empty = F.coalesce("pairs", F.array().cast(back.schema["pairs"].dataType))
    return known.join(contexts, "chunk").join(back, "chunk", "left").withColumn("pairs", empty).mapInArrow(
        partial(_scored, word_parts=parts, parts=parts, total=total, kinds=kinds, kept=kept), _RESULT)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, learnt from the four fifths that aren't held out."""
    found = score_texts(documents(spark, folder), ~_held_out()).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", _held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

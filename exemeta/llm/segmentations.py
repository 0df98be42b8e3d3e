"""Sampled segmentations of text into vocabulary pieces, distinct and with inclusion scores.

A text's segmentations are the paths through a lattice of vocabulary pieces. Each gets its log
probability plus Gumbel noise, and the ``k`` best perturbed ones are a sample without replacement.
A best-first search finds them without listing the rest. It starts from the whole lattice, whose
best perturbed value is one Gumbel draw. A region's best path is drawn by its probabilities; the
region then splits into the paths that leave this one at its first piece, its second piece, and so
on, each with a best value drawn below the region's own. The region with the largest value is next.

No piece crosses a space, so a lattice breaks into words, and each distinct word is built once. The texts of a
batch are searched together, a path each at a time. Their noise is computed from the row key and the place in the
text, so it doesn't depend on which texts share a batch.
"""

from __future__ import annotations

import heapq
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exemeta.llm.common import documents, ship
from exemeta.llm.tokens import in_parts, tokenizer_path

#: The mark for a space in normalised text, and a byte that no text holds.
SPACE, CUT = "▁".encode(), b"\xff"

#: Edges of a node share this many steps by their probabilities; whole numbers keep draws exact.
STEPS = 1 << 30

#: Parts of a log probability that are added up.
FINE = 1 << 34

#: Log probability of spelling a character that the vocabulary lacks in bytes.
SPELLED = float(np.log(1e-9))

#: Bytes of text whose lattices are built together, a bound on memory.
PART = 2 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _noise(keys: np.ndarray, counters: np.ndarray | int) -> np.ndarray:
    """Random 64-bit numbers that depend on key and counter only (the splitmix generator)."""
    x = keys + (np.atleast_1d(counters).astype(np.uint64) + np.uint64(1)) * _GOLDEN
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _gumbel(noise: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(((noise >> np.uint64(12)).astype(float) + 0.5) / (1 << 52)))


class Vocabulary:
    """A vocabulary's pieces as a trie in arrays, which many places in a text can follow at once."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        usable = [i for i in ids if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        scores = np.array([self.model.get_score(i) for i in usable])
        # A vocabulary of merges scores pieces by rank; by Zipf's law, rank r has a share near 1/r.
        logs = -np.log1p(scores.max() - scores) if scores.min() < -1000 else scores
        pieces = {self.model.id_to_piece(i): i for i in usable}
        if any(regex.search("[^▁]▁|\n", p) for p in pieces):
            raise ValueError("a piece of this vocabulary crosses a space or a line")
        states = {"": 0}
        for piece in pieces:
            for n in range(1, len(piece) + 1):
                states.setdefault(piece[:n], len(states))
        # The pieces' characters are numbered from 1, so that a state and a character fit into 32 bits.
        characters = sorted({ord(p[-1]) for p in states if p})
        self.numbers = np.zeros(0x110000, np.int32)
        self.numbers[characters] = np.arange(1, len(characters) + 1)
        self.width = len(characters) + 1
        steps = sorted((states[p[:-1]] * self.width + int(self.numbers[ord(p[-1])]), number) for p, number in states.items() if p)
        kind = np.int32 if len(states) * self.width < 1 << 31 else np.int64
        self.steps, self.states = np.array(steps).T.astype(kind)
        self.piece, self.log = np.full(len(states), -1, np.int32), np.zeros(len(states))
        self.piece[[states[p] for p in pieces]] = list(pieces.values())
        self.log[[states[p] for p in pieces]] = logs - np.logaddexp.reduce(logs)
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        written = [self.model.id_to_piece(i).encode() for i in ids]
        for byte, i in enumerate(self.bytes):
            written[i] = bytes([byte])
        self.written = pa.array(written, pa.large_binary())

    def spelled(self, ids: np.ndarray, cuts: np.ndarray) -> list[bytes]:
        """The normalised texts, with their marks for spaces, that piece ids spell between each two cuts."""
        _, offsets, data = self.written.take(pa.array(ids)).buffers()
        bounds = np.frombuffer(offsets, np.int64)[cuts].tolist() if len(ids) else [0] * len(cuts)
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def edges(self, text: np.ndarray, ends: np.ndarray):
        """(size, piece, log probability) of all pieces at all places, in this order, and how many each place has.

        ``ends`` tells where each place's word ends. A character without a piece gets a negative one.
        """
        text_numbers = self.numbers[text]
        found, counts = [], np.zeros(len(text), np.int32)
        at, state, size = np.arange(len(text)), np.zeros(len(text), self.steps.dtype), 0
        while len(at):
            step = state * self.width + text_numbers[at + size]
            next_step = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = np.flatnonzero(self.steps[next_step] == step)
            at, state, size = at[known], self.states[next_step[known]], size + 1
            whole = np.flatnonzero(self.piece[state] >= 0)
            places, pieces = at[whole], state[whole]
            found.append((places, counts[places], size, self.piece[pieces], self.log[pieces]))
            counts[places] += 1
            if size == 1:
                bare = np.flatnonzero(counts == 0)
                found.append((bare, 0, 1, -2 - text[bare], SPELLED))
                counts[bare] = 1
            more = np.flatnonzero(at + size < ends[at])
            at, state = at[more], state[more]
        # A piece's place in the result follows from how many come before it, without sorting.
        starts = np.cumsum(counts) - counts
        sizes, ids, logs = np.empty(counts.sum(), np.int32), np.empty(counts.sum(), np.int32), np.empty(counts.sum())
        for places, earlier, size, piece, log in found:
            where = starts[places] + earlier
            sizes[where], ids[where], logs[where] = size, piece, log
        return sizes, ids, logs, counts


class Lattices:
    """The lattices of some words. A node is a place in a word, its edges are the next pieces.

    Node 0 is the end of every word. The edges of node ``n`` end at ``reach``, from ``n * STEPS`` to
    ``(n + 1) * STEPS``, and the ``first`` that ends beyond a random number is the one drawn.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str] | pa.Array):
        self.bytes = np.array(vocabulary.bytes)
        words = words if isinstance(words, pa.Array) else pa.array(words, pa.large_string())
        sizes = pc.utf8_length(words).to_numpy()
        stops = np.cumsum(sizes)
        self.words = stops - sizes + 1
        ends = np.repeat(stops, sizes)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar("", words.type))[0].as_py()
        text = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
        size, piece, log, counts = vocabulary.edges(text, ends)
        place = np.repeat(np.arange(len(text)), counts)
        after = np.where(place + size < ends[place], place + size + 1, 0)

        # Log mass of all ways from a node to its word's end: last characters first.
        left = ends[place] - place
        left = left.astype(np.min_scalar_type(left.max(initial=0)))
        order = np.argsort(left, kind="stable")
        bounds = np.flatnonzero(np.diff(left[order], prepend=0, append=0))
        mass = np.zeros(len(text) + 1)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            edges = order[a:b]
            node = place[edges]
            first = np.flatnonzero(np.diff(node, prepend=-1))
            mass[node[first] + 1] = np.logaddexp.reduceat(log[edges] + mass[after[edges]], first)

        # Within a node, each edge adds its share to those before it. The last one ends at a whole.
        total = np.exp(log + mass[after] - mass[place + 1])
        first = np.cumsum(counts) - counts
        for n in range(1, int(counts.max(initial=0))):
            edges = first[counts > n] + n
            total[edges] += total[edges - 1]
        total[first + counts - 1] = 1
        steps = np.minimum(np.rint(total * STEPS).astype(np.int64), STEPS)
        self.reach = np.concatenate([[STEPS], (place + 1) * STEPS + steps])
        self.first = np.concatenate([[0], first + 1])
        self.next = np.concatenate([[0], after])
        self.piece = np.concatenate([[-1], piece])

    def draw(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random paths from each node to the end of its word, by its key: edges in order, and whose they are."""
        found, sizes = [], np.zeros(len(nodes), np.int64)
        owner = np.flatnonzero(nodes)
        at, step = nodes[owner], 0
        while len(at):
            # Few edges leave a node, so trying them in turn beats a search through all nodes.
            number = at * STEPS + (_noise(keys[owner], step) >> np.uint64(34)).astype(np.int64)
            edge = self.first[at]
            past = np.flatnonzero(self.reach[edge] <= number)
            while len(past):
                edge[past] += 1
                past = past[self.reach[edge[past]] <= number[past]]
            found.append((owner, edge))
            sizes[owner] += 1
            at, step = self.next[edge], step + 1
            more = np.flatnonzero(at)
            owner, at = owner[more], at[more]
        edges, starts = np.empty(sizes.sum(), np.int64), np.cumsum(sizes) - sizes
        for step, (owner, edge) in enumerate(found):
            edges[starts[owner] + step] = edge
        return edges, np.repeat(np.arange(len(nodes)), sizes)

    def rivals(self, edge: int) -> np.ndarray:
        """All edges of the node that an edge leaves."""
        node = (int(self.reach[edge]) - 1) // STEPS
        return np.arange(self.first[node], self.first[node + 1] if node + 1 < len(self.first) else len(self.reach))

    def shares(self, edges: np.ndarray) -> np.ndarray:
        """Probability of each edge among its node's edges."""
        return (self.reach[edges] - self.reach[edges - 1]) / STEPS

    def ids(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces' ids, with byte pieces for characters outside the vocabulary, and how many each edge has."""
        found = self.piece[edges]
        odd = found < 0
        characters = -2 - found[odd]
        sizes = np.ones(len(edges), np.int64)
        sizes[odd] += (characters >= 0x80).astype(int) + (characters >= 0x800) + (characters >= 0x10000)
        spelled = characters.astype("<u4").tobytes().decode("utf-32-le").encode()
        out = np.repeat(found, sizes)
        out[np.repeat(odd, sizes)] = self.bytes[np.frombuffer(spelled, np.uint8)]
        return out, sizes


@lru_cache(maxsize=1)
def _vocabulary(path: str | None) -> Vocabulary:
    return Vocabulary(path or tokenizer_path("piece_bpe_32k.model"))


def _below(top: np.ndarray, masses: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Gumbel values at these log masses, given that they stay below ``top``."""
    return top - np.logaddexp(0, top - masses - _gumbel(noise))


class _Paths:
    """One path for each of some texts: all edges in a row, their words, and where each text's begin."""

    def __init__(self, texts: list[int], edges: np.ndarray, words: np.ndarray, starts: np.ndarray):
        self.edges, self.words, self.starts = edges, words, starts
        self.place = {text: i for i, text in enumerate(texts)}

    def bounds(self, text: int) -> tuple[int, int]:
        i = self.place[text]
        return int(self.starts[i]), int(self.starts[i + 1])


def sample_segmentations(lattices: Lattices, texts: list[np.ndarray], samples: int, keys: np.ndarray):
    """Up to ``samples`` distinct paths per text, given as its words' nodes: (ids, log probability, log inclusion).

    The inclusion score is the probability that a path's perturbed value passes the best one left
    out, the usual weight for unbiased sums over such a sample.
    """
    tops = _gumbel(_noise(keys, 0))
    found: list[list[tuple]] = [[] for _ in texts]
    # A text's regions: minus the best value, a tie-breaker, the paths to follow, where to leave its own, and the
    # edges barred there.
    regions: list[list[tuple]] = [[(-top, 0, None, 0, ())] for top in tops.tolist()]
    for turn in range(samples):
        active = [i for i, some in enumerate(regions) if some]
        if not active:
            break
        taken = [heapq.heappop(regions[i]) for i in active]
        turn_keys = _noise(keys[active], 4 * turn + 1)
        kept, nodes, firsts = [], [], []
        for i, key, (_, _, path, leave, barred) in zip(active, _noise(keys[active], 4 * turn + 2).tolist(), taken, strict=True):
            rest, word = texts[i], 0
            if path is not None:
                start, _ = path.bounds(i)
                edge, word = path.edges[start + leave], int(path.words[start + leave])
                options = lattices.rivals(edge)
                for other in barred:
                    options = options[options != other]
                reach = np.cumsum(lattices.shares(options))
                chosen = options[min(int(np.searchsorted(reach, key / 2 ** 64 * reach[-1], "right")), len(options) - 1)]
                kept.append((path.edges[start:start + leave], path.words[start:start + leave], chosen, word))
                rest = rest[word:].copy()
                rest[0] = lattices.next[chosen]
            nodes.append(rest)
            firsts.append(word)

        # All texts' new paths, or their ends, at once.
        sizes = np.array([len(n) for n in nodes])
        owner = np.repeat(np.arange(len(active)), sizes)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - np.array(firsts), sizes)
        edges, at = lattices.draw(np.concatenate(nodes), _noise(turn_keys[owner], number))
        text, words = owner[at], number[at]
        if kept:
            cuts = np.searchsorted(text, np.arange(len(active) + 1)).tolist()
            parts = [(k[0], [k[2]], edges[a:b]) for k, a, b in zip(kept, cuts[:-1], cuts[1:], strict=True)]
            words = np.concatenate([x for k, a, b in zip(kept, cuts[:-1], cuts[1:], strict=True) for x in (k[1], [k[3]], words[a:b])])
            text = np.repeat(np.arange(len(active)), [sum(map(len, p)) for p in parts])
            edges = np.concatenate([x for p in parts for x in p])
        edges, words = edges.astype(np.int64), words.astype(np.int64)
        starts = np.searchsorted(text, np.arange(len(active) + 1))
        paths = _Paths(active, edges, words, starts)

        shares = lattices.shares(edges)
        # Whole numbers add up to the same sums whatever comes before a text.
        before = np.concatenate([[0], np.cumsum(np.rint(np.log(shares) * FINE).astype(np.int64))])
        total = (before[starts[1:]] - before[starts[:-1]]) / FINE
        others = 1 - shares
        for start, (_, _, path, leave, barred) in zip(starts.tolist(), taken, strict=False):
            if path is not None:
                others[start + leave] = max(others[start + leave] - lattices.shares(np.array(barred)).sum(), 0)
        # At most one edge is certain to have no rival: its node has no other.
        others[others < 1e-12] = 0
        ids, widths = lattices.ids(edges)
        ends = np.concatenate([[0], np.cumsum(widths)])[starts].tolist()
        for k, i in enumerate(active):
            found[i].append((ids[ends[k]:ends[k + 1]], float(total[k])))

        # The best values of the regions that leave the new paths.
        leaves = np.array([t[3] for t in taken])
        open_ = np.flatnonzero((others > 0) & (np.arange(len(text)) >= (starts[:-1] + leaves)[text]))
        whose = text[open_]
        masses = (before[open_] - before[starts[:-1]][whose]) / FINE + np.log(others[open_])
        values = _below(-np.array([t[0] for t in taken])[whose], masses, _noise(_noise(turn_keys, 3)[whose], open_ - starts[whose]))
        # No more regions than samples can still be wanted, and the next one for the scores.
        first = np.flatnonzero(np.diff(whose, prepend=-1))
        for tie in range(samples - turn if len(first) else 0):
            best = np.maximum.reduceat(values, first)
            hit = np.flatnonzero((values == np.repeat(best, np.diff(first, append=len(whose)))) & (values > -np.inf))
            hit = hit[np.unique(whose[hit], return_index=True)[1]]
            for k, value, place in zip(whose[hit].tolist(), values[hit].tolist(), open_[hit].tolist(), strict=True):
                leave = place - int(starts[k])
                barred = (*(taken[k][4] if leave == taken[k][3] else ()), int(edges[place]))
                heapq.heappush(regions[active[k]], (-value, turn * (samples + 1) + tie, paths, leave, barred))
            values[hit] = -np.inf
    limits = [-some[0][0] if some else -np.inf for some in regions]
    return [[(ids, log, _log_inclusion(log - limit)) for ids, log in some] for some, limit in zip(found, limits, strict=True)]


def _log_inclusion(x: float) -> float:
    """``log(1 - exp(-exp(x)))`` without losing small values."""
    return x if x < -30 else 0.0 if x > 5 else float(np.log(-np.expm1(-np.exp(x))))


def _words(texts: list[bytes]) -> tuple[list[np.ndarray], pa.Array]:
    """Numbers of each text's words, and the distinct words.

    A word starts at the first of the spaces before it, and a line feed is a word of its own.
    """
    marked = [t.replace(SPACE, CUT + SPACE).replace(SPACE + CUT, SPACE).replace(b"\n", CUT + b"\n" + CUT) for t in texts]
    split = pc.split_pattern(pa.array(marked, pa.large_binary()), CUT)
    filled = pc.greater(pc.binary_length(split.flatten()), 0)
    words = split.flatten().filter(filled).dictionary_encode()
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    ends = before[np.cumsum(pc.list_value_length(split).to_numpy())]
    return np.split(words.indices.to_numpy(), ends[:-1]), words.dictionary.cast(pa.large_string())


_SAMPLE = pa.struct([("pieces", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("log_inclusion", pa.float64()), ("restored", pa.bool_())])


def _sampled_part(vocabulary: Vocabulary, part: pa.RecordBatch, samples: int, seed: int) -> pa.RecordBatch:
    plain = [vocabulary.model.normalize(t or "").encode() for t in part.column(1).to_pylist()]
    texts, words = _words(plain)
    lattices = Lattices(vocabulary, words)
    keys = np.array([xxhash.xxh64_intdigest(str(key), seed) for key in part.column(0).to_pylist()], np.uint64)
    found = sample_segmentations(lattices, [lattices.words[numbers] for numbers in texts], samples, keys)
    every = [s for some in found for s in some]
    pieces = np.concatenate([*(s[0] for s in every), np.zeros(0, np.int32)]).astype(np.int32)
    cuts = np.cumsum([0, *(len(s[0]) for s in every)])
    whole = [text for text, some in zip(plain, found, strict=True) for _ in some]
    restored = [a == b for a, b in zip(vocabulary.spelled(pieces, cuts), whole, strict=True)]
    rows = pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(cuts.astype(np.int32), pieces), pa.array([s[1] for s in every], pa.float64()),
         pa.array([s[2] for s in every], pa.float64()), pa.array(restored, pa.bool_())],
        fields=list(_SAMPLE))
    return pa.RecordBatch.from_arrays(
        [part.column(0), pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), rows)], ["id", "samples"])


def _sampled(batches, samples: int, seed: int, path: str | None):
    vocabulary = _vocabulary(path)
    for part in in_parts(batches, PART):
        # A call of its own drops a part's lattices before the next ones are built.
        yield _sampled_part(vocabulary, part, samples, seed)


def encode_samples(docs: DataFrame, samples: int = 2, seed: int = 1, model: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, samples)`` per row: distinct segmentations of the whole text, best perturbed first.

    Each holds ``pieces`` (ids), ``log_prob``, ``log_inclusion`` and ``restored``, whether decoding the pieces gives
    back the normalised text. The row's id seeds its noise, so
    reruns and repeated rows give the same samples. A null or empty text has one empty
    segmentation, and a text with fewer segmentations than ``samples`` gets all of them, but for those whose
    probability is below one in a billion.
    """
    ship(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_sampled, samples=samples, seed=seed, path=model),
                           "id long, samples array<struct<pieces:array<int>,log_prob:double,log_inclusion:double,restored:boolean>>")


def _decoded(batches, path: str | None):
    model = _vocabulary(path).model
    for batch in batches:
        texts = [None if ids is None else model.decode(ids) for ids in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])


def decode_pieces(rows: DataFrame, model: str | None = None, id_col: str = "id", pieces_col: str = "pieces") -> DataFrame:
    """``(id, text)`` for rows of piece ids; null ids give a null text."""
    ship(rows.sparkSession)
    rows = rows.select(F.col(id_col).alias("id"), F.col(pieces_col).alias("pieces"))
    return rows.mapInArrow(partial(_decoded, path=model), "id long, text string")


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, each decoded again."""
    return encode_samples(documents(spark, folder), samples=2).withColumnRenamed("id", "doc_id")

"""Personal data and credentials in text: exact patterns, and a classifier for looser finds.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed patterns and are
always reported. Other runs of letters and digits may be credentials or identity numbers. Labelers
vote on them (a regular expression, a gazetteer of field names, the surrounding punctuation and
others); expectation-maximisation over all votes of the corpus estimates how reliable each labeler is and how
likely each find is private. A logistic model learns that from the find's shape, and decides.
"""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exemeta.llm.common import documents, ship, stored

KINDS = ("email", "ip", "card", "phone", "secret")

#: Names of fields that hold private values.
FIELD_NAMES = frozenset((
    "account auth bearer credential iban key login passport passwd password pin pwd secret session ssn token"
).split())

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_NUMBERS = re.compile(r"[0-9][0-9.\x20-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[A-Za-z0-9_-]")
_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_WORD_BEFORE = re.compile(r"([A-Za-z]+)[\s\"'=:>]*\Z")


def _run_start(text: str, end: int, least: int, allowed: re.Pattern) -> int:
    while end > least and allowed.match(text[end - 1]):
        end -= 1
    return end


def _emails(text: str):
    """Leftmost addresses. Working outwards from each @ keeps long runs of letters linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start, end = _run_start(text, at, done, _LOCAL), at + 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            end = done = domain.end()
            yield start, end
        else:
            done = at + 1
        at = text.find("@", end)


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the fixed patterns, in code points, by kind and place."""
    out = [("email", a, b) for a, b in _emails(text)]
    ips, cards = [], []
    for area in _NUMBERS.finditer(text):
        if area.end() - area.start() >= 7:
            for m in _IP.finditer(text, *area.span()):
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                    ips.append(("ip", *m.span()))
            for m in _CARD.finditer(text, *area.span()):
                if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
                    cards.append(("card", *m.span()))
    phones = [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15] if "+" in text else []
    return out + ips + cards + phones


def _candidates(text: str, taken: list[tuple[str, int, int]]):
    """Runs of letters, digits, ``_`` and ``-`` with a digit, of 6 characters or more, outside ``taken``."""
    busy = sorted((a, b) for _, a, b in taken)
    done, i = 0, 0
    for m in re.finditer("[0-9]+", text):
        if m.start() < done:
            continue
        start, done = _run_start(text, m.start(), done, _TOKEN), m.end()
        while done < len(text) and _TOKEN.match(text[done]):
            done += 1
        while i < len(busy) and busy[i][1] <= start:
            i += 1
        if done - start >= 6 and not (i < len(busy) and busy[i][0] < done):
            yield start, done


def _described(text: str, start: int, end: int) -> tuple[int, int]:
    """The find's votes (base 3: abstains, not private, private) and its shape (one bit each)."""
    value, before = text[start:end], text[max(0, start - 40):start]
    letters, digits = sum(c.isalpha() for c in value), sum(c.isdigit() for c in value)
    word = _WORD_BEFORE.search(before)
    named = bool(word) and word[1].lower() in FIELD_NAMES
    quoted = before[-1:] in ("'", '"') and text[end:end + 1] == before[-1:]
    assigned = before.rstrip(" '\"")[-1:] in ("=", ":")
    long, mixed = len(value) >= 16, min(letters, digits) * 5 >= len(value)
    votes = (
        2 if long and _HEX.fullmatch(value) and letters else 1 if len(value) < 10 else 0,  # regular expression
        2 if named else 0,  # gazetteer
        2 if assigned and quoted else 1 if not assigned and not quoted else 0,  # context
        2 if long and mixed else 1 if letters == 0 or digits <= 2 else 0,  # randomness
    )
    shape = (long, len(value) >= 24, mixed, letters == 0, named, quoted, assigned, "-" in value or "_" in value)
    return sum(v * 3 ** i for i, v in enumerate(votes)), sum(bool(s) << i for i, s in enumerate(shape))


N_LABELERS, N_SHAPE = 4, 8


def _scan(batches):
    for batch in batches:
        spans, finds = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            exact = exact_spans(text)
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in exact])
            finds.append([dict(zip(("start", "end", "votes", "shape"), (a, b, *_described(text, a, b)), strict=True))
                          for a, b in _candidates(text, exact)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
             pa.array(finds, pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "end", "votes", "shape")])))],
            ["id", "spans", "finds"])


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each vote pattern marks private data, and each labeler's vote rates.

    ``votes`` has a row per pattern. Expectation-maximisation for two classes with independent
    labelers, started from the majority and steadied by one imagined vote of each kind, which
    leans to the vote's own side.
    """
    private = np.clip(0.5 + 0.45 * np.sign((votes == 2).sum(1) - (votes == 1).sum(1)), 0.05, 0.95)
    lean = np.array([[1.0, 2.0, 0.5], [1.0, 0.5, 2.0]])
    for _ in range(rounds):
        classes = np.stack([1 - private, private]) * counts
        rates = np.stack([(classes[:, None, :] * (votes.T[None] == v)).sum(2) for v in range(3)], 2) + lean[:, None]
        rates /= rates.sum(2, keepdims=True)
        prior = (classes.sum(1) + 1) / (classes.sum() + 2)
        logs = np.log(prior)[:, None] + np.log(rates)[:, np.arange(votes.shape[1])[:, None], votes.T].sum(1)
        private = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    return private, rates


def fit_classifier(shapes: np.ndarray, private: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Weights of a logistic model (the last for the constant) for the estimated labels."""
    x = np.hstack([shapes, np.ones((len(shapes), 1))])
    weights, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500))) - private
        weights -= 2.0 * (x.T @ (error * share) + 1e-4 * weights)
    return weights


def train_shapes(scanned: DataFrame) -> list[int]:
    """The shapes that count as private, learnt from all finds of the corpus.

    Finds are first counted by votes and shape, at most 81 times 256 rows whatever the corpus.
    """
    found = (scanned.select(F.explode("finds").alias("f")).groupBy("f.votes", "f.shape").count()
             .orderBy("votes", "shape").toPandas())
    if found.empty:
        return []
    votes = found["votes"].to_numpy()[:, None] // 3 ** np.arange(N_LABELERS) % 3
    shapes = found["shape"].to_numpy()[:, None] >> np.arange(N_SHAPE) & 1
    counts = found["count"].to_numpy(float)
    private, _ = estimate_labels(votes, counts)
    weights = fit_classifier(shapes, private, counts)
    every = np.array(list(product((0, 1), repeat=N_SHAPE)))[:, ::-1]
    return np.flatnonzero(every @ weights[:-1] + weights[-1] > 0).tolist()


def find_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` per row: spans (kind, start, end) in code points, by kind, then place.

    The fixed patterns come first; what the classifier adds has kind ``secret``. A null text has
    no spans. Repeated rows stay. Each text is read once.
    """
    ship(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    span = "struct<kind:string,start:int,end:int>"
    scanned = stored(rows.mapInArrow(
        _scan, f"id long, spans array<{span}>, finds array<struct<start:int,end:int,votes:int,shape:int>>"), "private")
    private = F.array(*map(F.lit, train_shapes(scanned))).cast("array<int>")
    added = F.transform(F.filter("finds", lambda f: F.array_contains(private, f["shape"])),
                        lambda f: F.struct(F.lit("secret").alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    return scanned.select("id", F.concat("spans", added).alias("spans"))


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == kind)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of private data in every document."""
    found = find_private(documents(spark, folder))
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    exact = F.filter("spans", lambda s: s["kind"] != "secret")
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed(exact), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def _masked(batches, private: set[int]):
    for batch in batches:
        out = []
        for value in batch.column(0):
            text = value.as_py()
            if text:
                exact = exact_spans(text)
                found = exact + [("secret", a, b) for a, b in _candidates(text, exact)
                                 if _described(text, a, b)[1] in private]
                parts, done = [], 0
                for kind, a, b in sorted(found, key=lambda s: s[1:]):
                    if a >= done:
                        parts += [text[done:a], f"<{kind}>"]
                    done = max(done, b)
                text = "".join(parts) + text[done:]
            out.append(text)
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.string()), *batch.columns[1:]], batch.schema.names)


def mask_private(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of its ``text`` replaced by its kind, as in ``<email>``."""
    ship(docs.sparkSession)
    rows = docs.select("doc_id", "text")
    finds = rows.mapInArrow(_scan, "id long, spans array<struct<kind:string,start:int,end:int>>, "
                            "finds array<struct<start:int,end:int,votes:int,shape:int>>")
    private = set(train_shapes(finds))
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    packed = docs.select("text", rest)
    masked = packed.mapInArrow(lambda batches: _masked(batches, private), packed.schema)
    return masked.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])

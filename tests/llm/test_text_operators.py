"""Text operators against brute-force versions, on small rows made up for the tests.

The rows include null, empty and blank texts, repeated rows and repeated passages, long texts and extra
columns named like the operators' own.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from exemeta.llm import bwt, katz, language, passages, private, quality, simhash

PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards boil jugs of quality mead and sing. "
TEXTS = [
    None, "", " \n\t ", "one", "One two", PASSAGE * 3, "start " + PASSAGE + "end", PASSAGE, PASSAGE.upper(),
    "a" * 3000, "x" * 99, "é" * 80 + PASSAGE, "line\nline\nother line\n\nline", "symbols # $ % || <b>",
    " ".join(f"word{i % 97}" for i in range(20_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", i * 10, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id long, component string").repartition(3)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _component(n, linked):
    smallest = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(i):
                if linked(i, j) and smallest[i] != smallest[j]:
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
                    changed = True
    return smallest


def _fingerprint(text):
    words = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = _words(words)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs):
    prints = [_fingerprint(t) for t in TEXTS]
    groups = _component(len(TEXTS), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    got = {r["id"]: (r["fp"] % 2**64, r["component"]) for r in simhash.simhash_groups(docs).collect()}
    assert got == {i: (prints[i], groups[i]) for i in range(len(TEXTS))}
    kept = simhash.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(groups)


def test_close_fingerprints_lose_no_pair(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-2**63, 2**63 - 1, 60)
    near = [int(c) ^ int(np.array(sum(1 << b for b in rng.choice(63, k, replace=False)), np.int64))
            for c in centres for k in (0, 1, 1, 2, 3)]
    values = sorted(set(near))
    got = {tuple(sorted(r)) for r in simhash.close_fingerprints(
        spark.createDataFrame([(v,) for v in values], "fp long"), 2).collect()}
    assert got == {(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) % 2**64).bit_count() <= 2}


def _quality(text):
    words = _words(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if _words(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures_and_base_rules(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    got = {r["id"]: r for r in quality.judge_quality(docs, none).collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(got[i]["m"]) == _quality(text), i
        failed = len(_words(text)) < 50 or 2 * _quality(text)[5] > len(_words(text))
        assert (got[i]["base_failed"], got[i]["kept"]) == (failed, not failed)


def test_binomial_tail(spark):
    cases = [(0, 10), (3, 400), (7, 700), (20, 1000), (5, 20)]
    rows = spark.createDataFrame(cases, "k long, n long")
    got = rows.select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p")).collect()
    for k, n, p in got:
        exact = sum(math.comb(n, j) * 0.02**j * 0.98 ** (n - j) for j in range(k + 1))
        assert p == pytest.approx(exact if k <= n * 0.02 else 1)


def test_cutoffs_reject_only_what_the_labels_allow(spark):
    """Good texts of 60 plain words; bad ones carry a symbol per word."""
    rows = [(i, " ".join(f"w{i}x{k}" + ("#" if i % 4 == 0 else "") for k in range(60)), "en") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(6000)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.keep_good_documents(docs, labels).collect()}
    assert kept == {i for i in range(6000) if i % 4}


def test_languages_with_few_labels_lose_their_poor_documents(spark):
    """One text in four has a symbol per word. Good texts in "long" have no spaces within sentences."""
    sizes = {"main": 1200, "long": 600, "rare": 100, "unlabelled": 40}
    rows = [(1000 * k + i if k else 10_000 + i, " ".join(
        f"w{i}x{j}" + "y" * (50 * (lang == "long")) + "#" * (i % 4 == 0) for j in range(60)), lang)
        for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(d, int("#" not in t)) for d, t, lang in rows if lang != "unlabelled"],
                                   "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.keep_good_documents(docs, labels).collect()}
    assert kept == {d for d, t, _ in rows if "#" not in t}


def test_strata_are_pooled_until_their_labels_suffice():
    assert quality.pools({"a": 2000, "b": 220, "c": 230, "d": 250}, 0.02, 0.05) == [["a"], ["d"], ["c"], ["b"]]
    assert quality.pools({"a": 2000, "b": 210, "c": 20, "d": 0}, 0.02, 0.05) == [["a"], ["b", "c", "d"]]
    assert quality.pools({"a": 170, "b": 40, "c": 30}, 0.02, 0.05) == [["a", "b", "c"]]
    assert quality.pools({}, 0.02, 0.05) == []


def test_equal_strings_are_neighbours_in_the_transform():
    rng = np.random.default_rng(0)
    for _ in range(60):
        length, n = int(rng.integers(9, 30)), int(rng.integers(2, 300))
        base = rng.integers(97, 97 + int(rng.integers(1, 5)), n).astype(np.uint8)
        parts = [np.append(base[i:i + int(rng.integers(5, 60))], bwt.BREAK) for i in rng.integers(0, n, 6)]
        text = np.concatenate(parts).astype(np.uint8)
        order, group = bwt.same_strings(text, length)
        ring = np.resize(text, len(text) * (length // len(text) + 2)).tobytes()
        strings = [ring[i:i + length] for i in order.tolist()]
        assert (np.diff(group) == 0).tolist() == [a == b for a, b in zip(strings, strings[1:], strict=False)]
        assert len(set(strings)) == group[-1] - group[0] + 1


@pytest.mark.parametrize("crowd", [10_000, 3])
def test_repeated_passages(docs, monkeypatch, crowd):
    """With a low threshold every frequent anchor takes the path for crowded ones."""
    monkeypatch.setattr(passages, "CROWD", crowd)
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for a in range(len(raw) - 99):
            if raw[a:a + 100] in seen:
                gone[a:a + 100] = True
            seen.add(raw[a:a + 100])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected[i] = (len(raw), int(gone.sum()), spans, np.frombuffer(raw, np.uint8)[~gone].tobytes())
    got = {r["id"]: tuple(r)[1:4] + (bytes(r["kept"]),) for r in passages.remove_repeated_passages(docs).collect()}
    assert got == expected
    cut = passages.cut_repeated_passages(docs)
    assert cut.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert texts == {i: None if t is None else expected[i][3].decode("utf-8", "ignore") for i, t in enumerate(TEXTS)}


def test_repeated_passages_of_groups_too_large_for_a_transform(docs, monkeypatch):
    monkeypatch.setattr(passages, "TRANSFORM", 150)
    test_repeated_passages(docs, monkeypatch, 3)


def test_text_around_a_common_line_is_cut_into_few_pieces():
    """The line and the random letters around it are made up for the test."""
    rng = np.random.default_rng(0)
    letters = [rng.integers(97, 123, 400).astype(np.uint8).tobytes().decode() for _ in range(50)]
    texts = pa.record_batch({"id": range(50), "text": [t[:200] + PASSAGE[:75] + t[200:] for t in letters]})
    anchored = pa.Table.from_batches(passages._anchored([texts], 100)).to_pylist()
    times = Counter(r["anchor"] for r in anchored)
    common = [r | {"kinds": 50} for r in anchored if times[r["anchor"]] == 50]
    lists = [[{k: r[k] for k in ("anchor", "start", "n", "kinds")} for r in common if r["id"] == i] for i in range(50)]
    zipped = next(passages._zipped([texts])).append_column("found", pa.array(lists))
    pieces = pa.Table.from_batches(passages._cut_out([zipped], length=100, crowd=50))
    strings = sum(r["n"] for r in common)
    assert sum(len(p) - 99 for p in pieces["piece"].to_pylist()) == strings
    assert len(pieces) < strings / 4


def test_uncut_texts_keep_their_replacement_characters(spark):
    docs = spark.createDataFrame([(1, "a \ufffd b")], "doc_id long, text string")
    assert passages.cut_repeated_passages(docs).first()["text"] == "a \ufffd b"


def test_cut_texts_keep_their_replacement_characters(spark):
    """The passage's edges share a byte with the characters around it, é and ĩ before, é and è after."""
    docs = spark.createDataFrame([(1, "\u00e9" + PASSAGE + "\u00e9"), (2, "a \ufffd \u0129" + PASSAGE + "\u00e8 \ufffd c")],
                                 "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in passages.cut_repeated_passages(docs).collect()}
    assert got == {1: "\u00e9" + PASSAGE + "\u00e9", 2: "a \ufffd  \ufffd c"}


def test_katz_scores(docs):
    train = {i: i % 3 != 1 for i in range(len(TEXTS))}
    tokens = {i: [w.lower() for w in _words(t)] + [None] for i, t in enumerate(TEXTS)}
    ones = Counter(w for i, ws in tokens.items() if train[i] for w in ws)
    total, kinds = sum(ones.values()), len(ones)
    after = defaultdict(Counter)
    for i, ws in tokens.items():
        if train[i]:
            for a, b in zip(ws, ws[1:], strict=False):
                after[a][b] += 1
    times = Counter(n for c in after.values() for n in c.values())
    kept = katz.discounts([times[r] for r in range(1, 7)])

    def single(word):
        return (ones[word] + 0.5) / (total + 0.5 * (kinds + 1))

    def chance(context, word):
        if context not in after:
            return single(word)
        counts = after[context]
        left = sum(n * (1 - kept[n]) for n in counts.values() if n <= 5)
        extra = left <= 0
        whole = sum(counts.values()) + extra
        if counts[word]:
            return (kept[counts[word]] if counts[word] <= 5 else 1) * counts[word] / whole
        return (left + extra) / whole / (1 - sum(single(w) for w in counts if counts[w])) * single(word)
    for context in list(after)[:10]:
        assert sum(chance(context, w) for w in [*ones, "never seen"]) == pytest.approx(1)
    got = {r["id"]: r for r in katz.score_texts(docs, F.col("doc_id") % 3 != 1).collect()}
    for i, ws in tokens.items():
        score = math.log10(single(ws[0])) + sum(math.log10(chance(a, b)) for a, b in zip(ws, ws[1:], strict=False))
        assert got[i]["score"] == pytest.approx(score, rel=1e-9)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10(single(w)) for w in ws), rel=1e-9)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(ws), sum(ones[w] > 0 for w in ws), total)


def test_pairs_of_a_common_word_are_spread_over_partitions():
    """In one text, word 1 stands before and after each of 4,000 others."""
    words = np.arange(4002)
    text = np.append(np.stack([np.ones(4000, int), words[2:]], 1).ravel(), 0)
    found = [{"part": p, "ids": katz._packed(words[words % 4 == p]), "counts": katz._packed(words[words % 4 == p])}
             for p in range(4)]
    chunk = {"chunk": 0, "docs": katz._packed(np.array([7])), "trains": katz._packed(np.array([True]), "?"),
             "sizes": katz._packed(np.array([len(text)]), "<i4"), "tokens": katz._packed(text, "<i4"),
             "words": katz._packed(words), "found": found}
    rows = [r for b in katz._pair_rows([pa.RecordBatch.from_pylist([chunk])], 4, 4) for r in b.to_pylist()]
    sizes = [len(katz._open(r["context"])) for r in rows]
    assert sum(sizes) == 8000 and max(sizes) < 0.3 * 8000


def test_language_of_held_out_texts(spark):
    """Two languages made up from different syllables."""
    rng = np.random.default_rng(1)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ver", "ung", "pf"]}
    rows = [(i, " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(int(rng.integers(1, 40)))), lang)
            for i in range(400) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "123 --", "bb"), (902, "", None)],
                                 "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id % 4 != 1"))
    got = {r["id"]: r for r in language.predict_language(docs, model).collect()}
    assert np.mean([got[i]["lang_pred"] == lang for i, _, lang in rows if i % 4 == 1]) > 0.97
    assert all((got[i]["lang_pred"], got[i]["score"], got[i]["accepted"]) == ("und", 0, False) for i in (900, 901, 902))
    assert {r["lang_pred"] for r in language.predict_language(docs, None).collect()} == {"und"}


_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _plain_spans(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])
    return ([("email", *m.span()) for m in _EMAIL.finditer(text)]
            + [("ip", *m.span()) for m in _IP.finditer(text) if max(map(int, m[0].split("."))) <= 255]
            + [("card", *m.span()) for m in _CARD.finditer(text)
               if 16 <= len(digits(m)) <= 19 and private.passes_luhn(digits(m))]
            + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15])


def test_exact_patterns_match_plain_regular_expressions():
    rng = np.random.default_rng(2)
    for _ in range(5000):
        text = "".join(rng.choice(list("ab1209 .-+@()%"), 60))
        assert private.exact_spans(text) == _plain_spans(text), text
    long = "a" * 200_000 + "1" * 200_000 + "." * 1000
    assert private.exact_spans(long) == []


def test_private_spans_and_masks(spark):
    """All addresses, numbers and tokens here are invented for the test."""
    secret = hashlib.sha1(b"invented").hexdigest()
    text = f'mail jo@example.com from 10.0.0.1, card 4111111111111111, call +1 (555) 555-0100, token = "{secret}" ok'
    plain = "Version 2.0 came out in 1999-12 with 123456 parts"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, plain, "z"), (3, plain, "z")],
                                 "doc_id long, text string, kind string")
    found = {r["id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in private.find_private(docs).collect()}
    at = text.index(secret)
    assert found == {1: [*_plain_spans(text), ("secret", at, at + 40)], 2: [], 3: []}
    masked = private.mask_private(docs)
    assert masked.columns == docs.columns
    assert {r["text"] for r in masked.collect()} == {None, plain, 'mail <email> from <ip>, card <card>, call <phone>, token = "<secret>" ok'}


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (simhash.simhash_groups(none), passages.remove_repeated_passages(none), private.find_private(none),
                   katz.score_texts(none, F.lit(True)), private.mask_private(none)):
        assert result.collect() == []

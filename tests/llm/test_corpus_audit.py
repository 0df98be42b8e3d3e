"""Benchmark passages, source divergence and whitening against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import importlib.resources
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from exemeta.llm import decontamination, divergence, eigen, fmindex, whitening

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


# --- FM-index ----------------------------------------------------------------------------------

@pytest.mark.parametrize("seed", range(5))
def test_fm_index_finds_every_occurrence(seed):
    rng = np.random.default_rng(seed)
    for _ in range(40):
        text = np.append(rng.integers(0, rng.integers(2, 6), rng.integers(0, 70)), 0)
        index = fmindex.FMIndex(text)
        phrases, lengths = rng.integers(1, 6, (25, 5)), rng.integers(1, 6, 25)
        low, high = index.search(phrases, lengths)
        for phrase, n, a, b in zip(phrases, lengths, low, high, strict=True):
            want = [i for i in range(len(text)) if text[i:i + n].tolist() == phrase[5 - n:].tolist()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want


# --- benchmark passages -------------------------------------------------------------------------

ITEMS = [
    (7, "Which of the seven wizards boiled the mead before the lazy dog jumped over the quick fox?"),
    (12, "Short answer: forty-two"), (12, "another text of the same item"), (3, None), (4, " ?! "),
    (None, "an item without an id still has words to look for in documents"),
    (100, "which of the seven wizards boiled the mead before the lazy dog slept"),
    (5, " ".join(f"long{i}" for i in range(30_000))),
]
DOCS = [
    None, "", "...", "mead", "forty-two",
    "short ANSWER forty two", "short answer forty three",
    "Intro. Which of the seven wizards boiled the mead before the lazy dog jumped over the quick fox? End.",
    "seven wizards boiled the mead before the lazy dog jumped over", "seven wizards boiled the mead",
    "which of the seven wizards boiled the mead before the lazy dog slept; " * 3,
    " ".join(f"long{i}" for i in range(19_000, 21_000)) + " é " + " ".join(f"long{i}" for i in range(5)),
    "and ".join(["an item without an id still has words to look for in documents "] * 2),
]


def _hits(text, items):
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        known = _words(item_text)
        size = min(10, len(known))
        phrases = {tuple(known[i:i + size]) for i in range(len(known) - size + 1)} if known else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in phrases:
                hit |= set(range(i, i + size))
                found.add("" if item is None else str(item))
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 100_000])
def test_benchmark_passages_match_a_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rows = [(i, t, "x", 1) for i, t in enumerate(DOCS)] + [(5, DOCS[5], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string, n_words int").repartition(3)
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert sorted(r.doc.doc_id for r in found) == sorted(r[0] for r in rows)
    for r in found:
        n, hit, items = _hits(DOCS[r.doc.doc_id], ITEMS)
        assert (r.n_words, r["items"]) == (n, items)
        assert [i for s in r.spans for i in range(s.start, s.end)] == sorted(hit)

    cut = {r.doc_id: r for r in decontamination.cut_benchmark_passages(docs, benchmark).collect()}
    assert cut[0].text is None and cut[0]["items"] == "x"
    assert cut[7].text == "Intro. ? End." and cut[10].text == "; " and cut[5].text == ""
    assert cut[9].text == DOCS[9]


def test_benchmark_passages_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    alone = decontamination.find_benchmark_passages(docs, benchmark.limit(0)).first()
    assert (alone.n_words, alone.spans, alone["items"]) == (2, [], [])
    assert decontamination.find_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_contaminated_documents_reports_the_digest_of_the_items(spark, tmp_path):
    spark.createDataFrame(list(enumerate(DOCS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in decontamination.contaminated_documents(spark, str(tmp_path)).collect()}
    for i, text in enumerate(DOCS):
        n, hit, items = _hits(text, ITEMS)
        assert got[i] == (n, len(hit), len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), bool(hit))


# --- divergence of sources -------------------------------------------------------------------------

def _divergence_rows():
    rows = [(i, ("the cat sat", "The CAT ran!", "a dog's ñandú", "the ñandú ran")[i % 4] + " x" * (i % 3), "en", f"s{i % 5}")
            for i in range(200)]
    rows += [(i, "die Katze", "de", "s1") for i in range(200, 229)]
    return rows + [(300, None, "en", "s9"), (301, "the the", None, None), (302, "", "en", None), (303, "12 34", "fr", "é")] * 2


def test_source_divergence_matches_its_sql(spark):
    schema = "doc_id long, text string, lang string, source string"
    documents = spark.createDataFrame(_divergence_rows(), schema).repartition(4)
    got = sorted(map(tuple, divergence.source_divergence(documents).collect()))
    with duckdb.connect() as con:
        con.register("documents", documents.toArrow())
        sql = importlib.resources.files("exemeta.llm").joinpath("source_divergence.sql").read_text()
        want = sorted(con.sql(sql).fetchall())
    assert got == want and {r[2] for r in got} == {"pair", "term"}
    assert not any(r[0] == "de" for r in got)  # 29 documents keep no term, and there is no other source
    assert divergence.source_divergence(documents.limit(0)).count() == 0


def test_terms_survive_being_passed_on_early(spark, monkeypatch):
    rows = [{"lang": "en", "source": "s", "text": b"One two, TWO\x00 three3"}] * 3
    import pyarrow as pa
    monkeypatch.setattr(divergence, "MOST_TERMS", 1)
    out = [r for b in divergence._counted([pa.RecordBatch.from_pylist(rows)] * 2) for r in b.to_pylist()]
    assert sum(r["n"] for r in out if r["term"] == b"two") == 12 and sum(r["docs"] for r in out if r["term"] == b"two") == 6


# --- whitening --------------------------------------------------------------------------------------

@pytest.mark.parametrize("width", [1, 3, 40, 150])
def test_eigenpairs_match_a_dense_solver(width):
    x = np.random.default_rng(width).standard_normal((2 * width, width)) * np.linspace(1, 2, width)
    matrix = x.T @ x
    values, axes = eigen.leading_eigenpairs(lambda u: matrix @ u, width, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], rtol=1e-13)
    assert np.abs(matrix @ axes - axes * values).max() <= 1e-12 * values[0]


def test_whitened_vectors_match_a_dense_decomposition(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((300, 6)) * [3, 2.5, 1, 0.9, 0.5, 0.1]).astype(np.float32)
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(x)] + [(900 + i, x[i].tolist(), 0.5) for i in (1, 1, 2)]
    odd = [(800, None, 0.5), (801, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0.5), (802, [float("nan")] * 6, 0.5),
           (803, [float("inf")] * 6, 0.5), (804, [], 0.5), (805, [1.0, 2.0], 0.5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened double").repartition(3)
    got = whitening.whitened_embeddings(table).toPandas()
    assert sorted(got.id.unique()) == sorted({r[0] for r in rows})  # a lone vector of another length has no variance

    whole = np.floor(256 * np.array([r[1] for r in rows], np.float64))
    distinct = np.unique(whole, axis=0)
    n, total = len(distinct), distinct.sum(0)
    centred = distinct - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    want = dict(zip([r[0] for r in rows], (whole - total / n) @ axes / np.sqrt(values), strict=True))
    table = got.drop_duplicates(["id", "component"]).pivot(index="id", columns="component", values="whitened")
    theirs = np.stack([want[i] for i in table.index])
    assert np.abs(table.to_numpy() - theirs * np.sign((table.to_numpy() * theirs).sum(0))).max() < 1e-9
    assert (got.n == n).all() and got.identity_error.max() < 1e-10
    assert np.allclose(got[got.id == 0].sort_values("component").explained, values / np.trace(centred.T @ centred / n), rtol=1e-10)
    exact = {r[0]: sum((n * int(a) - int(s)) ** 2 for a, s in zip(w, total, strict=True)) for r, w in zip(rows, whole, strict=True)}
    assert {i: int(d) for i, d in zip(got.id, got.deviation, strict=True)} == exact


def test_whitening_without_variance_gives_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whitened_embeddings(table).count() == 0
    assert whitening.whitened_embeddings(table.where(F.lit(False))).count() == 0


def test_deviations_stay_exact_for_huge_entries():
    x = np.array([[2 ** 60, -5], [3, 2 ** 40]])
    sums = [int(s) for s in x.astype(object).sum(0)]
    assert whitening._deviations(x, 2, sums) == [sum((2 * int(a) - s) ** 2 for a, s in zip(r, sums, strict=True)) for r in x]

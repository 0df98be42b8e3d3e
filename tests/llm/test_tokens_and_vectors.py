"""Token, packing, segmentation and embedding operators: exact round trips and brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from exemeta.llm import embeddings, packing, segmentations, tokenfiles, tokens
from exemeta.session import new_work_dir

TEXTS = [None, "", "Don't PANIC, it's 42% ½ done", "İSTANBUL ΣΑΣ 日本語 é\x1cx\x85y a\xadb", "a<|endoftext|>b",
         "word " * 5000, "  two  spaces\n\nand lines", "ascii only text of a few words"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(10 - i, t, f"s{i % 3}" if i else None, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids int").repartition(3)


@pytest.fixture(scope="module")
def expected():
    whole = Tokenizer.from_file(tokens.tokenizer_path())
    return {10 - i: [*whole.encode(t or "", add_special_tokens=False).ids, tokens.END] for i, t in enumerate(TEXTS)}


def _ids(raw):
    return np.frombuffer(raw, "<u4").tolist()


@pytest.mark.parametrize("weights", [None, {"s0": 1.0, "s1": 5.0, "s2": 2.0}])
def test_packing_keeps_every_token_once(docs, expected, weights):
    rows = packing.pack(docs, weights, length=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(_ids(r["ids"])) == r["length"] and r["doc_tokens"] == len(expected[r["doc_id"]])
        pieces[r["doc_id"]].append((r["start"], _ids(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {d: [t for _, ids in sorted(p) for t in ids] for d, p in pieces.items()} == expected
    full = 0
    for places in sequences.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        full += end == 64
    assert full >= len(sequences) - 1


def test_every_sequence_has_the_mixture():
    totals = np.array([7_000, 2_000, 1_000, 3])
    mixture = packing.Mixture(totals, totals.astype(float), 100)
    cuts = mixture.before(np.arange(102))
    assert (cuts.sum(1) == np.minimum(np.arange(102) * 100, totals.sum())).all()
    assert (np.diff(cuts, axis=0) >= 0).all()
    assert (np.abs(np.diff(cuts, axis=0)[:99, :3] - [70, 20, 10]) <= 2).all()


def test_token_files_return_what_was_written(spark, docs, expected):
    root = new_work_dir(spark, "token-files")
    index = tokenfiles.write_token_files(docs, root, length=32)
    got = sorted(tokenfiles.read_token_files(index, root).collect(), key=lambda r: r["doc_id"])
    start = 0
    for r in got:
        assert r["start"] == start and _ids(r["ids"]) == expected[r["doc_id"]]
        start += r["n_tokens"]
    assert len(got) == len(TEXTS)
    file = tokenfiles.TokenFile(f"{root}/{index.first()['file']}")
    batch = file.file.get_batch(0)
    assert batch.schema.field("tokens").type.list_size == 32
    used = index.where(index["file"] == index.first()["file"]).agg({"n_tokens": "sum"}).first()[0]
    counted = sum(int(np.count_nonzero(file.file.get_batch(i).column(1).flatten().to_numpy(zero_copy_only=False)))
                  for i in range(file.file.num_record_batches))
    assert counted == used


def test_segmentations_decode_to_the_text(spark, docs):
    rows = segmentations.encode_samples(docs, samples=3).collect()
    flat = [(r["id"], k, s["pieces"]) for r in rows for k, s in enumerate(r["samples"])]
    assert all(s["restored"] for r in rows for s in r["samples"])
    assert all(len({tuple(s["pieces"]) for s in r["samples"]}) == len(r["samples"]) for r in rows)
    texts = {10 - i: t or "" for i, t in enumerate(TEXTS)}
    frame = spark.createDataFrame([(i, p) for i, _, p in flat], "id long, pieces array<int>")
    assert all(r["text"] == texts[r["id"]] for r in segmentations.decode_pieces(frame).collect())
    again = segmentations.encode_samples(docs.repartition(1), samples=3).collect()
    assert {r["id"]: r["samples"] for r in rows} == {r["id"]: r["samples"] for r in again}


def test_segmentation_samples_follow_their_probabilities():
    """Inclusion scores weight a sample so that the total probability is one on average."""
    vocabulary = segmentations.Vocabulary(tokens.tokenizer_path("piece_bpe_32k.model"))
    lattices = segmentations.Lattices(vocabulary, ["▁the", "▁ing"])
    first, weight, runs = defaultdict(int), 0.0, 4000
    logs = {}
    keys = np.random.default_rng(0).integers(0, 1 << 63, runs).astype(np.uint64)
    for found in segmentations.sample_segmentations(lattices, [lattices.words] * runs, 2, keys):
        first[tuple(found[0][0].tolist())] += 1
        logs[tuple(found[0][0].tolist())] = found[0][1]
        weight += sum(math.exp(p - i) for _, p, i in found) / runs
    assert weight == pytest.approx(1, abs=0.02)
    likely = max(logs, key=logs.get)
    assert first[likely] / runs == pytest.approx(math.exp(logs[likely]), abs=0.03)


def test_samples_follow_a_full_list_of_segmentations():
    """Every segmentation of a short text, found by trying all cuts, is drawn as often as its probability says."""
    vocabulary = segmentations.Vocabulary(tokens.tokenizer_path("piece_bpe_32k.model"))
    word = "▁there"
    states = {vocabulary.model.id_to_piece(i): i for i in range(vocabulary.model.get_piece_size())}
    lattices = segmentations.Lattices(vocabulary, [word])

    def ways(rest):
        if not rest:
            return [[]]
        return [[states[rest[:n]], *w] for n in range(1, len(rest) + 1) if rest[:n] in states for w in ways(rest[n:])]

    every = {tuple(w) for w in ways(word)}
    runs = 20_000
    keys = np.random.default_rng(1).integers(0, 1 << 63, runs).astype(np.uint64)
    found = segmentations.sample_segmentations(lattices, [lattices.words], len(every) + 5, keys[:1])[0]
    chance = {tuple(ids.tolist()): math.exp(log) for ids, log, _ in found}
    # What is left out has less than a billionth of all probability.
    assert len(chance) > 10 and set(chance) <= every and sum(chance.values()) == pytest.approx(1, abs=1e-8)
    counts, pairs = defaultdict(int), defaultdict(int)
    for some in segmentations.sample_segmentations(lattices, [lattices.words] * runs, 2, keys):
        a, b = (tuple(ids.tolist()) for ids, _, _ in some)
        counts[a] += 1
        pairs[a, b] += 1
    for a, p in chance.items():
        assert counts[a] / runs == pytest.approx(p, abs=0.015)
        for b, q in chance.items():
            if a != b:
                assert pairs[a, b] / runs == pytest.approx(p * q / (1 - p), abs=0.015)


def test_very_long_words_are_segmented(spark):
    """Their probabilities are far below what a floating-point number can hold."""
    texts = {1: "a" * 20_000, 2: "\U00012000" * 3000, 3: "ab\U00012000" * 2000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = segmentations.encode_samples(docs).selectExpr("id", "explode(samples) AS s").selectExpr("id", "s.pieces")
    found = segmentations.decode_pieces(rows).collect()
    # Spelling in bytes is the only way to write the second text.
    assert sorted(r["id"] for r in found) == [1, 1, 2, 3, 3]
    assert all(r["text"] == texts[r["id"]] for r in found)


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    near = np.concatenate([c + rng.standard_normal((25, 16)) * s for c, s in zip(centres, np.linspace(0, 0.4, 12), strict=True)])
    vectors = [v.astype(np.float32).tolist() for v in near]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3, vectors[0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")
    x = np.array([*vectors, vectors[0]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= 0.95
    np.fill_diagonal(links, False)
    ids = np.array([*range(len(vectors)), len(rows) - 1])
    label = ids.copy()
    while True:
        new = np.minimum(label, np.where(links, label, len(rows)).min(1))
        if (new == label).all():
            break
        label = new
    expected = {i: (0, i) for i in range(len(rows))} | {
        int(i): (int(n), int(c)) for i, n, c in zip(ids, links.sum(1), label, strict=True)}
    got = {r["id"]: (r["n_links"], r["component"]) for r in embeddings.embedding_groups(frame).collect()}
    assert got == expected


def test_links_across_two_differing_bits_in_every_part(spark, monkeypatch):
    """Each vector is near zero in one bit of a part only, and farther from it in the other."""
    monkeypatch.setattr(embeddings, "learn_rotation", lambda sample: (np.zeros(65), np.eye(65, 64)))
    far, near = 0.0014 ** 0.5, 1e-4
    rest = (1 - 32 * (far ** 2 + near ** 2)) ** 0.5
    a, b = [far, near] * 32 + [rest], [-near, -far] * 32 + [rest]
    assert np.dot(a, b) > 0.95
    frame = spark.createDataFrame([(1, a), (2, b)], "vec_id long, embedding array<float>")
    assert {tuple(r) for r in embeddings.embedding_groups(frame).collect()} == {(1, 1, 1), (2, 1, 1)}


def test_vectors_of_every_length_are_linked(spark):
    vectors = [[1.0, 2.0, 3.0]] * 3 + [[1.0, 2.0], [2.0, 4.1], [5.0], [-5.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    assert {tuple(r) for r in embeddings.embedding_groups(frame).collect()} == {
        (0, 2, 0), (1, 2, 0), (2, 2, 0), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert packing.pack(none).collect() == [] == segmentations.encode_samples(none).collect()
    root = new_work_dir(spark, "no-files")
    assert tokenfiles.read_token_files(tokenfiles.write_token_files(none, root), root).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.embedding_groups(vectors).collect() == []

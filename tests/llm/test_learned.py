"""Whitening, tokenizer alignment and toxicity against plain versions of themselves. All texts are made up for the tests."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from cadence.llm.alignment import align, aligned_tokens, possible_pairs, two_tokenizers
from cadence.llm.queries import tokenizer_file
from cadence.llm.toxicity import toxicity_scores, train_toxicity_model
from cadence.llm.whitening import Spectrum, whitened_embeddings

VECTORS = "vec_id long, embedding array<float>, size int"  # `size` clashes with a column the operator could make


def by_vector(found):
    rows = {}
    for r in found.collect():
        rows.setdefault(r["vec_id"], {})[r["component"]] = r
    return rows


def test_whitening_equals_a_direct_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(0, 1, (300, 12)) * rng.uniform(0.1, 2, 12)).astype(np.float32)
    vectors[200:] = vectors[:100]  # each repeated vector counts once
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = by_vector(whitened_embeddings(spark.createDataFrame(rows, VECTORS), components=5))
    x = np.floor(64 * vectors.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    want = (n * x - sums) / n @ axes / np.sqrt(values)
    got = np.array([[found[i][c + 1]["whitened"] for c in range(5)] for i in range(300)])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert np.allclose(np.abs((got * want).sum(0)), (want * want).sum(0))  # one sign for all rows
    assert all(int(found[i][1]["deviation"]) == ((n * x[i] - sums) ** 2).sum() for i in range(300))
    total = np.trace(centred.T @ centred / n)
    assert np.allclose([found[0][c + 1]["explained"] for c in range(5)], values / total)
    assert found[0][1]["identity_error"] < 1e-9 and found[0][1]["n"] == n


def test_whitening_of_odd_vectors(spark):
    rows = [
        (1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, [3.0, 1.0], 0), (None, [0.5, 0.25], 0), (3, None, 0), (4, [1.0, None], 0),
        (5, [math.inf, 1.0], 0), (6, [math.nan, 1.0], 0), (7, [2.0], 0),
    ]
    found = whitened_embeddings(spark.createDataFrame(rows, VECTORS)).collect()
    assert Counter(r["vec_id"] for r in found) == {1: 4, 2: 2, None: 2, 7: 2}  # two dimensions; row 7 ends in a zero
    assert {r["n"] for r in found} == {4}


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], [(1, [], 0)]])
def test_whitening_without_variance_returns_no_rows(spark, rows):
    assert whitened_embeddings(spark.createDataFrame(rows, VECTORS)).collect() == []


def test_joined_spectra_equal_one_spectrum():
    rng = np.random.default_rng(5)
    rows = rng.integers(-50, 50, (90, 7))
    rows[:, 2] = 4
    parts = [Spectrum.empty(7) for _ in range(3)]
    for vector in rows[:20]:
        parts[0].add_vector(vector)
    parts[1].add_block(rows[20:50])
    parts[2].add_block(rows[50:])
    parts[1].join(parts[2])
    parts[0].join(parts[1])
    centred = rows - rows.mean(0)
    rebuilt = parts[0].vectors * parts[0].values @ parts[0].vectors.T
    assert np.allclose(rebuilt, centred.T @ centred) and parts[0].count == 90


TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [
    "the quick brown foxes jumped", "the quick brown foxes jumped", "Überraschung: naïve 中文 text\n\twith  blanks ", "", None,
    "<s>ordinary</s> <|endoftext|> text", "<0x41> ▁ A", "\U0001F600 é́", "a", "word " * 3000 + "x" * 5000,
]


def plainly_aligned(texts):
    """Alignment by sets of offsets, token by token."""
    from tokenizers import Tokenizer

    both = two_tokenizers(*map(tokenizer_file, TOKENIZERS))
    first = Tokenizer.from_file(tokenizer_file(TOKENIZERS[0]))
    first.encode_special_tokens = True
    links, out = [], []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = both.b.encode(text) if text else []
        sides = [[both.bytes_a[i] for i in a], [both.bytes_b[i] for i in b]]
        if not text or any(b"".join(s) != (" " + text).encode() for s in sides):
            links.append([])
            out.append([0, 0, 0, ""])
            continue
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in sides]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        at = [dict(zip(e, ids, strict=True)) for e, ids in zip(ends, (a, b), strict=True)]
        links.append([(at[0][c], at[1][c]) for c in cuts])
        runs = [[",".join(str(i) for e, i in m.items() if low < e <= high) for m in at] for low, high in zip([0, *cuts], cuts, strict=False)]
        out.append([len(a), len(b), len(cuts), hashlib.sha256(";".join("|".join(r) for r in runs).encode()).hexdigest()])
    counts = Counter(link for found in links for link in found)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (n_a, n_b, n_groups, len(found), sum(counts[k] == highest[k[1]] for k in found), sum(counts[k] for k in found), digest)
        for found, (n_a, n_b, n_groups, digest) in zip(links, out, strict=True)
    ]


def test_alignment_equals_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, times int")
    found = aligned_tokens(docs, *map(tokenizer_file, TOKENIZERS)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == plainly_aligned(TEXTS)
    assert found[0]["n_a"] > 0 and tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "")
    empty = aligned_tokens(docs.limit(0), *map(tokenizer_file, TOKENIZERS))
    assert empty.collect() == []


def test_linked_tokens_are_endings_of_each_other():
    both = two_tokenizers(*map(tokenizer_file, TOKENIZERS))
    pairs = possible_pairs(both)
    assert len(pairs) <= sum(map(len, both.bytes_a)) * 2 + sum(map(len, both.bytes_b)) * 2
    for pair in pairs[:: len(pairs) // 500].tolist():
        a, b = both.bytes_a[pair >> 32], both.bytes_b[pair & 0xFFFFFFFF]
        assert a.endswith(b) or b.endswith(a)


def test_groups_are_spelled_in_decimal():
    a, b = np.array([10, 2, 0]), np.array([300, 45, 6])
    at_a, at_b, spelled, ends = align(a, b, np.array([1, 3, 6]), np.array([3, 4, 6]))
    assert spelled.tobytes() == b"10,2|300;0|45,6;" and ends.tolist() == [9, 16]
    assert at_a.tolist() == [1, 2] and at_b.tolist() == [0, 2]


def invented(seed, toxic):
    """Words of random syllables; a toxic text holds some with an invented insult in front."""
    rng = np.random.default_rng(seed)
    syllables = ["ba", "lo", "mi", "ten", "ru", "sa", "vo", "ki", "an", "der"]
    words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(int(rng.integers(20, 200)))]
    if toxic:
        for at in rng.choice(len(words), max(1, len(words) // 30)):
            words[at] = "grumpf" + str(rng.choice(syllables))
    return " ".join(words)


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, invented(i, i % 4 == 0), 0.5) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(900)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, train_toxicity_model(docs, labels)).collect()}
    held_out = [(found[i] >= 0.3) == (i % 4 == 0) for i in range(900, 1200)]
    assert len(found) == 1200 and np.mean(held_out) > 0.95


def test_toxicity_of_odd_texts(spark):
    rows = [(i, invented(i, i % 2 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 ^ 1) for i in range(400)] + [(1, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    model = train_toxicity_model(docs, labels)
    long_text = invented(1, False) + " "
    odd = [(1, None), (2, ""), (2, ""), (3, " \n?!"), (None, "a"), (4, long_text * 3000), (5, long_text * 3000 + "grumpfba"), (6, "é" * 100_000)]
    found = toxicity_scores(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert len(found) == len(odd) and all(0 <= r["score"] <= 1 for r in found)
    scores = {r["doc_id"]: r["score"] for r in found}
    assert scores[1] == scores[2] == scores[3] < 0.3 and scores[4] < 0.3 <= scores[5]
    assert toxicity_scores(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(("label", "score"), [(0, 0.0), (1, 1.0), (None, 0.0)])
def test_toxicity_learnt_from_one_label(spark, label, score):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, label)], "doc_id long, toxic int")
    assert [round(r["score"], 6) for r in toxicity_scores(docs, train_toxicity_model(docs, labels)).collect()] == [score] * 2

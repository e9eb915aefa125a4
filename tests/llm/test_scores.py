"""Language-model scores, benchmark passages and toxicity on small made-up texts."""

import random
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hidden_markov, toxicity
from tillroll.llm.decontaminate import drop_contaminated, find_benchmark


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(0)
    rows = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    model = hidden_markov.Model(rows(3), rows(3, 3), np.vstack([rows(3, 5).T, np.ones(3)]))
    sequences = [[0], [4, 1, 1, 2], [3, 2]]
    plain = [sum(np.prod([model.start[p[0]], *(model.move[a, b] for a, b in zip(p, p[1:])), *(model.emit[s, z] for s, z in zip(q, p))])
                 for p in product(range(3), repeat=len(q))) for q in sequences]
    found = hidden_markov.log_likelihood(model, np.concatenate(sequences), np.array([len(q) for q in sequences]))
    assert np.exp(found) == pytest.approx(plain)


def test_rounds_do_not_lower_the_likelihood():
    rng = np.random.default_rng(0)
    share = np.full(hidden_markov.SYMBOLS, 1e-6)
    share[:20] = 1 / 20
    sequences = [rng.choice(10, 300).astype(np.int32) + 10 * (i % 2) for i in range(20)]
    states = hidden_markov.STATES
    model = hidden_markov.smoothed(np.ones(states), np.eye(states) * 20 + 1, 1000 * share[:, None] * rng.lognormal(0, 1, (len(share), states)), share)
    score = lambda m: hidden_markov.log_likelihood(m, np.concatenate(sequences), np.full(20, 300)).sum()
    scores = [score(model)]
    for _ in range(8):
        parts = [hidden_markov.expected_counts(model, w) for w in hidden_markov.windows(sequences)]
        assert sum(p[2].sum() for p in parts) == pytest.approx(6000, rel=1e-4)
        model = hidden_markov.smoothed(*(sum(p[i] for p in parts) for i in range(3)), share)
        scores.append(score(model))
    assert scores[-1] > scores[0] + 1000
    assert all(b > a - 20 for a, b in zip(scores, scores[1:]))


def test_word_counts_and_gain_over_them(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "FREQUENT", 20)
    rng = random.Random(0)
    tongues = ["".join(a) for a in product("abc", repeat=3)], ["".join(a) for a in product("xyz", repeat=3)]
    rows = [(i, " ".join(rng.choices(tongues[i % 2], k=60)), i % 5 == 2) for i in range(200)]
    rows += [(None, None, None), (7, "", True), (8, "ABC never-seen Äbc", True), (9, " \t", False)]
    found = hidden_markov.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), F.col("held")).collect()
    train = [w for _, t, h in rows if not h for w in [*(t or "").lower().split(), None]]
    counts = {w: train.count(w) for w in set(train)}
    by_id = {(r.doc_id, r.n_tokens): r for r in found}
    assert len(found) == len(rows)
    for i, text, held in rows:
        tokens = [*(text or "").lower().split(), None]
        r = by_id[i, len(tokens)]
        assert (r.held_out, r.n_known, r.train_tokens) == (bool(held), sum(t in counts for t in tokens), len(train))
        assert r.base_score == pytest.approx(sum(log10((counts.get(t, 0) + 1) / (len(train) + len(counts) + 1)) for t in tokens))
    held_out = [r for r in found if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_no_documents_to_score(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert hidden_markov.score_documents(none, F.lit(False)).count() == 0


# The passages below are random letters made up for this test.
def test_benchmark_passages(spark):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))
    items = [words(30) for _ in range(20)] + [words(200)]
    edited = items[1].split()
    edited[5] = "zzz"
    del edited[17]
    rows = [(1, words(50) + " " + items[0].upper().replace(" ", ",\n ") + " " + words(3000), 0), (2, " ".join(edited), 0),
            (3, words(400), 0), (4, words(20) + " ".join(items[2].split()[:8]) + words(20), 0), (5, None, 0), (6, "", 0),
            (7, items[3] + words(5) + items[4], 0), (7, items[3], 0), (None, items[5], 0), (8, " ".join(items[20].split()[40:140]), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (52, "a b"), (0, items[0])], "item_id long, text string")
    found = sorted((str(r.doc_id), r.item_id) for r in find_benchmark(docs, benchmark).collect())
    assert found == [("1", 0), ("2", 1), ("7", 3), ("7", 3), ("7", 4), ("8", 20), ("None", 5)]
    assert sorted(str(r.doc_id) for r in drop_contaminated(docs, benchmark).collect()) == ["3", "4", "5", "6"]
    assert find_benchmark(docs, benchmark.limit(0)).count() == find_benchmark(docs.limit(0), benchmark).count() == 0


def test_gradient_of_the_network():
    texts = [b"one two three", b"two bad words here", b"x"]
    network = toxicity.Network({b"two": 1, b"bad": 2})
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    words, windows, _ = toxicity.cut(texts)
    labels = np.array([0.0, 1.0, 0.0])

    def loss():
        odds = network.forward(network.inputs(words)[0], windows.T)[0].astype(float)
        return np.mean(np.log1p(np.exp(odds)) - labels * odds)

    slopes = network.slopes(words, windows.T, labels)
    for name, slope in slopes.items():
        at = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        kept = network.weights[name][at]
        sides = []
        for change in (0.01, -0.01):
            network.weights[name][at] = kept + change
            sides.append(loss())
        network.weights[name][at] = kept
        assert slope[at] == pytest.approx((sides[0] - sides[1]) / 0.02, rel=0.05, abs=1e-4), name


# Insults and neutral words are placeholders made up for this test.
def test_copies_take_no_room_in_the_training_sample(spark, monkeypatch):
    seen = []
    plain = toxicity.train
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: seen.extend(texts) or plain(texts, labels, rounds=1))
    docs = spark.createDataFrame([(f"made up text {i}", i % 2) for i in range(5)] * 20, "text string, toxic int")
    toxicity.score_toxicity(docs, docs, sample=5)
    assert sorted(seen) == [f"made up text {i}".encode() for i in range(5)]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]

    def text(toxic, n):
        words = rng.choices(plain, k=n)
        for _ in range(toxic * (1 + n // 60)):
            words[rng.randrange(n)] = rng.choice(["insultone", "insulttwo"])
        return " ".join(words)

    rows = [(i, text(i % 3 == 0, rng.choice([5, 40, 300])), int(i % 3 == 0), 9.0) for i in range(450)]
    docs = spark.createDataFrame([*rows, (None, None, None, 1.0), (1, "", None, 1.0)], "doc_id long, text string, toxic int, toxicity double")
    found = toxicity.score_toxicity(docs, docs.filter("doc_id < 300 OR doc_id IS NULL"))
    assert found.columns == docs.columns
    held = found.filter("doc_id >= 300").collect()
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in held) >= 0.95 * len(held)
    assert found.filter("toxicity BETWEEN 0 AND 1").count() == 452
    assert toxicity.score_toxicity(docs.limit(0), docs.limit(0)).count() == 0
    assert toxicity.score_toxicity(docs.limit(3), docs.limit(0)).count() == 3

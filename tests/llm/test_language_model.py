"""The language model against plain counts, all state paths, and texts of a made-up source with two moods."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from tripflow.llm import language_model as lm


def small_model(seed=1, classes=5, states=3):
    numbers = np.random.default_rng(seed)
    start, moves, emissions = numbers.random(states), numbers.random((states, states)), numbers.random((classes, states))
    return lm.HiddenMarkov(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emissions / emissions.sum(axis=0))


def paths(tokens, model):
    """Each path of states with its probability together with the tokens."""
    for path in itertools.product(range(len(model.start)), repeat=len(tokens)):
        p = model.start[path[0]] * math.prod(model.moves[a, b] for a, b in itertools.pairwise(path))
        yield path, p * math.prod(model.emissions[t, s] for t, s in zip(tokens, path, strict=True))


def test_recursions_equal_all_paths():
    model, texts = small_model(), [[0, 3, 3, 1, 4], [2], [4, 4, 0, 1], [1, 2], [3, 0, 0, 2, 1]]
    tokens, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
    logs = lm.log_likelihoods(tokens, sizes, model)
    expected = np.zeros((5 + 3 + 1, 3))
    for text, log in zip(texts, logs, strict=True):
        found = list(paths(text, model))
        total = sum(p for _, p in found)
        assert math.isclose(log, math.log10(total), rel_tol=1e-12)
        for path, p in found:
            expected[8, path[0]] += p / total
            for t, s in zip(text, path, strict=True):
                expected[t, s] += p / total
            for a, b in itertools.pairwise(path):
                expected[5 + a, b] += p / total
    assert np.allclose(lm.expected_counts(tokens, sizes, model), expected)


@pytest.fixture(scope="module")
def texts():
    random.seed(11)
    moods = [[f"{m}{i}" for i in range(40)] for m in ("Up", "down")]
    out = []
    for _ in range(600):
        mood, words = random.randrange(2), []
        for _ in range(random.randint(1, 60)):
            mood ^= random.random() < 0.05
            words.append(random.choice(moods[mood]))
        out.append(" ".join(words))
    return out


def test_scores(spark, texts, monkeypatch):
    monkeypatch.setattr(lm, "SLOTS", 16)
    train = [*texts[:500], None, "", texts[0]]
    docs = spark.createDataFrame([(t, 1) for t in train], "text string, n int").repartition(3)
    model = lm.fit_language_model(docs, states=2)
    scored = [*enumerate(texts[500:]), (200, None), (201, " \n"), (202, "never seen"), (202, "up1\tUP1"), (None, "up1")]
    rows = lm.score_texts(spark.createDataFrame([(i, t, 7) for i, t in scored], "doc_id long, text string, known int"), model).collect()
    counts = Counter(w for t in train for w in [*(t or "").lower().split(), None])
    total = counts.total()
    expected = []
    for i, text in scored:
        n = [counts[w] for w in [*(text or "").lower().split(), None]]
        base = sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in n)
        expected.append((i or -1, len(n), sum(c > 0 for c in n), total, round(base, 6)))
    got = [(r["doc_id"] or -1, r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in rows]
    assert sorted(got) == sorted(expected)
    held_out = [r for r in rows if r["doc_id"] is not None and r["doc_id"] < 100]
    gain = sum(r["score"] - r["base_score"] for r in held_out) / sum(r["n_tokens"] for r in held_out)
    assert gain > 0.1
    assert all(r["score"] < 0 for r in rows)


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = lm.score_texts(docs, lm.fit_language_model(docs.limit(0))).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0.0)
    assert lm.score_texts(docs.limit(0), lm.fit_language_model(docs)).collect() == []

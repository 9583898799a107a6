"""Ranked documents against scoring every document. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tripflow.llm import lexical_search
from tripflow.llm.lexical_search import ranked_documents


def plain_terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(docs, items, k):
    counts = {i: Counter(plain_terms(t)) for i, t in docs if plain_terms(t)}
    n_docs, n_terms = len(counts), sum(map(Counter.total, counts.values()))
    df = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(plain_terms(text)) if t in c)
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def made_up(seed, count):
    random.seed(seed)
    words = [f"w{i}" for i in range(300)] + ["Été", "x_y", "日本", "A1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [random.choice((" ", ", ", "\n")).join(random.choices(words, weights, k=random.randint(1, 60))) for _ in range(count)]


def test_ranking_equals_scoring_all(spark, monkeypatch):
    texts = made_up(2, 800)
    docs = list(enumerate(texts + texts[:50] + [None, "", "?!", "same term " * 5000]))
    items = [*enumerate(made_up(3, 25)), (90, None), (91, ""), (92, "nowhere"), (93, "same w299")]
    frames = (spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, n int").repartition(5),
              spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    expected = plain_ranking(docs, items, 20)
    assert {tuple(r) for r in ranked_documents(*frames, k=20).collect()} == expected
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 2000)
    assert {tuple(r) for r in ranked_documents(*frames, k=20).collect()} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (None, "one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert [r["doc_id"] for r in ranked_documents(docs, items).collect()] == [1]
    assert ranked_documents(docs.limit(0), items).collect() == [] == ranked_documents(docs, items.limit(0)).collect()

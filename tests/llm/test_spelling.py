"""Spelling variants against comparing all pairs of words. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from tripflow.llm import spelling_variants as spelling


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain_variants(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters = sorted({c for w in counts for c in w})
    out = {}
    for word, n in counts.items():
        near = sorted(edits(word, letters) & counts.keys(), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= 2 * n else None
        out[word] = [n, len(near), form, counts[form] if form else None]
    for word in out:
        root = word
        while out[root][2]:
            root = out[root][2]
        out[word].append(root)
    return {w: tuple(v) for w, v in out.items()}


def variants(spark, texts):
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.spelling_variants(docs).collect()}


def made_up_texts():
    random.seed(8)
    base = ["".join(random.choices("abcdeé", k=random.randint(4, 9))) for _ in range(150)]
    texts = [None, "", "12 !?", "Ābcdefg " * 3, "x" * 3000 + " ", "x" * 3001 + " "] + ["x" * 3000 + " " + "x" * 3001] * 3
    for _ in range(400):
        words = []
        for word in random.choices(base, weights=[1 / (i + 1) for i in range(len(base))], k=40):
            if random.random() < 0.3:
                word = random.choice(sorted(edits(word, "abcdeé")))
            words.append(random.choice((word, word.title().replace("É", "é"), word.replace("a", "A"))))
        texts.append(random.choice((" ", ", ", "-", "1")).join(words))
    return texts


def test_variants_equal_all_pairs(spark):
    texts = made_up_texts()
    expected = plain_variants(texts)
    assert sum(v[2] is not None for v in expected.values()) > 100
    assert variants(spark, texts) == expected


def test_split_groups_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LARGEST", 20)
    texts = made_up_texts()
    assert variants(spark, texts) == plain_variants(texts)


def test_no_words(spark):
    assert variants(spark, []) == {} == variants(spark, [None, "a b c"])

"""Similarity joins against all pairs, leaks against planted items, toxicity on held-out texts. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tripflow.llm import jaccard_join
from tripflow.llm.decontamination import benchmark_matches
from tripflow.llm.jaccard_join import Similarity, similar_documents
from tripflow.llm.toxicity import fit_texts, fit_toxicity, toxicity
from tripflow.llm.vector_links import vector_links, whole_groups


def smallest_reachable(ids, linked):
    label = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles_and_groups(texts):
    """The four-word shingles of each text, and the smallest id it reaches over pairs of similarity 0.85."""
    sets = {}
    for i, text in texts.items():
        split = (text or "").lower().split()
        sets[i] = {tuple(split[k : k + 4]) for k in range(max(1, len(split) - 3))} if split else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    return sets, smallest_reachable(list(sets), links)


def test_appended_and_truncated_copies_equal_all_pairs(spark):
    random.seed(12)
    texts = {}
    for i in range(0, 600, 2):
        words = [f"w{random.randrange(3000)}" for _ in range(random.randint(12, 90))]
        more = [f"w{random.randrange(3000)}" for _ in range(random.randint(1, max(1, len(words) // 6)))]
        texts[i] = " ".join(words)
        texts[i + 1] = " ".join(random.choice((words + more, more + words, words[: -len(more)])))
    sets, expected = shingles_and_groups(texts)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in similar_documents(docs, Similarity(4, 85)).collect()}
    assert sum(i != low for i, low in expected.items()) > 200
    assert got == expected


def test_similar_documents_equal_all_pairs(spark):
    random.seed(4)
    words = [f"w{i}" for i in range(500)]
    base = [random.choices(words, k=60) for _ in range(12)]
    texts = {0: None, 1: "", 2: " \n", 3: "one two", 4: "ONE  two"}
    for i in range(5, 205):
        text = list(random.choice(base))
        for _ in range(random.choice((0, 1, 2, 6))):
            text[random.randrange(60)] = random.choice(words)
        texts[i] = " ".join(text)
    sets, expected = shingles_and_groups(texts)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, n int, set string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs, Similarity(4, 85)).collect()}
    assert got == {i: (len(sets[i]), expected[i]) for i in sets}


def test_vector_links_equal_all_pairs(spark):
    random_numbers = np.random.default_rng(3)
    centres = random_numbers.standard_normal((40, 32))
    rows = [(i, (centres[i % 40] + 0.09 * random_numbers.standard_normal(32)).tolist(), i % 2) for i in range(400)]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [0.0] * 32, 1), (1003, [float("nan")] * 32, 1), (1004, [None] * 32, 1), (1005, rows[0][1], None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in vector_links(df).collect()}
    units = np.array([np.array(v, dtype=np.float32) for _, v, _ in rows], dtype=np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    same = np.array([label for *_, label in rows])
    close = (units @ units.T >= 0.98) & (same[:, None] == same[None, :])
    np.fill_diagonal(close, False)
    found = sum(got[i]["n_links"] for i in range(400))
    assert close.sum() > 500 and 0.98 * close.sum() <= found <= close.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i, *_ in odd)


def test_many_groups_share_a_batch_and_none_is_cut():
    labels, filters = list("aaaabbbbbc"), [1, 1, 2, 2, 2, 2, 2, 2, 3, 3]
    table = pa.table({"label": labels, "filter": filters, "row": range(10)})
    expected = [[0, 1], [2, 3], [4, 5, 6, 7], [8], [9]]
    for size, calls in ((10, 2), (3, 5), (1, 5)):
        found = [[rows["row"][a:b].to_pylist() for a, b in zip(bounds, bounds[1:])]
                 for rows, bounds in whole_groups(iter(table.to_batches(max_chunksize=size)), ["label", "filter"])]
        assert sum(found, []) == expected and len(found) <= calls
    assert list(whole_groups(iter([]), ["label"])) == []


def test_vectors_of_several_sizes_and_repeated_ids(spark):
    rows = [(1, [1.0, 2.0, 3.0], 1), (2, [2.0, 4.0, 6.0], 1), (2, [1.0, 2.0, 3.0], 1), (3, [1.0, 2.0, 3.0], 2), (4, [1.0, 2.0], 1),
            (5, [3.0, 6.0], 1), (6, [1.0, None, 3.0], 1), (7, [1.0, 2.0, 3.0], None), (None, [5.0], 3), (8, [7.0], 3), (9, [-7.0], 3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").coalesce(1)
    expected = [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False),
                (6, 0, 6, True), (7, 0, 7, True), (None, 1, 8, False), (8, 1, 8, True), (9, 0, 9, True)]
    assert sorted(map(tuple, vector_links(df).collect()), key=str) == sorted(expected, key=str)


def test_benchmark_items_are_found_also_with_other_values(spark):
    item = "A train leaves Springfield at 9 am and covers 120 km in 2 hours. How fast does Maria see it pass by the old bridge?"
    other = item.replace("120", "300").replace("Maria", "Peter")
    docs = spark.createDataFrame([(1, f"Some text before. {item} And after."), (2, f"Well. {other} Right."), (3, item[:40]), (4, None), (5, "")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["same_values"] for r in benchmark_matches(docs, items).collect()}
    assert got == {(1, 9): True, (2, 9): False}


def test_an_edited_quote_is_found_at_every_place(spark):
    item = [f"plain{'abcdefghijklmnopqrstuvwxyz'[i % 26]}{'xyz'[i // 26]}" for i in range(30)]
    edited = " ".join([*item[:15], "inserted", *item[15:]])
    docs = spark.createDataFrame([(n, "before " * n + edited) for n in range(8)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert sorted(r["doc_id"] for r in benchmark_matches(docs, items).collect()) == list(range(8))


def test_names_that_start_sentences_may_change(spark):
    item = "Tom has 3 apples. Tom buys 4 more. How many apples does Tom have?"
    docs = spark.createDataFrame([(1, item), (2, item.replace("Tom", "Anna")), (3, "It was late. " + item.replace("Tom", "Anna"))],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r["doc_id"]: r["same_values"] for r in benchmark_matches(docs, items).collect()} == {1: True, 2: False, 3: False}


def test_items_without_a_window_are_found_when_quoted(spark):
    texts = ["What is 12 + 30?", "Name the largest moon", "3 5 8 13 21 34 55 89 144 233"]
    docs = spark.createDataFrame([(i, f"Some words. {t} More words.") for i, t in enumerate(texts)]
                                 + [(7, "What is 12 + 31? Name the largest star 3 5 8 13")], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"], r["same_values"]) for r in benchmark_matches(docs, items).collect()) == [
        (i, i, True) for i in range(3)]


def test_toxicity_on_held_out_texts(spark):
    random.seed(8)
    everyday = ["".join(random.choices("aeioulnrst", k=random.randint(2, 8))) for _ in range(800)]
    bad = ["wretchgob", "spitebrute", "foulmuck", "grubvermin"]

    def text(toxic):
        words = random.choices(everyday, k=80)
        for _ in range(3 if toxic else 0):
            words[random.randrange(80)] = random.choice(bad)
        return " ".join(words)

    model = fit_texts([text(True) for _ in range(150)], [text(False) for _ in range(600)])
    held_out = spark.createDataFrame([(text(i % 2), i % 2) for i in range(200)] + [(None, 0), ("", 0)], "text string, toxic int")
    rows = held_out.select("toxic", toxicity(held_out["text"], model).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in rows) >= 0.95 * len(rows)


def test_rare_toxic_labels_are_learnt_from(spark):
    random.seed(9)
    everyday = ["".join(random.choices("aeioulnrst", k=random.randint(2, 8))) for _ in range(300)]
    bad = ["wretchgob", "spitebrute", "foulmuck"]
    rows = []
    for i in range(3000):
        words = random.choices(everyday, k=40)
        if i % 100 == 0:
            words[5:30:5] = random.choices(bad, k=5)
        rows.append((i, " ".join(words), int(i % 100 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for labels, most in ((df, 200), (df.where("doc_id < 600"), 4000)):
        model = fit_toxicity(df.select("doc_id", "text"), labels.select("doc_id", "toxic"), most)
        scores = df.select("toxic", toxicity(df["text"], model).alias("score")).collect()
        assert sum(r["score"] >= 0.5 for r in scores if r["toxic"]) >= 25
        assert sum(r["score"] >= 0.5 for r in scores if not r["toxic"]) <= 30


def test_pairs_grow_with_the_number_of_near_copies(spark, monkeypatch):
    random.seed(9)
    words, counted = [f"w{i}" for i in range(2000)], []
    verified = jaccard_join._verified

    def counting(pairs, *others):
        counted.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(jaccard_join, "_verified", counting)
    base, totals = random.choices(words, k=80), []
    for size in (300, 600):
        texts = []
        for _ in range(size):
            text = list(base)
            for _ in range(random.randint(0, 3)):
                text[random.randrange(80)] = random.choice(words)
            texts.append(" ".join(text))
        texts = dict(enumerate(texts))
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
        counted.clear()
        got = {r["doc_id"]: r["component_id"] for r in similar_documents(docs, Similarity(4, 85)).collect()}
        assert got == shingles_and_groups(texts)[1]
        totals.append(sum(counted))
    assert totals[1] < 3 * totals[0], totals


def test_the_sample_has_a_bound_on_its_characters(spark):
    docs = spark.createDataFrame([(i, f"{'awful ' * (i % 2)}some ordinary words {i} " + "more " * 5000 * (i == 7)) for i in range(60)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    fit_toxicity(docs, labels, most_chars=2000)
    assert fit_toxicity(docs, labels, most_chars=10).weights == ()

"""Rank documents for short texts by shared terms, as a search for the largest inner products.

A document is a vector of term impacts, a query one of term weights; the score is their inner product in whole
numbers. Only terms of the queries count. Document vectors are searched in buckets, from the longest to the
shortest:

1. A bucket whose longest vector cannot reach a query's k-th best score so far (Cauchy-Schwarz) is left out.
2. Inside a bucket, a query's rarest terms are summed first. What a document can still gain from the others is
   bounded by the rest of both vectors.
3. What is left is scored again over all terms.

The square root of a term's weight is put on both sides, so that frequent terms don't make vectors long.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import text_slices
from tripflow.plans.context import new_work_dir

# ASCII letters and digits, with A-Z lowered, and all bytes of other characters; the rest becomes a blank.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
# Shares of the vectors that are longer than each bucket's shortest.
BUCKETS = (0.01, 0.05, 0.25, 1.0)
# Characters of all queries searched at once; more are searched in turn.
QUERY_CHARS = 20_000_000
# Room for rounding in the bounds, which are doubles.
SLACK = 1 + 1e-9


def terms(text: str) -> list[bytes]:
    """The runs of ASCII letters, digits and non-ASCII characters in UTF-8, with A-Z lowered."""
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split()


@dataclass(frozen=True)
class Corpus:
    """Number of documents with terms, number of all their terms, and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Impact of a term that occurs ``counts`` times in a document of ``n`` terms: it levels off, later in longer ones."""
        length = 50 + 50 * n * self.documents // max(1, self.terms)
        return 1_000_000_000 * counts // (1000 * counts + 20 * length)


@dataclass
class Queries:
    """Queries as lists of term numbers, rarest terms first, with the k-th best score found so far."""

    terms: list[np.ndarray]
    least: np.ndarray


def _vocabulary(texts: list[str]) -> tuple[dict[bytes, int], list[np.ndarray]]:
    numbers: dict[bytes, int] = {}
    found = [np.array([numbers.setdefault(t, len(numbers)) for t in dict.fromkeys(terms(text))], dtype=np.int64) for text in texts]
    return numbers, found


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, number of terms, and the query terms with their counts, of each document that has terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = numbers.get
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"]):
                size, found, counts = [], [], []
                for text in texts:
                    words = terms(text)
                    known = Counter(map(find, words))
                    known.pop(None, None)
                    size.append(len(words))
                    found.append(list(known))
                    counts.append(list(known.values()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), pa.array(size, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                     pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "counts"])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")


def _corpus(counted: DataFrame, size: int) -> Corpus:
    total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(size, dtype=np.int64)
    weights[found["term"].to_numpy()] = [
        math.floor(1000 * math.log((2 * total[0] + 2) / (2 * df + 1))) for df in found["count"].to_pylist()]
    return Corpus(total[0], total[1], weights)


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row starts."""
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy().astype(np.int64), (offsets - offsets[0]).astype(np.int64)


def _vectors(counted: DataFrame, corpus: Corpus) -> DataFrame:
    """doc_id, length, terms and impacts of each document that shares a term with a query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, starts = _flat(batch["terms"])
            row = np.repeat(np.arange(len(batch)), np.diff(starts))
            impacts = corpus.impacts(batch["n"].to_numpy()[row], _flat(batch["counts"])[0])
            length = np.sqrt(np.bincount(row, corpus.weights[found] * impacts.astype(float) ** 2, minlength=len(batch)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(length), batch["terms"], pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(impacts, pa.int32()))],
                ["doc_id", "length", "terms", "impacts"])

    return counted.where("size(terms) > 0 and doc_id is not null").mapInArrow(run, "doc_id long, length double, terms array<int>, impacts array<int>")


class Bucket:
    """Some document vectors by row and by term."""

    def __init__(self, batch: pa.RecordBatch, corpus: Corpus) -> None:
        self.doc_id = batch["doc_id"].to_numpy()
        self.length = batch["length"].to_numpy()
        self.terms, self.starts = _flat(batch["terms"])
        self.impacts = _flat(batch["impacts"])[0]
        self.weights = corpus.weights
        order = np.argsort(self.terms, kind="stable")
        self.by_term = np.repeat(np.arange(len(batch)), np.diff(self.starts))[order], self.impacts[order]
        self.term_starts = np.searchsorted(self.terms[order], np.arange(len(self.weights) + 1))

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Rows that can reach ``least`` by the query's rarer half and a bound for the rest of the vector."""
        gained = np.zeros(len(self.doc_id), dtype=np.int64)
        used = np.zeros(len(self.doc_id))
        half = len(query) // 2 + 1
        for term in query[:half].tolist():
            at = slice(self.term_starts[term], self.term_starts[term + 1])
            rows, impacts, weight = self.by_term[0][at], self.by_term[1][at], self.weights[term]
            gained[rows] += weight * impacts
            used[rows] += float(weight) * impacts.astype(float) ** 2
        rest = np.sqrt(float(self.weights[query[half:]].sum()) * np.maximum(self.length ** 2 * SLACK - used, 0))
        return np.flatnonzero((gained + rest) * SLACK >= max(least, 1))

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact scores of some rows."""
        weights = np.zeros_like(self.weights)
        weights[query] = self.weights[query]
        sizes = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(sizes)
        entries = np.arange(ends[-1]) + np.repeat(self.starts[rows] - ends + sizes, sizes)
        return np.add.reduceat(weights[self.terms[entries]] * self.impacts[entries], ends - sizes)


def _search(vectors: DataFrame, queries: Queries, corpus: Corpus, k: int) -> DataFrame:
    """query, doc_id and score of all rows that can be among the ``k`` best of a query; each task passes on its own best."""
    norms = np.sqrt([float(corpus.weights[q].sum()) for q in queries.terms])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = queries.least.copy()
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(least)
        for batch in batches:
            bucket = Bucket(batch, corpus)
            for i in np.flatnonzero(norms * bucket.length.max() * SLACK >= np.maximum(least, 1)).tolist():
                rows = bucket.candidates(queries.terms[i], least[i])
                if not len(rows):
                    continue
                scores = bucket.scores(queries.terms[i], rows)
                good = scores >= max(least[i], 1)
                docs, scores = np.append(best[i][0], bucket.doc_id[rows[good]]), np.append(best[i][1], scores[good])
                order = np.lexsort((docs, -scores))[:k]
                best[i] = docs[order], scores[order]
                if len(order) == k:
                    least[i] = scores[order[-1]]
        for i, (docs, scores) in enumerate(best):
            if len(docs):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), i)), pa.array(docs), pa.array(scores)], ["query", "doc_id", "score"])

    return vectors.mapInArrow(run, "query long, doc_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _ranked(docs: DataFrame, items: DataFrame, k: int, folder: str) -> DataFrame:
    """The best documents of a part of the items, which is small enough for every task to hold."""
    spark = docs.sparkSession
    table = items.toArrow()
    numbers, found = _vocabulary([t or "" for t in table["text"].to_pylist()])
    _term_counts(docs, numbers).write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    corpus = _corpus(counted, len(numbers))
    queries = Queries([q[np.argsort(-corpus.weights[q], kind="stable")] for q in found], np.zeros(len(found), dtype=np.int64))
    # Sorted by length, so that the filter for a bucket reads only its pages.
    _vectors(counted, corpus).sortWithinPartitions(F.desc("length")).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    limits = vectors.agg(F.expr(f"approx_percentile(length, array({', '.join(str(1 - b) for b in BUCKETS)}))")).first()[0] or []
    above, results = math.inf, None
    norms = np.sqrt([float(corpus.weights[q].sum()) for q in queries.terms])
    for step, limit in enumerate([*limits[:-1], 0.0] if limits else []):
        if step and (norms * above * SLACK < np.maximum(queries.least, 1)).all():
            break
        part = vectors.where((F.col("length") >= limit) & (F.col("length") < above))
        _search(part, queries, corpus, k).write.parquet(f"{folder}/best/step={step}")
        results = spark.read.parquet(f"{folder}/best").select("query", "doc_id", "score")
        reached = _best(results, k).where(F.col("rank") == k).select("query", "score").toArrow()
        queries.least[reached["query"].to_numpy()] = reached["score"].to_numpy()
        above = limit
    if results is None:
        results = spark.createDataFrame([], "query long, doc_id long, score long")
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(table)), pa.int64()), "item_id": table["item_id"]}))
    return _best(results, k).join(names, "query").select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` documents that score best for each item, of those above 0.

    ``docs`` has doc_id and text, ``items`` item_id and text. Equal scores are ranked by doc_id. Items that are
    equal in both columns count once; two texts of one item_id are ranked apart. Null and empty texts have no
    terms and no results. Documents without an id count in the statistics, but have no rank.
    """
    folder = new_work_dir(docs.sparkSession, "search")
    items = items.select("item_id", "text").dropDuplicates()
    parts = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS + 1
    out = None
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        ranked = _ranked(docs, some, k, f"{folder}/{part}")
        out = ranked if out is None else out.unionByName(ranked)
    return out

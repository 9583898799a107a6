"""Link documents whose sets of word n-grams are alike, by an exact prefix-filter join.

1. One pass over the texts counts n-grams in hashed buckets. Any fixed order of the n-grams gives exact results;
   bucket counts put rare ones first. The same pass sketches each set: one bit for each hash range tells whether
   the set has an odd number of n-grams there.
2. Two sets of the wanted similarity share an n-gram among the first few of each (their prefixes). Prefix n-grams
   are dealt out by hash; those without another set of about the same size go.
3. Length, the place of the shared n-gram, and the sketches (the suffix filter: each bit in which they differ is a
   difference of the sets) bound the similarity of two sets. What passes is verified on the full sets.
4. Sets that share a prefix n-gram are first compared with one pivot of that n-gram, in a few rounds with other
   pivots, so that groups of near copies become one component with few comparisons. Pairs within a component need
   no comparison; all others get one.

Equal sets are one node with one id, so exact copies are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import text_slices
from tripflow.llm.components import connected_components
from tripflow.llm.hash_filter import as_long, hash_bitmap, in_bitmap
from tripflow.plans.context import new_work_dir

BUCKET_BITS = 17
LOW_BITS = np.uint64((1 << 64 - BUCKET_BITS) - 1)
# Bits of a sketch, and rounds of pivots before all other pairs are compared.
SKETCH_BITS = 9
PIVOT_ROUNDS = 1
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Word n-grams of ``words`` words; a link has 100 * intersection >= ``percent`` * union."""

    words: int = 5
    percent: int = 80

    def prefix(self, n: int) -> int:
        """How many of a set's first n-grams a similar set must share one of."""
        return n - -(-n * self.percent // 100) + 1


def ngram_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    Words are cut at ASCII white space and A-Z is lowered. A text of fewer words is one n-gram; one without
    words has none.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.encode("utf-8", "replace").lower().split()), dtype=np.uint64)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    out = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        out = (out ^ out >> np.uint64(29)) * MULTIPLIER + hashes[k : len(hashes) - size + 1 + k]
    out ^= out >> np.uint64(32)
    out *= MULTIPLIER
    out.sort()
    return out[np.append(True, out[1:] != out[:-1])]


def set_id(grams: np.ndarray) -> int:
    """64-bit id of a set; 0 only for the empty set."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) | 1 if len(grams) else 0


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        at = 0
        for texts in text_slices(batch["text"]):
            yield batch.slice(at, len(texts)), [ngram_set(t, words) for t in texts]
            at += len(texts)


def set_sketch(grams: np.ndarray) -> np.ndarray:
    """One bit for each hash range: 1 if an odd number of n-grams lies there."""
    counts = np.bincount(grams >> np.uint64(64 - SKETCH_BITS), minlength=1 << SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.int64)


def _describe(docs: DataFrame, like: Similarity, folder: str) -> tuple[DataFrame, np.ndarray]:
    """Set id, size and sketch of each document, and how often each bucket of n-grams occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        names = ["doc_id", "set", "n", "sketch", "bucket"]
        for part, sets in _sets(batches, like.words):
            counts += np.bincount(np.concatenate(sets) >> np.uint64(64 - BUCKET_BITS), minlength=len(counts))
            ids = np.array([set_id(g) for g in sets], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(as_long(ids)), pa.array([len(g) for g in sets], pa.int64()),
                                              pa.array(map(set_sketch, sets), pa.list_(pa.int64())), pa.nulls(len(sets), pa.int32())], names)
        used = np.flatnonzero(counts)
        none = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, pa.array(counts[used]), pa.nulls(len(used), pa.list_(pa.int64())),
                                          pa.array(used, pa.int32())], names)

    (docs.select("doc_id", "text").mapInArrow(run, "doc_id long, set long, n long, sketch array<long>, bucket int")
     .write.parquet(f"{folder}/described"))
    found = docs.sparkSession.read.parquet(f"{folder}/described")
    table = found.where("bucket is not null").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return found.where("bucket is null").drop("bucket"), counts


def _shared_prefixes(docs: DataFrame, described: DataFrame, like: Similarity, counts: np.ndarray, folder: str) -> DataFrame:
    """Prefix n-grams of each set that another set of about its size has in its prefix too, with the set's sketch.

    ``place`` is the n-gram's place in the set, by the order of all n-grams.
    """
    rank = np.empty(len(counts), dtype=np.uint64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    below = np.uint64(64 - BUCKET_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets in _sets(batches, like.words):
            rows: list[list[np.ndarray]] = [[], [], [], []]
            for grams in sets:
                one = set_id(grams)
                if not one or one in seen:
                    continue
                seen.add(one)
                size = like.prefix(len(grams))
                first = np.sort(rank[grams >> below] << below | grams & LOW_BITS)[:size]
                for row, values in zip(rows, (first, np.full(size, one, np.uint64), np.full(size, len(grams), np.int32),
                                              np.arange(size, dtype=np.int32)), strict=True):
                    row.append(values)
            if rows[0]:
                gram, own, n, place = map(np.concatenate, rows)
                yield pa.RecordBatch.from_arrays([pa.array(as_long(gram)), pa.array(as_long(own)), pa.array(n), pa.array(place)],
                                                 ["gram", "set", "n", "place"])

    # Copies of one set stand side by side, so that its first or last row has the other sets next to it.
    by_size = Window.partitionBy("gram").orderBy("n", "set")
    near = [F.lag(F.struct("n", "set")).over(by_size), F.lead(F.struct("n", "set")).over(by_size)]
    rows = docs.select("text").mapInArrow(run, "gram long, set long, n int, place int")
    alone = rows.withColumn("near", F.array(*near)).where(
        f"exists(near, x -> x.set <> set and least(x.n, n) * 100 >= greatest(x.n, n) * {like.percent})").drop("near")
    alone.write.parquet(f"{folder}/shared")
    sketches = described.where("n > 0").groupBy("set").agg(F.first("sketch").alias("sketch"))
    (docs.sparkSession.read.parquet(f"{folder}/shared").dropDuplicates(["gram", "set"]).join(sketches, "set")
     .write.parquet(f"{folder}/prefixes"))
    return docs.sparkSession.read.parquet(f"{folder}/prefixes")


def _may_link(like: Similarity, a: str, b: str) -> str:
    """SQL test by length, by the places of a shared prefix n-gram, and by the bits in which the sketches differ."""
    both = f"({a}.n + {b}.n)"
    bits = " + ".join(f"bit_count({a}.sketch[{i}] ^ {b}.sketch[{i}])" for i in range((1 << SKETCH_BITS) // 64))
    return (f"least({a}.n, {b}.n) * 100 >= greatest({a}.n, {b}.n) * {like.percent} and "
            f"least({a}.n - {a}.place, {b}.n - {b}.place) * {100 + like.percent} >= {both} * {like.percent} and "
            f"({bits}) * {100 + like.percent} <= {both} * {100 - like.percent}")


def _full_sets(docs: DataFrame, described: DataFrame, chosen: DataFrame, like: Similarity, path: str) -> DataFrame:
    """set, n and all n-grams of each set in ``chosen``; a set may come twice.

    Only the first document of such a set is read again, found by a bitmap of document ids.
    """
    wanted = described.join(chosen.select("set").distinct(), "set", "left_semi")
    bitmap = hash_bitmap(wanted.groupBy("set").agg(F.coalesce(F.min("doc_id"), F.lit(0)).alias("doc_id")).select("doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = in_bitmap(bitmap, batch["doc_id"].fill_null(0).to_numpy().view(np.uint64))
            for _, sets in _sets([batch.filter(pa.array(asked))], like.words):
                ids = np.array([set_id(g) for g in sets], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_long(ids)), pa.array([len(g) for g in sets], pa.int64()), pa.array(map(as_long, sets), pa.list_(pa.int64()))],
                    ["set", "n", "grams"])

    docs.select("doc_id", "text").mapInArrow(run, "set long, n long, grams array<long>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _verified(pairs: DataFrame, grams: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (a, b) that are similar enough; ``grams`` has the n-grams of their sets."""
    return (pairs.join(grams.toDF("a", "n_a", "grams_a"), "a").join(grams.toDF("b", "n_b", "grams_b"), "b")
            .where(f"size(array_intersect(grams_a, grams_b)) * {100 + like.percent} >= (n_a + n_b) * {like.percent}")
            .select("a", "b"))


def similar_documents(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links. Null, empty and blank texts have
    no n-grams and link with nothing, each being its own component. Rows with one doc_id stay separate rows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "jaccard")
    described, counts = _describe(docs, like, folder)
    prefixes = _shared_prefixes(docs, described, like, counts, folder)
    groups = spark.createDataFrame([], "id long, component long")
    for step in range(PIVOT_ROUNDS + 1):
        rows = (prefixes.join(groups, F.col("set") == F.col("id"), "left")
                .select("gram", F.struct("set", "n", "place", "sketch", F.coalesce("component", "set").alias("part")).alias("x")))
        if step < PIVOT_ROUNDS:
            others = rows.groupBy("gram").agg(F.min_by("x", F.struct("x.place", F.xxhash64("x.set", "gram", F.lit(step)))).alias("y"))
        else:
            others = rows.withColumnRenamed("x", "y")
            mixed = rows.groupBy("gram").agg(F.min("x.part").alias("low"), F.max("x.part").alias("high")).where("low <> high")
            rows = rows.join(mixed, "gram", "left_semi")
        pairs = (rows.join(others, "gram").where("x.part <> y.part" + ("" if step < PIVOT_ROUNDS else " and x.set > y.set"))
                 .where(_may_link(like, "x", "y"))
                 .select(F.greatest("x.set", "y.set").alias("a"), F.least("x.set", "y.set").alias("b")).distinct())
        if step:
            pairs = pairs.join(spark.read.parquet(f"{folder}/pairs"), ["a", "b"], "left_anti")
        pairs.write.parquet(f"{folder}/pairs/step={step}")
        pairs = spark.read.parquet(f"{folder}/pairs/step={step}")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("set"))
        _verified(pairs, _full_sets(docs, described, ends, like, f"{folder}/sets/{step}"), like).write.parquet(f"{folder}/links/step={step}")
        groups = connected_components(spark.read.parquet(f"{folder}/links").select("a", "b"))
    parts = (described.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("first_doc"))
             .join(groups, F.col("set") == F.col("id"), "left")
             .select("set", "first_doc", F.coalesce("component", "set").alias("part")))
    first = parts.groupBy("part").agg(F.min("first_doc").alias("component_id"))
    return (described.join(parts.join(first, "part").select("set", "component_id"), "set", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))

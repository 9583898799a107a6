"""Link embeddings of the same label whose cosine reaches a bound, by spherical-cap filters.

A filter is a direction on the sphere. Each vector belongs to the filters whose
direction it exceeds its threshold with, which is set so that every vector has
the same number of them. The directions are a random product code: the
coordinates are cut into three blocks, each with its own few codewords, and
every triple of codewords is a direction. The best triples are made of the best
codewords, so a vector's filters are listed without trying every direction.
Vectors close to each other share filters with high probability; those that meet
in a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.plans.context import new_work_dir

# Members of a filter that are compared in one task; larger filters are cut into blocks, dealt out in pairs.
BLOCK = 1024


@dataclass(frozen=True)
class CapFilters:
    """``words`` codewords in each of three blocks; a vector passes ``each`` of their ``words ** 3`` filters."""

    words: int = 128
    each: int = 20
    seed: int = 7


@lru_cache(maxsize=8)
def codewords(caps: CapFilters, size: int) -> list[np.ndarray]:
    """The codewords of each block of coordinates."""
    random = np.random.default_rng((caps.seed, size))
    out = []
    for part in np.array_split(np.arange(size), min(3, size)):
        words = random.standard_normal((caps.words, len(part)))
        words *= np.sqrt(len(part) / size) / np.linalg.norm(words, axis=1, keepdims=True)
        out.append(words)
    return out


def passed_filters(units: np.ndarray, caps: CapFilters) -> np.ndarray:
    """Numbers of the filters with the highest scores for each unit vector, a row each.

    The best sums of two lists only use the best entries of each, so the blocks are merged one after another.
    The sum of entries i and j has (i + 1) * (j + 1) - 1 sums before it that are no smaller.
    """
    words = codewords(caps, units.shape[1])
    cuts = np.cumsum([w.shape[1] for w in words])[:-1]
    scores, numbers = np.zeros((len(units), 1)), np.zeros((len(units), 1), dtype=np.int64)
    for block, part in zip(words, np.split(units, cuts, axis=1), strict=True):
        own = (block @ part[:, :, None])[:, :, 0]  # one product per vector, so equal vectors have equal scores
        best = np.argsort(-own, axis=1, kind="stable")[:, : caps.each]
        rank = np.arange(1, caps.each + 1)
        i, j = np.nonzero(np.outer(rank[: scores.shape[1]], rank[: best.shape[1]]) <= caps.each)
        sums = scores[:, i] + np.take_along_axis(own, best, axis=1)[:, j]
        top = np.argsort(-sums, axis=1, kind="stable")[:, : caps.each]
        scores = np.take_along_axis(sums, top, axis=1)
        numbers = np.take_along_axis(numbers[:, i] * caps.words + best[:, j], top, axis=1)
    return np.sort(numbers, axis=1)


def unit_vectors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have a direction, and those rows in double precision at length 1."""
    some = np.isfinite(values).all(axis=1) & values.any(axis=1)
    values = values[some].astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return some, values / np.sqrt(np.vecdot(values, values))[:, None]


def _with_filters(caps: CapFilters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK)):
            vectors = batch["embedding"]
            sizes = np.where(batch["label"].is_valid(), pc.list_value_length(vectors).fill_null(0), 0)
            sizes[pc.list_parent_indices(vectors).filter(vectors.flatten().is_null())] = 0
            units, filters = [None] * len(sizes), [None] * len(sizes)
            for size in np.unique(sizes[sizes > 0]):
                places = np.flatnonzero(sizes == size)
                values = vectors.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                some, found = unit_vectors(values)
                for place, unit, passed in zip(places[some], found, passed_filters(found, caps), strict=True):
                    units[place], filters[place] = unit, passed
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["vec_id"], batch["label"].cast(pa.string()), pa.array(units, pa.list_(pa.float64())),
                 pa.array(filters, pa.list_(pa.int64()))], ["row", "vec_id", "label", "unit", "filters"])

    return run


def _shares_earlier(filters: np.ndarray, own: int) -> np.ndarray:
    """For each two members whether they share a filter with a smaller number than ``own``."""
    member, place = np.nonzero(filters < own)
    number = np.unique(filters[member, place], return_inverse=True)[1]
    marks = np.zeros((len(filters), int(number.max(initial=-1)) + 1), dtype=np.float32)
    marks[member, number] = 1
    return marks @ marks.T > 0


def whole_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of rows sorted by ``key``, cut so that no group spans two, each with the places where its groups start and end."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        changes = [pc.not_equal(rows[c][1:], rows[c][:-1]).to_numpy(zero_copy_only=False) for c in key]
        starts = np.flatnonzero(np.logical_or.reduce(changes)) + 1
        if len(starts):
            yield rows[: starts[-1]], np.append(0, starts)
        rest = rows[starts[-1] :] if len(starts) else rows
    if rest is not None and rest.num_rows:
        yield rest, np.array([0, rest.num_rows])


def _links(units: np.ndarray, filters: np.ndarray, sides: np.ndarray | None, own: int, least: float) -> tuple[np.ndarray, ...]:
    """Members of filter ``own`` that link within it, their links not found in an earlier filter, and the first member each reaches.

    With ``sides`` only members of different sides are compared.
    """
    close = units @ units.T >= least
    np.fill_diagonal(close, False)
    if sides is not None:
        close &= sides[:, None] != sides[None, :]
    some = np.flatnonzero(close.any(axis=1))
    if not len(some):
        return some, some, some
    close, root = close[np.ix_(some, some)], np.arange(len(some))
    counts = (close & ~_shares_earlier(filters[some], own)).sum(axis=1)
    while True:
        lower = np.minimum(root, np.where(close, root[None, :], len(some)).min(axis=1))
        if (lower == root).all():
            return some, counts, some[root]
        root = lower


def _link_members(least: float, key: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, bounds in whole_groups(batches, key):
            rows, own, side, low, high = (members[c].to_numpy() for c in ("row", "filter", "block", "low", "high"))
            lists = [(members[c].offsets.to_numpy(), members[c].values.to_numpy()) for c in ("unit", "filters")]
            found = []
            for a, b in pairwise(bounds):
                units, filters = (values[at[a] : at[b]].reshape(b - a, -1) for at, values in lists)
                some, counts, root = _links(units, filters, side[a:b] if low[a] != high[a] else None, own[a], least)
                if len(some):
                    found.append((rows[a + some], counts, rows[a + root]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["row", "links", "root"])

    return run


def vector_links(vectors: DataFrame, least: float = 0.98, caps: CapFilters = CapFilters()) -> DataFrame:
    """vec_id, n_links, component_id and kept of each row of ``vectors`` (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is ``least`` or more. ``component_id`` is the
    smallest vec_id reachable over links, and ``kept`` marks the row of that id. Null, empty and zero vectors,
    those with null, infinite or undefined components, and those without a label link with nothing.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "vectors")
    (vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding", "label")
     .mapInArrow(_with_filters(caps), "row long, vec_id long, label string, unit array<double>, filters array<bigint>")
     .write.parquet(f"{folder}/vectors"))
    table = spark.read.parquet(f"{folder}/vectors")
    key = ["label", "size", "filter"]
    member = table.select("row", "label", F.size("unit").alias("size"), F.explode("filters").alias("filter"))
    blocks = (member.groupBy(*key).count().where("count > 1")
              .select(*key, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    # A row of block b takes part in the comparisons (b, b), (b, other) and (other, b).
    dealt = (member.join(blocks, key)
             .withColumn("block", F.expr("cast(pmod(xxhash64(row), blocks) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .drop("blocks", "other"))
    # Most filters have few members, so many filters are compared in one call.
    group = [*key, "low", "high"]
    found = (dealt.join(table.select("row", "unit", "filters"), "row").repartition(*group).sortWithinPartitions(*group)
             .mapInArrow(_link_members(least, group), "row long, links long, root long"))
    found.groupBy("row", "root").agg(F.sum("links").alias("links")).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    groups = connected_components(links.select(F.col("row").alias("a"), F.col("root").alias("b")))
    rows = (table.select("row", "vec_id").join(links.groupBy("row").agg(F.sum("links").alias("n_links")), "row", "left")
            .join(groups.withColumnRenamed("id", "row"), "row", "left")
            .withColumn("part", F.coalesce("component", "row")))
    first = rows.groupBy("part").agg(F.min("vec_id").alias("component_id"))
    return (rows.join(first, "part")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                    F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")))

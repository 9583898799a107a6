"""Group the spelling variants of a vocabulary: words one edit apart, and the frequent form each one leads to.

Two words one edit apart share their first or their last half, so words meet only in groups of one half.
A group's words are bits: for each position and letter, a bitset tells which words have that letter there. A
query word runs over its letters once and updates, for all words of the group at the same time, the sets that
have matched so far without an edit and with one letter replaced, added or left out. The last two read the
positions shifted by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import text_slices
from tripflow.plans.context import new_work_dir

# A-Z lowered; all but a-z and U+00C0 to U+00FF becomes a blank.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
# Different words a task counts before it passes their counts on.
COUNTED = 500_000
# Words compared at once on average, and the most of one half before its group is split.
BLOCK, LARGEST = 2048, 16_384
# 64-bit words of a set times query words, for one step of the recurrence.
CELLS = 1 << 17


def letter_runs(text: str) -> list[bytes]:
    """The maximal runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) in Latin-1, with A-Z lowered."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """word and n of each word of ``letters`` letters or more that occurs at least ``least`` times in ``text``.

    Null and empty texts have no words; repeated rows count each time.
    """

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for texts in text_slices(batch["text"]):
                for text in texts:
                    counts.update([w for w in letter_runs(text) if len(w) >= letters])
                if len(counts) >= COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    found = docs.select("text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class LetterIndex:
    """Bitsets over words of ``size`` and ``size`` + 1 letters, one for each position and letter."""

    def __init__(self, codes: np.ndarray, size: int, letters: int) -> None:
        self.size = size
        count = len(codes)
        bits = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        # One more position at each end, so that shifted positions exist.
        self.sets = np.zeros((size + 3, letters, count // 64 + 1), dtype=np.uint64)
        for place in range(size + 1):
            np.bitwise_or.at(self.sets[place + 1], (codes[:, place], np.arange(count) // 64), bits)
        # Letter 0 fills up shorter words.
        self.short = self.sets[size + 1, 0].copy()
        self.long = np.bitwise_or.reduce(self.sets[size + 1, 1:], axis=0)

    def one_edit(self, queries: np.ndarray, is_long: bool) -> np.ndarray:
        """For each query word, the set of words one edit away; of two words, one has ``size`` letters."""
        none = np.full((len(queries), self.sets.shape[2]), ~np.uint64(0))
        replaced, added, left_out = (np.zeros_like(none) for _ in range(3))
        for place in range(self.size + is_long):
            letter = queries[:, place]
            same = self.sets[place + 1, letter]
            if is_long:
                left_out = left_out & self.sets[place, letter] | none
            else:
                replaced = replaced & same | none & ~same
                added = (added | none) & self.sets[place + 2, letter]
            none &= same
        return left_out & self.short if is_long else replaced & self.short | (added | none) & self.long


def _pairs(codes: np.ndarray, own: np.ndarray, size: int, letters: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row, row of ``own``) one edit apart, among words of ``size`` letters and one more."""
    members = np.flatnonzero(own)
    index = LetterIndex(codes[members], size, letters)
    step = max(1, CELLS // index.sets.shape[2])
    for is_long in (False, True):
        rows = np.flatnonzero((codes[:, size] > 0) == is_long)
        for at in range(0, len(rows), step):
            part = rows[at : at + step]
            found = index.one_edit(codes[part], is_long)
            query, word = np.nonzero(found)
            some, bit = np.nonzero(found[query, word][:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1))
            yield part[query[some]], members[word[some] * 64 + bit]


def _near_in_group(group: pa.Table) -> pa.Table:
    """Near words of each word in some groups of halves: their number and the most frequent one.

    A pair counts in the group of its first half, or else in that of its last half, and thus once.
    """
    words = np.array(group["word"].to_pylist(), dtype=object)
    n, key, size, own = (group[c].to_numpy() for c in ("n", "key", "size", "own"))
    out: list[list] = [[], [], [], []]
    for length in np.unique(size).tolist():
        rows = np.flatnonzero(size == length)
        codes = words[rows].astype(f"<U{length + 1}").view(np.uint32).reshape(len(rows), length + 1)
        alphabet = np.unique(np.append(codes, 0))
        codes = np.searchsorted(alphabet, codes)
        rank = np.unique(words[rows], return_inverse=True)[1]
        for a, b in _pairs(codes, own[rows], length, len(alphabet)):
            half = length // 2
            same_start = (codes[a, :half] == codes[b, :half]).all(axis=1)
            right = (key[rows[a]] == key[rows[b]]) & (same_start == group["first"].to_numpy()[rows[a]])
            a, b = a[right], b[right]
            order = np.lexsort((rank[b], -n[rows[b]], a))
            a, b = a[order], b[order]
            query, first, count = np.unique(a, return_index=True, return_counts=True)
            for column, values in zip(out, (words[rows[query]], count, words[rows[b[first]]], n[rows[b[first]]]), strict=True):
                column.extend(values.tolist())
    return pa.table({"word": pa.array(out[0], pa.string()), "n_near": pa.array(out[1], pa.int64()),
                     "form": pa.array(out[2], pa.string()), "form_n": pa.array(out[3], pa.int64())})


def near_words(words: DataFrame, total: int) -> DataFrame:
    """word, n, n_near, and the most frequent near word with its count, of each of ``total`` words (word, n).

    Of equally frequent near words the first in code-point order is taken. Very common halves are dealt over
    several groups: each has a part of the words, and all of them as queries.
    """
    halves = F.expr("""flatten(transform(array(length(word) - 1, length(word)), s -> array(
        struct(true as first, s as size, left(word, s div 2) as half), struct(false as first, s as size, right(word, s div 2) as half))))""")
    keyed = (words.select("word", "n", F.explode(halves).alias("h")).where("h.size > 0").select("word", "n", "h.first", "h.size", F.xxhash64("h").alias("key")))
    large = keyed.groupBy("key").count().where(f"count > {LARGEST}").select("key", F.expr(f"count div {LARGEST} + 1").alias("parts"))
    dealt = (keyed.join(large, "key", "left").withColumn("part", F.explode(F.expr("sequence(0L, coalesce(parts, 1L) - 1)")))
             .withColumn("own", F.expr("pmod(xxhash64(word), coalesce(parts, 1L)) = part"))
             .withColumn("key", F.xxhash64("key", "part"))
             .withColumn("block", F.pmod("key", F.lit(4 * total // BLOCK + 1))))
    found = (dealt.select("block", "word", "n", "first", "size", "key", "own").groupBy("block")
             .applyInArrow(_near_in_group, "word string, n_near long, form string, form_n long"))
    alone = words.selectExpr("word", "n", "0L as n_near", "cast(null as string) as form", "cast(null as long) as form_n")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    return (found.withColumn("n", F.lit(None).cast("long")).unionByName(alone).groupBy("word")
            .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", "best.form", (-F.col("best.less")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the end of its chain of forms, for each row (word, form); each round doubles the steps taken."""
    links = forms.toDF("word", "root").checkpoint()
    while True:
        further = links.toDF("root", "next")
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        links = links.checkpoint()
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def spelling_variants(docs: DataFrame, letters: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """word, n, n_near, form, form_n and root of every word of ``docs`` (text) that ``word_counts`` keeps.

    ``n_near`` counts the words that differ by one inserted, deleted or replaced letter. ``form`` is the most
    frequent of them if it occurs at least ``ratio`` (over 1) times as often as the word, else null. ``root`` is
    the word reached by following forms, the word itself if it has none. A table without words gives no rows.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "spelling")
    word_counts(docs, letters, least).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    is_form = F.col("form_n") >= ratio * F.col("n")
    (near_words(words, words.count()).withColumns({"form": F.when(is_form, F.col("form")), "form_n": F.when(is_form, F.col("form_n"))})
     .write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(forms.where("form is not null").select("word", "form"))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

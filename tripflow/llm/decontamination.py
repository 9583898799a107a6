"""Find benchmark questions in documents, also with other numbers, names or units.

Both sides are turned into templates: numbers, names and units become typed
placeholders. Windows of template words are hashed and joined. A document holds
an item when their matching windows line up and cover enough of the item. The
words behind the placeholders (the slots) tell whether the question is quoted
as it is, or consistently re-parameterised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import text_slices
from tripflow.llm.hash_filter import as_long, hash_bitmap, in_bitmap

# Units of measure and currency that take part in a template only after a number.
UNITS = frozenset("""mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg lb lbs oz ton tons ml l
liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks
month months year years dollar dollars cent cents euro euros pound pounds percent degrees kmh mph""".split())
NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*(%|[A-Za-z]{1,3})?")
PLAIN, NUMERIC, CAPITAL, UNIT, STOP = 0, 1, 2, 4, 8
SLOTS = np.array([xxhash.xxh3_64_intdigest(s) for s in ("<number>", "<name>", "<unit>")], dtype=np.uint64)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Words kept per task; the table starts afresh beyond that.
KNOWN_WORDS = 1_000_000


@dataclass(frozen=True)
class Template:
    """Windows of ``words`` words with at least ``literal`` plain ones; a document must hold ``share`` of an item's."""

    words: int = 8
    literal: int = 4
    share: float = 0.5


def word_code(word: str) -> int:
    """A hash of the bare lowered word, with what the word may stand for in its low four bits."""
    if word.isalpha() and word.islower():
        return xxhash.xxh3_64_intdigest(word) & ~15 | (UNIT if word in UNITS else PLAIN)
    bare = word.strip(".,;:!?\"'()[]{}<>*#&")
    kind = PLAIN
    if NUMBER.fullmatch(bare):
        kind = NUMERIC
    elif bare.lower() in UNITS:
        kind = UNIT
    elif bare[:1].isupper() and not bare.isupper():
        kind = CAPITAL
    if word[-1:] in ".!?" or word[-2:-1] in ".!?":
        kind |= STOP
    return xxhash.xxh3_64_intdigest(bare.lower().encode("utf-8", "replace")) & ~15 | kind


class WordCodes(dict):
    """Codes of the words met so far; a new word is coded when it is looked up."""

    def __missing__(self, word: str) -> int:
        code = self[word] = word_code(word)
        return code


def text_codes(texts: list[str], known: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all words of the texts as one run, and the number of words of each text."""
    split = [t.split() for t in texts]
    counts = np.array([len(words) for words in split], dtype=np.int64)
    codes = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), dtype=np.uint64, count=int(counts.sum()))
    if len(known) > KNOWN_WORDS:
        known.clear()
    return codes, counts


def exact_runs(codes: np.ndarray, counts: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length the text number, place and hash of every run of so many words, as they stand.

    Hashes are polynomials in MULTIPLIER, so differences of one running sum give them for any length.
    """
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts)), counts)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes >> np.uint64(4)) * np.cumprod(np.full(len(codes), MULTIPLIER)))])
    back = np.cumprod(np.full(len(codes), np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))))
    for n in lengths:
        at = np.flatnonzero(np.arange(len(codes)) + n <= ends[text])
        hashes = (sums[at + n] - sums[at]) * back[at] + np.uint64(n)
        hashes ^= hashes >> np.uint64(32)
        yield n, text[at], at - (ends - counts)[text[at]], hashes * MULTIPLIER


def text_windows(codes: np.ndarray, counts: np.ndarray, shape: Template) -> tuple[np.ndarray, ...]:
    """Text number, place and hash of each window with enough plain words, the start of its values, and the values.

    All texts are handled as one run of words; windows that reach over the end of a text are left out. A capital at
    the start of a sentence may or may not be a name, so windows with one come in both forms.
    """
    size, ends = shape.words, np.cumsum(counts)
    if len(codes) < size:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none, none.astype(np.uint64)
    kind = (codes & np.uint64(15)).astype(np.uint8)
    before = np.concatenate([[STOP], kind[:-1]])
    before[(ends - counts)[counts > 0]] = STOP
    number = kind & NUMERIC > 0
    name = (kind & CAPITAL > 0) & (before & STOP == 0)
    unit = (kind & UNIT > 0) & (before & NUMERIC > 0)
    inside = np.arange(len(codes) - size + 1) + size <= np.repeat(ends, counts)[: len(codes) - size + 1]
    first = (kind & CAPITAL > 0) & (before & STOP > 0)
    firsts = np.concatenate([[0], np.cumsum(first)])
    found = []
    for form, (names, asked) in enumerate(((name, inside), (name | first, inside & (firsts[size:] > firsts[:-size])))):
        slot = number | names | unit
        words = np.where(slot, SLOTS[np.where(number, 0, np.where(names, 1, 2))], codes & ~np.uint64(15))
        filled = np.concatenate([[0], np.cumsum(slot)])
        at = np.flatnonzero(asked & (filled[size:] - filled[:-size] <= size - shape.literal))
        hashes = np.zeros(len(inside), dtype=np.uint64)
        for k in range(size):
            hashes ^= hashes >> np.uint64(31)
            hashes *= MULTIPLIER
            hashes += words[k : k + len(inside)]
        hashes ^= hashes >> np.uint64(32)
        text = np.repeat(np.arange(len(counts)), counts)[at]
        found.append((text, at - (ends - counts)[text], hashes[at], at + form * len(codes),
                      np.where(slot, codes | np.uint64(15), np.uint64(0))))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def template_windows(rows: DataFrame, key: str, shape: Template, bitmap: np.ndarray | None = None,
                     lengths: tuple[int, ...] = ()) -> DataFrame:
    """(key, hash, place, slots, whole) of each window; with a bitmap only of those whose hash may be in it.

    Without a bitmap, a text that has no window gives one row for all its words, and ``whole`` is their number;
    with one, runs of ``lengths`` words are looked for too. ``whole`` is 0 for windows.
    ``slots`` hashes the values behind the window's placeholders, in order; 0 stands for a plain word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCodes()
        for batch in batches:
            first = 0
            for texts in text_slices(batch["text"]):
                codes, counts = text_codes(texts, known)
                text, places, hashes, at, values = text_windows(codes, counts, shape)
                whole = np.zeros(len(at), np.int64)
                windowless = np.bincount(text, minlength=len(texts)) == 0
                sought = lengths if bitmap is not None else np.unique(counts[windowless & (counts > 0)]).tolist()
                for n, of, place, found in exact_runs(codes, counts, sought) if len(sought) else ():
                    keep = in_bitmap(bitmap, found) if bitmap is not None else windowless[of] & (counts[of] == n)
                    text, places, hashes = (np.concatenate(x) for x in ((text, of[keep]), (places, place[keep]), (hashes, found[keep])))
                    at, whole = (np.append(x, np.full(keep.sum(), v)) for x, v in ((at, len(values)), (whole, n)))
                values = np.append(values, np.zeros(shape.words, np.uint64))
                if bitmap is not None:
                    keep = in_bitmap(bitmap, hashes)
                    text, places, hashes, at, whole = text[keep], places[keep], hashes[keep], at[keep], whole[keep]
                if len(at):
                    flat = pa.array(as_long(values[at[:, None] + np.arange(shape.words)].reshape(-1)))
                    lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, shape.words, dtype=np.int32), flat)
                    yield pa.RecordBatch.from_arrays(
                        [batch[key].take(pa.array(first + text)), pa.array(as_long(hashes)), pa.array(places), lists,
                         pa.array(whole)], [key, "hash", "place", "slots", "whole"])
                first += len(texts)

    return rows.select(key, "text").mapInArrow(run, f"{key} long, hash long, place long, slots array<bigint>, whole long")


def benchmark_matches(docs: DataFrame, items: DataFrame, shape: Template = Template()) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    ``docs`` has doc_id and text, ``items`` has item_id and text. ``share`` is the part of the item's windows
    found in the document at one alignment or at neighbouring ones; ``same_values`` is true for a plain quote
    and false for a question with other numbers, names or units. Other values only count when each value of
    the item always became the same value. Items without a window, as they are short or mostly values, match where
    all their words are quoted. Null and empty texts match nothing.
    """
    asked = template_windows(items, "item_id", shape)
    sizes = asked.groupBy("item_id").agg(F.countDistinct("place").alias("all_windows"))
    # The place within the document less that in the item: quotes keep it over their whole length. Groups of four
    # such shifts overlap by two, so that a word more or less in the middle leaves both parts in one group.
    lengths = tuple(sorted(r["whole"] for r in asked.where("whole > 0").select("whole").distinct().collect()))
    found = (template_windows(docs, "doc_id", shape, hash_bitmap(asked.select("hash")), lengths).drop("whole")
             .join(asked.drop("whole").toDF("item_id", "hash", "item_place", "item_slots"), "hash")
             .withColumn("shift", F.explode(F.expr("array(floor((place - item_place) / 2), floor((place - item_place) / 2) + 1)"))))
    windows = (found.groupBy("doc_id", "item_id", "shift")
               .agg(F.countDistinct("item_place").alias("windows"),
                    F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("pairs")))
    values = F.expr("filter(pairs, p -> p.item_slots <> 0)")
    return (windows.withColumn("pairs", values).join(sizes, "item_id")
            .withColumn("share", F.col("windows") / F.col("all_windows"))
            .withColumn("same_values", F.expr("forall(pairs, p -> p.item_slots = p.slots)"))
            .where((F.col("share") >= shape.share) & (F.col("same_values") | F.expr(
                "size(pairs) = size(array_distinct(transform(pairs, p -> p.item_slots)))")))
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max("same_values").alias("same_values")))

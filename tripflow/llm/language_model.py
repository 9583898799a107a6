"""Score texts with a hidden Markov model over their words.

The model moves between a few latent states, one step a word. A state emits a class of words, and the class a
word in proportion to the word's count in the training texts. Classes come from a hash of the word, so their
number is fixed and every task can hold the states' tables; the counts of all words stay in a stored table that
grows with the corpus. A text ends with a token of its own.

Training (Baum-Welch): the training texts are cut into sequences and dealt into parts. Each round computes the
expected numbers of emissions and moves over one part, added up across its partitions, and mixes them into those
of the rounds before. All training texts take part, at the cost of a few passes.

Scoring runs the forward recursion over whole texts, with each step scaled to sum to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import text_slices
from tripflow.llm.hash_filter import as_long
from tripflow.plans.context import new_work_dir

CLASSES = 1 << 13
STATES = 12
# Parts of the training texts, and how often all of them are gone through.
PARTS, SWEEPS = 6, 2
# Tokens of one training sequence; longer texts are several.
SEQUENCE = 512
# Weight of the classes' overall shares in each state's emissions, and of even moves.
PRIOR = 50.0
# Words whose counts each task can look up by itself; those of others are joined.
SLOTS = 1 << 19
# Characters of the texts that are scored, and tokens of the sequences that are learnt from, side by side.
TEXT_CHARS, SEQUENCE_TOKENS = 16_000_000, 1 << 19
# Stands for the end of a text; no word is empty.
END = np.uint64(xxhash.xxh3_64_intdigest(b""))


def token_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space, with A-Z lowered, and of the end."""
    words = text.encode("utf-8", "replace").lower().split()
    return np.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words)), END)


def token_classes(hashes: np.ndarray) -> np.ndarray:
    return np.where(hashes == END, CLASSES, (hashes & np.uint64(CLASSES - 1)).astype(np.int64))


@dataclass
class HiddenMarkov:
    """Start and move probabilities of the states, and for each class its probability in each state."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, shares: np.ndarray) -> HiddenMarkov:
        """The model of expected counts: a row for each class, then one for each state left, then one for the starts."""
        states = counts.shape[1]
        emitted, moved, started = counts[: len(shares)], counts[len(shares) : -1], counts[-1]
        emissions = emitted + PRIOR * shares[:, None]
        moves, start = moved + 1, started + 1
        return cls(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emissions / emissions.sum(axis=0))

    @classmethod
    def first(cls, shares: np.ndarray, states: int) -> HiddenMarkov:
        """States that last and differ a little at random, with the same numbers in each run."""
        noise = np.random.default_rng(1).gamma(2.0, size=(len(shares), states))
        emissions = shares[:, None] * noise
        moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), moves, emissions / emissions.sum(axis=0))


def _by_step(tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Order of sequences from long to short, all their first tokens, all second ones and so on, and where each step starts."""
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    active = len(sizes) - np.searchsorted(sizes[order][::-1], np.arange(sizes.max(initial=0)), side="right")
    places = np.concatenate([starts[:count] + step for step, count in enumerate(active.tolist())] or [starts])
    return order, tokens[places], [0, *np.cumsum(active).tolist()]


def log_likelihoods(tokens: np.ndarray, sizes: np.ndarray, model: HiddenMarkov) -> np.ndarray:
    """log10 likelihood of each sequence of classes; ``tokens`` holds them one after the other, none is empty."""
    order, tokens, steps = _by_step(tokens, sizes)
    logs = np.zeros(len(sizes))
    # A row for each state: sums over states then run along whole rows.
    state, emissions = np.tile(model.start[:, None], len(sizes)), np.ascontiguousarray(model.emissions.T)
    for at, end in zip(steps, steps[1:], strict=False):
        state = (model.moves.T @ state[:, : end - at] if at else state) * emissions[:, tokens[at:end]]
        total = state.sum(axis=0)
        state /= total
        logs[: end - at] += np.log10(total)
    out = np.empty(len(sizes))
    out[order] = logs
    return out


def expected_counts(tokens: np.ndarray, sizes: np.ndarray, model: HiddenMarkov) -> np.ndarray:
    """Expected emissions, moves and starts over some sequences, as ``HiddenMarkov.from_counts`` takes them."""
    _, tokens, steps = _by_step(tokens, sizes)
    classes, states = model.emissions.shape
    emitted = np.ascontiguousarray(model.emissions.T)[:, tokens]
    forward, before = np.empty_like(emitted), 0
    for at, end in zip(steps, steps[1:], strict=False):
        now = emitted[:, at:end]
        now = (model.moves.T @ forward[:, before : before + end - at] if at else model.start[:, None]) * now
        total = now.sum(axis=0)
        np.divide(now, total, out=forward[:, at:end])
        emitted[:, at:end] /= total
        before = at
    moved = np.zeros((states, states))
    after = np.ones((states, 0))
    for at, end in zip(steps[-2::-1], steps[:0:-1], strict=True):
        # ``after``: what follows each token, given the state it left; 1 at the end of a sequence.
        now = np.ones((states, end - at))
        now[:, : after.shape[1]] = model.moves @ after
        moved += forward[:, at : at + after.shape[1]] @ after.T
        after = now * emitted[:, at:end]
        forward[:, at:end] *= now
    out = np.empty((classes + states + 1, states))
    for state in range(states):
        out[:classes, state] = np.bincount(tokens, forward[state], minlength=classes)
    out[classes:-1] = moved * model.moves
    out[-1] = forward[:, : len(sizes)].sum(axis=1)
    return out


@dataclass(frozen=True)
class LanguageModel:
    """``words`` (word, n) has the count of each training token by hash; ``tokens`` and ``distinct`` sum it up."""

    words: DataFrame
    tokens: int
    distinct: int
    markov: HiddenMarkov
    class_sizes: np.ndarray


def _read_texts(docs: DataFrame, path: str) -> None:
    """Write the counts of the tokens (part -1), and the classes of all tokens as sequences in parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, number = ["part", "word", "n", "classes"], TaskContext.get().partitionId()
        for batch in batches:
            for texts in text_slices(batch["text"], TEXT_CHARS):
                found = [token_hashes(t) for t in texts]
                words, n = np.unique(np.concatenate(found), return_counts=True)
                none = pa.nulls(len(words), pa.list_(pa.int16()))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), -1, np.int32)), pa.array(as_long(words)), pa.array(n), none], names)
                cut = [part for f in found for part in np.split(token_classes(f).astype(np.int16), range(SEQUENCE, len(f), SEQUENCE))]
                parts = (np.arange(len(cut)) + number) % PARTS
                number += len(cut)
                none = pa.nulls(len(cut), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), none, none, pa.array(cut, pa.list_(pa.int16()))], names)

    (docs.select("text").mapInArrow(run, "part int, word long, n long, classes array<smallint>")
     .write.partitionBy("part").parquet(path))


def _part_counts(sequences: DataFrame, model: HiddenMarkov) -> np.ndarray:
    """Expected counts over the sequences of one part, added up across partitions."""
    states = len(model.start)
    names = [f"s{i}" for i in range(states)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            sizes = np.diff(batch["classes"].offsets.to_numpy()).astype(np.int64)
            tokens = batch["classes"].flatten().to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            for some in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(ends // SEQUENCE_TOKENS)) + 1):
                total = total + expected_counts(tokens[ends[some[0]] - sizes[some[0]] : ends[some[-1]]], sizes[some], model)
        if not np.isscalar(total):
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, i]) for i in range(states))], ["row", *names])

    found = (sequences.select("classes").mapInArrow(run, "row long, " + ", ".join(f"{n} double" for n in names))
             .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
    out = np.zeros((len(model.emissions) + states + 1, states))
    out[found["row"].to_numpy()] = np.column_stack([found[n].to_numpy() for n in names])
    return out


def fit_language_model(docs: DataFrame, states: int = STATES) -> LanguageModel:
    """The model of all texts in ``docs`` (text); a null text is empty, and repeated rows count each time."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "language-model")
    _read_texts(docs, f"{folder}/read")
    read = spark.read.schema("word long, n long, classes array<smallint>, part int").parquet(f"{folder}/read")
    read.where("part = -1").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    kind = F.when(F.col("word") == int(as_long(END[None])[0]), CLASSES).otherwise(F.col("word").bitwiseAND(CLASSES - 1))
    sums = words.groupBy(kind.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).toArrow()
    # One more for a word that was never seen.
    sizes = np.ones(CLASSES + 1)
    sizes[sums["class"].to_numpy()] += sums["n"].to_numpy() + sums["distinct"].to_numpy()
    shares = sizes / sizes.sum()
    model, kept = HiddenMarkov.first(shares, states), 0.0
    for number in range(PARTS * SWEEPS):
        counts = _part_counts(read.where(F.col("part") == number % PARTS), model)
        fresh = (number + 1) ** -0.6
        kept = (1 - fresh) * kept + fresh * counts
        model = HiddenMarkov.from_counts(PARTS * kept, shares)
    return LanguageModel(words, sum(sums["n"].to_pylist()), sum(sums["distinct"].to_pylist()), model, sizes)


def _common_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the most frequent word of each slot."""
    found = (words.groupBy(F.col("word").bitwiseAND(SLOTS - 1).alias("slot")).agg(F.max(F.struct("n", "word")).alias("top"))
             .select("slot", "top.n", "top.word").toArrow())
    hashes, counts = np.zeros(SLOTS, dtype=np.uint64), np.zeros(SLOTS, dtype=np.int64)
    hashes[found["slot"].to_numpy()] = found["word"].to_numpy().view(np.uint64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return hashes, counts


def _log_count(n: Column) -> Column:
    return F.log10(n + 1.0)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of each row of ``docs`` (doc_id, text).

    Tokens are the words and the end. ``n_known`` counts those seen in training. ``base_score`` is the text's log10
    probability by single tokens with one added to each count, ``score`` that by the hidden Markov model. Null and
    empty texts are just an end. Rows with one doc_id stay separate rows.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "text-scores")
    hashes, counts = _common_words(model.words)
    # A class passes its probability on to its words, each in proportion to its count and one.
    markov = HiddenMarkov(model.markov.start, model.markov.moves, model.markov.emissions / model.class_sizes[:, None])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"], TEXT_CHARS):
                found = [token_hashes(t) for t in texts]
                sizes = np.fromiter(map(len, found), dtype=np.int64)
                tokens = np.concatenate(found)
                slots = (tokens & np.uint64(SLOTS - 1)).astype(np.int64)
                common = hashes[slots] == tokens
                n = np.where(common, counts[slots], 0)
                starts = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(x, starts) for x in (np.log10(n + 1.0), (n > 0).astype(np.int64))]
                others = np.append(0, np.cumsum(~common))[np.append(starts, len(tokens))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number + np.arange(len(texts))), batch["doc_id"].slice(at, len(texts)), pa.array(sizes),
                     pa.array(log_likelihoods(token_classes(tokens), sizes, markov)), pa.array(sums[0]), pa.array(sums[1]),
                     pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(as_long(tokens[~common])))],
                    ["row", "doc_id", "n_tokens", "forward", "counted", "known", "others"])
                at += len(texts)
                number += len(texts)

    (docs.select("doc_id", "text").mapInArrow(run, "row long, doc_id long, n_tokens long, forward double, counted double, known long, others array<long>")
     .write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")
    more = (texts.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(model.words, "word").groupBy("row")
            .agg(F.sum(F.col("times") * _log_count(F.col("n"))).alias("more_counted"), F.sum("times").alias("more_known")))
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    return (texts.drop("others").join(more, "row", "left")
            .select("doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (counted - F.col("n_tokens") * _log_count(F.lit(model.tokens + model.distinct))).alias("base_score"),
                    (counted + F.col("forward")).alias("score")))

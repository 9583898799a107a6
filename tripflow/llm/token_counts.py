"""Count the tokens of a unigram tokenizer without building its tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character. Dynamic programming keeps, for each prefix, the best total score and
the number of pieces on that path. Ties go to the earliest starting piece, the
order in which the ``tokenizers`` library tries them; an unknown character costs
ten more than the worst piece and counts as its UTF-8 bytes.

Scores are whole multiples of 1/4096, so sums are exact and a text can be
counted word by word: no vocabulary piece reaches over the start of a word.
"""

from __future__ import annotations

import math
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from tripflow.llm.batches import text_udf

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
CACHE_SIZE = 400_000


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """(piece, score) of a sentencepiece file's plain pieces, most frequent first, scored by Zipf's law."""
    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    plain.sort(key=model.get_score, reverse=True)
    total = math.log(sum(1 / (r + 1) for r in range(len(plain))))
    return [(model.id_to_piece(i), round((-math.log(r + 1) - total) * 4096) / 4096) for r, i in enumerate(plain)]


class PieceCounter:
    """Counts the pieces on the best path through a text."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if BLANK in piece.lstrip(BLANK):
                raise ValueError(f"{piece!r} reaches over the start of a word")
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.letters = frozenset(piece for piece, _ in vocabulary if len(piece) == 1)
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of a word that holds the blanks before it as U+2581."""
        n = len(word)
        if self.letters.issuperset(word):
            # The automaton lists the pieces of each end from the longest on, so ties stay with the earliest start.
            best, count = [0.0] + [-math.inf] * n, [0] * (n + 1)
            for end, (length, score) in self.automaton.iter(word):
                start = end + 1 - length
                total = best[start] + score
                if total > best[end + 1]:
                    best[end + 1], count[end + 1] = total, count[start] + 1
            return count[n]
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, piece in self.automaton.iter(word):
            ends[end].append(piece)
        best, count = [0.0] * (n + 1), [0] * (n + 1)
        for end, pieces in enumerate(ends, 1):
            top, number = -math.inf, 0
            single = False
            for length, score in sorted(pieces, reverse=True):
                single |= length == 1
                total = best[end - length] + score
                if total > top:
                    top, number = total, count[end - length] + 1
            if not single and (total := best[end - 1] + self.unknown) > top:
                top, number = total, count[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
            best[end], count[end] = top, number
        return count[n]

    def count(self, text: str) -> int:
        """Pieces of the text with a blank put before it; the empty text has none."""
        if not text:
            return 0
        words, known = text.split(" "), self.known
        if "" in words or BLANK in text:
            return sum(map(self.count_word, split_words(BLANK + text.replace(" ", BLANK))))
        for word in set(words).difference(known):
            known[word] = self.count_word(BLANK + word)
        total = sum([known[word] for word in words])
        if len(known) >= CACHE_SIZE:
            known.clear()
        return total


def split_words(text: str) -> list[str]:
    """Cut before each run of U+2581, the only places that no piece reaches over."""
    out, at = [], 0
    for i in range(1, len(text)):
        if text[i] == BLANK and text[i - 1] != BLANK:
            out.append(text[at:i])
            at = i
    return [*out, text[at:]]


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    """The counter of a vocabulary file, built once in each Python process."""
    return PieceCounter(ranked_vocabulary(path))


def count_tokens(text: Column, path: str) -> Column:
    """Number of tokens of each text; null and empty texts have 0. ``path`` is readable on every executor."""
    return text_udf(lambda texts: [counter(path).count(t) for t in texts], pa.int64(), "bigint")(text)

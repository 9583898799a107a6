"""Byte-pair encoding of word pieces with a segment tree over adjacent pairs.

The leaves of the tree hold, for every pair of neighbouring symbols, the pair's
merge rank and its place; each inner node holds the smaller child. The root is
therefore the leftmost pair of the lowest rank. A merge changes three leaves,
each in logarithmic time, so a piece of n symbols takes O(n log n). Short pieces
have their trees side by side in one array and are merged together, one merge of
each piece at a time; a long piece has a tree of its own.

The tokenizer file is the JSON format of the ``tokenizers`` library: a BPE model
with an end-of-word suffix, NFC, white-space and lower-case normalising, and a
split pattern whose matches are the pieces.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from tokenizers import Tokenizer

from tripflow.llm.batches import text_udf

PLACE_BITS = 32
NO_PAIR = 1 << 62
# Pieces kept per Python process; the table starts afresh beyond that.
CACHE_SIZE = 300_000
# Pieces up to this many bytes are merged together, in arrays of about so many symbols.
SHORT = 64
SYMBOLS = 1 << 17


def byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PairTree:
    """The pairs of one piece as numbers, rank before place, with the smallest at the root."""

    def __init__(self, leaves: list[int]) -> None:
        self.levels = [leaves]
        while len(leaves) > 1:
            if len(leaves) % 2:
                leaves.append(NO_PAIR)
            leaves = list(map(min, leaves[::2], leaves[1::2]))
            self.levels.append(leaves)
        self.root = leaves

    def put(self, place: int, leaf: int) -> None:
        below = None
        for level in self.levels:
            if below is not None:
                place >>= 1
                a, b = below[2 * place], below[2 * place + 1]
                leaf = a if a < b else b
            if level[place] == leaf:
                return
            level[place] = leaf
            below = level


def merge_pairs(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge the leftmost pair of lowest rank until none is left; ``merges`` maps a pair to (rank, new symbol)."""
    n = len(symbols)
    if n < 2:
        return symbols
    find = merges.get
    pairs = map(find, zip(symbols, symbols[1:], strict=False))
    tree = PairTree([(m[0] << PLACE_BITS) + i if m else NO_PAIR for i, m in enumerate(pairs)])
    root, put = tree.root, tree.put
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while (low := root[0]) < NO_PAIR:
        left = low & (1 << PLACE_BITS) - 1
        right = after[left]
        symbols[left] = new = merges[symbols[left], symbols[right]][1]
        symbols[right] = -1
        follower = after[left] = after[right]
        rank = NO_PAIR
        if follower < n:
            before[follower] = left
            put(right, NO_PAIR)
            if m := find((new, symbols[follower])):
                rank = (m[0] << PLACE_BITS) + left
        put(left, rank)
        if (leader := before[left]) >= 0:
            m = find((symbols[leader], new))
            put(leader, (m[0] << PLACE_BITS) + leader if m else NO_PAIR)
    return [s for s in symbols if s >= 0]


class MergeTable:
    """The merges as sorted arrays, for many pairs at once."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]) -> None:
        pairs, found = (np.array(list(x), dtype=np.int64).reshape(-1, 2) for x in (merges, merges.values()))
        keys = pairs[:, 0] << PLACE_BITS | pairs[:, 1]
        order = np.argsort(keys)
        self.keys = np.append(keys[order], NO_PAIR)
        self.ranks = np.append(found[order, 0], 0)
        self.merged = np.zeros(int(self.ranks.max()) + 1, dtype=np.int64)
        self.merged[found[:, 0]] = found[:, 1]

    def leaves(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank before place for each pair; a symbol of -1 has no pair."""
        key = left << PLACE_BITS | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at] << PLACE_BITS | places, NO_PAIR)

    def merge(self, symbols: np.ndarray) -> None:
        """Merge each row's pairs in place, as ``merge_pairs`` does for one piece.

        Rows are filled up with -1 to a power of two and one more column; merged symbols become -1.
        """
        rows, width = len(symbols), symbols.shape[1] - 1
        tree = np.full((rows, 2 * width), NO_PAIR)
        tree[:, width:-1] = self.leaves(symbols[:, : width - 1], symbols[:, 1:width], np.arange(width - 1))
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        after = np.tile(np.arange(1, width + 2), (rows, 1))
        before = np.tile(np.arange(-1, width), (rows, 1))
        nodes, row = tree.reshape(-1), np.arange(rows)
        while True:
            low = tree[row, 1]
            row, low = row[low < NO_PAIR], low[low < NO_PAIR]
            if not len(row):
                return
            left = low & (1 << PLACE_BITS) - 1
            right, leader = after[row, left], before[row, left]
            follower = after[row, right]
            symbols[row, left] = new = self.merged[low >> PLACE_BITS]
            symbols[row, right] = -1
            after[row, left] = follower
            before[row, follower] = left
            # Without a symbol before it, the place is -1: the last column, and the last leaf, which are always free.
            first = np.tile(row * (2 * width), 3)
            changed = np.concatenate([right, left, leader & width - 1]) + width
            nodes[first + changed] = np.concatenate([
                np.full(len(row), NO_PAIR), self.leaves(new, symbols[row, follower], left),
                self.leaves(symbols[row, leader], new, leader)])
            while changed[0] > 1:
                changed >>= 1
                child = first + 2 * changed
                nodes[first + changed] = np.minimum(nodes[child], nodes[child + 1])


class WordTokenizer:
    """Encodes and decodes as the tokenizer file says, without adding special tokens.

    Special tokens that stand in a text are kept as such. No token reaches over the
    end of a piece, so each piece is encoded once and looked up when it comes again.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        letters = byte_alphabet()
        # The symbol of each byte within a piece, and at its end.
        self.inner = np.array([self.vocab[c] for c in letters], dtype=np.int64)
        self.final = np.array([self.vocab[c + self.suffix] for c in letters], dtype=np.int64)
        self.table = MergeTable(self.merges)
        self.path = path
        self.numbers = {i: str(i) for i in self.tokens}
        # For each piece met, its ids as text and its tokens, both joined by blanks.
        self.known_ids: dict[str, str] = {}
        self.known_tokens: dict[str, str] = {}
        self.forget()

    @cached_property
    def library(self) -> Tokenizer:
        """The library's own tokenizer, read only when a text has characters that call for it."""
        return Tokenizer.from_file(self.path)

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece; no piece is empty."""
        data = [p.encode("utf-8", "replace") for p in pieces]
        sizes = np.fromiter(map(len, data), dtype=np.int64, count=len(data))
        out: list[list[int]] = [[]] * len(data)
        for i in np.flatnonzero(sizes > SHORT).tolist():
            codes = np.frombuffer(data[i], dtype=np.uint8)
            out[i] = merge_pairs([*self.inner[codes[:-1]].tolist(), int(self.final[codes[-1]])], self.merges)
        width = 1
        while width <= SHORT:
            some = np.flatnonzero((sizes <= width) & (sizes > width // 2))
            for part in np.array_split(some, len(some) * width // SYMBOLS + 1):
                codes = np.frombuffer(b"".join([data[i] for i in part.tolist()]), dtype=np.uint8)
                ends = np.cumsum(sizes[part]) - 1
                flat = self.inner[codes]
                flat[ends] = self.final[codes[ends]]
                symbols = np.full((len(part), width + 1), -1)
                symbols[np.arange(width + 1) < sizes[part][:, None]] = flat
                self.table.merge(symbols)
                left = symbols >= 0
                ids, stops = symbols[left].tolist(), np.cumsum(left.sum(axis=1)).tolist()
                for i, start, stop in zip(part.tolist(), [0, *stops], stops, strict=False):
                    out[i] = ids[start:stop]
            width *= 2
        return out

    def cut(self, text: str) -> list[str]:
        """The pieces of a text, among them its special tokens."""
        out: list[str] = []
        for part in self.specials.split(text) if "<|" in text else [text]:
            if part in self.special:
                out.append(part)
            elif part.isascii():
                out += self.pieces.findall(part.lower())
            else:
                # Each character is lowered by itself, so a final capital sigma has no special form.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                if "Cn" not in map(unicodedata.category, set(plain)):
                    out += self.pieces.findall(plain)
                else:
                    # Characters newer than Python's tables are lowered and cut by the library's.
                    plain = self.library.normalizer.normalize_str(part)
                    out += [plain[slice(*place)] for _, place in self.library.pre_tokenizer.pre_tokenize_str(plain)]
        return out

    def forget(self) -> None:
        """Free the pieces met so far; only the special tokens stay."""
        self.known_ids.clear()
        self.known_tokens.clear()
        self.known_ids.update((token, str(i)) for token, i in self.special.items())
        self.known_tokens.update((token, token) for token in self.special)

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces not met before."""
        coded = self.encode_pieces(pieces)
        number, token = self.numbers.__getitem__, self.tokens.__getitem__
        self.known_ids.update(zip(pieces, [" ".join(map(number, ids)) for ids in coded], strict=True))
        self.known_tokens.update(zip(pieces, [" ".join(map(token, ids)) for ids in coded], strict=True))

    def encode(self, text: str) -> list[int]:
        [(_, ids, _)] = self.encode_and_decode([text])
        return list(map(int, ids.split()))

    def encode_and_decode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """For each text the number of ids, the ids as text, and the decoded text; both texts are joined by blanks.

        Tokens are decoded as for a tokenizer file without a decoder.
        """
        if len(self.known_ids) >= CACHE_SIZE:
            self.forget()
        cut = list(map(self.cut, texts))
        self.learn(list(set(chain.from_iterable(cut)).difference(self.known_ids)))
        out = []
        for pieces in cut:
            ids = " ".join(map(self.known_ids.__getitem__, pieces))
            out.append((ids.count(" ") + 1 if ids else 0, ids, " ".join(map(self.known_tokens.__getitem__, pieces))))
        return out


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once in each Python process."""
    return WordTokenizer(path)


RESULT = pa.struct([("n_tokens", pa.int64()), ("ids", pa.string()), ("decoded", pa.string())])


def encode_decode(text: Column, path: str) -> Column:
    """Struct of n_tokens, the ids joined by blanks and the decoded text; null and empty texts have no tokens.

    ``path`` is a tokenizer file that every executor can read.
    """

    def run(texts: list[str]) -> list:
        return [dict(zip(("n_tokens", "ids", "decoded"), coded, strict=True)) for coded in tokenizer(path).encode_and_decode(texts)]

    return text_udf(run, RESULT, "struct<n_tokens:bigint,ids:string,decoded:string>",
                    finish=lambda: tokenizer(path).forget())(text)

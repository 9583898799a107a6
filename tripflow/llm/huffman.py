"""Canonical Huffman codes of limited length, with independent blocks for fast decoding.

A sequence of symbols is one run of bits. Every ``BLOCK`` symbols the writer
notes the bit offset, so a reader can decode all blocks side by side: each step
looks up one code of every block in a table.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
# Codes and a started byte fit in 32 bits, and the decoding table stays small.
LONGEST = 16


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code length of each symbol with at most ``longest`` bits, 0 for symbols that never occur.

    Package-merge: in each round the cheapest symbols and pairs of the last round's items are merged.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError("too many symbols for this code length")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    items, single = weights, [np.ones(len(weights), dtype=bool)]
    for _ in range(longest - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        items = both[rank]
        single.append(rank < len(weights))
    take, sizes = 2 * len(order) - 2, np.zeros(len(order), dtype=np.uint8)
    for flags in reversed(single):
        symbols = int(flags[:take].sum())
        sizes[:symbols] += 1
        take = 2 * (take - symbols)
    lengths[order] = sizes
    return lengths


class Codebook:
    """Codes that follow from the lengths alone: shorter first, then by symbol."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.argsort(self.lengths[used], kind="stable")]
        sizes = self.lengths[order]
        self.longest = int(sizes.max(initial=1))
        width = 1 << (self.longest - sizes)
        first = np.cumsum(width) - width
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[order] = first >> (self.longest - sizes)
        # For each possible run of bits: the symbol, and in the low five bits the length of its code.
        self.table = np.zeros(1 << self.longest, dtype=np.int64)
        self.table[: int(width.sum())] = np.repeat(order << 5 | sizes, width)

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits, filled up to whole bytes, and the bit offset of each block."""
        sizes = self.lengths[symbols]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        total = int(ends[-1]) if len(ends) else 0
        words = np.zeros(total // 64 + 2, dtype=np.uint64)
        if len(symbols):
            codes, word, room = self.codes[symbols], starts >> 6, 64 - (starts & 63) - sizes
            high = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64),
                            codes >> np.maximum(-room, 0).astype(np.uint64))
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[firsts]] = np.bitwise_or.reduceat(high, firsts)
            over = np.flatnonzero(room < 0)
            words[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        return words.astype(">u8").tobytes()[: (total + 7) // 8], starts[::BLOCK]

    def decode(self, bits: bytes, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The symbols of all blocks in turn; each block has its bit offset and its number of symbols."""
        padded = np.frombuffer(bits + bytes(4), dtype=np.uint8)
        windows = np.ndarray(len(bits) + 1, dtype=">u4", buffer=padded, strides=(1,))
        order = np.argsort(-counts, kind="stable")
        at, begins = offsets[order].astype(np.int64), (np.cumsum(counts) - counts)[order]
        active = np.searchsorted(-counts[order], -np.arange(int(counts.max(initial=0))), side="left")
        out = np.empty(int(counts.sum()), dtype=np.uint32)
        room, mask = 32 - self.longest, (1 << self.longest) - 1
        for step, n in enumerate(active.tolist()):
            at = at[:n]
            seen = windows[at >> 3].astype(np.int64) >> (room - (at & 7)) & mask
            found = self.table[seen]
            out[begins[:n] + step] = found >> 5
            at = at + (found & 31)
        return out

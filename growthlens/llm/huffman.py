"""Length-limited canonical Huffman codes over token ids, written and read with numpy."""

from __future__ import annotations

import numpy as np

LONGEST = 18
LANE = 64  # ids between two checkpoints


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code length of each id that occurs, none over `longest` (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids don't fit in codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weight = counts[order].astype(np.float64)
    levels, row = [], weight
    for _ in range(longest):
        rank = np.argsort(row, kind="stable")
        levels.append(rank < len(weight))  # which of the cheapest items are single ids
        row = row[rank]
        pairs = len(row) // 2 * 2
        row = np.concatenate([weight, row[0:pairs:2] + row[1:pairs:2]])
    take = 2 * len(weight) - 2
    for single in reversed(levels):
        singles = int(single[:take].sum())
        lengths[order[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


class Code:
    """The canonical code of given lengths, and its decoding table."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        self.widest = int(lengths.max(initial=1))
        spans = np.uint64(1) << (np.uint64(self.widest) - self.lengths[order])
        starts = np.concatenate([[0], np.cumsum(spans)])[:-1].astype(np.uint64)
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (np.uint64(self.widest) - self.lengths[order])
        table = np.repeat(order, spans.astype(np.int64))
        self.table = np.zeros(1 << self.widest, np.int64)
        self.table[: len(table)] = table

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bit stream of a block, and the bit offset of every LANE-th id as steps of 16 bits."""
        size = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(size)
        at = ends - size
        word = at >> 5
        piece = self.codes[ids] << (64 - (at & 31) - size).astype(np.uint64)
        n = int(ends[-1] >> 5) + 3 if len(ids) else 2
        high = np.bincount(word, (piece >> np.uint64(32)).astype(np.float64), n)
        low = np.bincount(word + 1, (piece & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
        return (high + low).astype(">u4").tobytes(), np.diff(at[::LANE]).astype("<u2").tobytes()

    def decode(self, stream: bytes, steps: bytes, n: int) -> np.ndarray:
        """The ids of a block; all stretches between checkpoints are decoded side by side."""
        if not n:
            return np.zeros(0, np.int64)
        words = np.frombuffer(stream, ">u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at = np.concatenate([[0], np.cumsum(np.frombuffer(steps, "<u2").astype(np.int64))])
        out = np.zeros((LANE, len(at)), np.int64)
        drop, sizes = np.uint64(64 - self.widest), self.lengths.astype(np.int64)
        last = len(pairs) - 1
        for k in range(LANE):
            window = pairs[np.minimum(at >> 5, last)] << (at & 31).astype(np.uint64)
            out[k] = ids = self.table[window >> drop]
            at = at + sizes[ids]
        return out.T.reshape(-1)[:n]

"""A grammar of word sequences that tells how far two places read the same.

Recompression: runs of one symbol become one symbol (blocks), then pairs of neighbours from two
halves of the alphabet do, and so on in turn. Equal stretches are cut alike but for their ends, so
a comparison climbs to large symbols and comes down again, in about log n steps.
"""

from __future__ import annotations

import numpy as np


class Level:
    """Symbols of one step and, for the step above, which of them its symbols begin with."""

    def __init__(self, symbols: np.ndarray, begins: np.ndarray, blocks: bool):
        self.symbols = symbols
        self.begins = begins  # first symbol of each symbol above, and the end
        self.blocks = blocks
        heads = np.zeros(len(symbols) + 1, np.int64)
        heads[begins] = 1
        self.is_head = heads == 1
        self.above = np.cumsum(heads) - 1  # the symbol above that holds each place


def _named(keys: np.ndarray, first: int) -> tuple[np.ndarray, int]:
    """New symbols from `first` on, equal for equal keys."""
    distinct, names = np.unique(keys, return_inverse=True)
    return names + first, first + len(distinct)


class Grammar:
    """The grammar of `symbols` (not negative). Its first and last symbol must occur only once."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        symbols = symbols.astype(np.int64)
        unused = int(symbols.max()) + 1
        rng = np.random.default_rng(12)
        while len(np.unique(symbols)) < len(symbols):
            for blocks in (True, False):
                if blocks:
                    begins = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1], [True]]))
                    sizes = np.diff(begins)
                    above, joined = symbols[begins[:-1]].copy(), sizes > 1
                    keys = above[joined] * (len(symbols) + 1) + sizes[joined]
                else:
                    left = rng.integers(0, 2, unused, np.int8)[symbols] == 1
                    pairs = left[:-1] & ~left[1:]
                    other = ~left[:-1] & left[1:]
                    pairs = pairs if pairs.sum() >= other.sum() else other
                    begins = np.flatnonzero(np.concatenate([[True], ~pairs, [True]]))
                    sizes = np.diff(begins)
                    above, joined = symbols[begins[:-1]].copy(), sizes > 1
                    at = begins[:-1][joined]
                    keys = symbols[at] * unused + symbols[at + 1]
                self.levels.append(Level(symbols, begins, blocks))
                above[joined], unused = _named(keys, unused)
                symbols = above
        self.top = symbols

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols from the places `a` and `b` on are equal, in pairs; with `back`, before them."""
        place = [a.astype(np.int64), b.astype(np.int64)]
        depth = np.full(len(a), len(self.levels))  # where each pair stopped climbing
        rows = np.arange(len(a))
        shift, sign = (1, -1) if back else (0, 1)

        def rest(level: Level, at: np.ndarray) -> np.ndarray:
            """Symbols from a place to the next cut of the level above, in reading direction."""
            over = level.above[at - shift]
            return at - level.begins[over] if back else level.begins[over + 1] - at

        for k, level in enumerate(self.levels):
            x, y = place[0][rows], place[1][rows]
            equal = level.symbols[x - shift] == level.symbols[y - shift]
            depth[rows[~equal]] = k
            rows, x, y = rows[equal], x[equal], y[equal]
            cut = level.is_head[x] & level.is_head[y]
            left, right = rest(level, x), rest(level, y)
            step = np.where(cut, 0, np.minimum(left, right)) * sign
            x, y = x + step, y + step
            stuck = ~cut & (left != right)
            depth[rows[stuck]] = k
            place[0][rows], place[1][rows] = np.where(stuck, x, level.above[x]), np.where(stuck, y, level.above[y])
            rows = rows[~stuck]
            if not len(rows):
                break
        for k in range(int(depth.max(initial=0)) - 1, -1, -1):
            level = self.levels[k]
            rows = np.flatnonzero(depth > k)
            x, y = level.begins[place[0][rows]], level.begins[place[1][rows]]
            equal = level.symbols[x - shift] == level.symbols[y - shift]
            most = np.minimum(rest(level, x), rest(level, y)) if level.blocks else 1
            step = np.where(equal, most, 0) * sign
            place[0][rows], place[1][rows] = x + step, y + step
        return np.abs(place[0] - a)

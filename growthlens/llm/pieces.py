"""Token ids of text spans, each distinct span encoded once per Python worker."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from growthlens.llm.words import span_hashes

# Distinct spans that a worker remembers. Reaching it empties the memory and changes no result.
MEMORY = 1_500_000


def cuts_before_spaces(data: np.ndarray, begins: np.ndarray, after_space: bool) -> tuple[np.ndarray, np.ndarray]:
    """Spans that together are each document's bytes, cut before single spaces.

    A cut needs a following byte that cannot begin white space (with `after_space` false), or a
    preceding byte that is no space (with `after_space` true, where a run of spaces stays with
    the word behind it). Also returns where each document's first span is.
    """
    n = len(data)
    cut = np.zeros(n + 1, bool)
    space = data == 0x20
    if after_space:
        cut[1:n] = space[1:] & ~space[:-1] & (data[:-1] != 0x81)  # 0x81 ends the mark that stands for a space
    else:
        solid = ((data > 0x20) & (data < 0x7F)) | ((data > 0xC2) & (data != 0xE1) & (data != 0xE2) & (data != 0xE3))
        cut[: n - 1] = space[:-1] & solid[1:] if n else False
    cut[begins[begins < n]] = True
    cut[n] = False
    starts = np.flatnonzero(cut)
    first = np.searchsorted(starts, begins, "left")
    return starts, first


def flattened(ids: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after the other, and how many each text has."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum())), sizes


class SpanEncoder:
    """Looks up the ids of spans and asks `encode` for those not seen before.

    encode: from texts to all their ids and the number of ids of each.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.entry = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)  # of each entry in `ids`, and the end
        self.ids = np.zeros(0, np.int32)

    def entries(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, leading: np.ndarray | None = None) -> np.ndarray:
        """The entry of each span. Spans marked in `leading` are encoded with a space before them."""
        keys = span_hashes(data, starts, ends)
        if leading is not None:
            keys[leading] ^= np.uint64(0x9FB21C651E98DF25)
        distinct, at, back = np.unique(keys, return_index=True, return_inverse=True)
        place, known = self._find(distinct)
        if not known.all():
            if len(self.keys) + len(distinct) > MEMORY and len(self.keys):
                self._clear()
                known[:] = False
            raw, fresh = data.tobytes(), at[~known]
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[fresh].tolist(), ends[fresh].tolist())]
            if leading is not None:
                texts = [" " + t if front else t for t, front in zip(texts, leading[fresh].tolist())]
            self._add(distinct[~known], *self.encode(texts))
            place, _ = self._find(distinct)
        return self.entry[place][back]

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return place, self.keys[place] == keys

    def _add(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        entry = np.arange(len(keys)) + len(self.starts) - 1
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])
        place = np.searchsorted(self.keys, keys)
        self.keys, self.entry = np.insert(self.keys, place, keys), np.insert(self.entry, place, entry)

    def sizes(self, entries: np.ndarray) -> np.ndarray:
        return self.starts[entries + 1] - self.starts[entries]

    def joined(self, entries: np.ndarray) -> np.ndarray:
        """The ids of all entries, one after the other."""
        sizes = self.sizes(entries)
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[entries] - ends + sizes, sizes)
        return self.ids[at]


def totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of `values` from each first[i] up to first[i + 1]."""
    running = np.concatenate([[0], np.cumsum(values)])
    return running[first[1:]] - running[first[:-1]]

"""SentencePiece encoding by a streaming Viterbi pass, and decoding.

For a merge-ranked (BPE) model every prefix of a text has exactly one segmentation, and two
pieces may stand side by side exactly if merging their joint characters gives those two again.
So each position keeps one backpointer, to where its last piece starts. Any later piece starts
within the longest piece's length, so as soon as the paths from all those positions meet at one
boundary, everything before it is final: its ids are given out and its backpointers dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from weakref import proxy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.pieces import SpanEncoder, cuts_before_spaces, flattened
from growthlens.llm.tables import tidy
from growthlens.llm.words import slices

SPACE = "▁"


class PieceCodec:
    """Encodes and decodes with the pieces of one SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        table = SentencePieceProcessor(model_proto=model)
        size = table.get_piece_size()
        pieces = [table.id_to_piece(i) for i in range(size)]
        self.bytes_from = next(i for i in range(size) if table.is_byte(i))
        special = [table.is_byte(i) or table.is_control(i) or table.is_unknown(i) or table.is_unused(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.score = {p: table.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        # Every end of a piece, and whether it is a piece itself.
        self.tails = {p[i:]: False for p in self.ids for i in range(len(p))} | dict.fromkeys(self.ids, True)
        self.raw = [b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for b in range(256):
            self.raw[self.bytes_from + b] = bytes([b])
        own = proxy(self)  # a codec that refers to itself would stay in memory after its last use
        self.spans = SpanEncoder(lambda texts: flattened([list(own.stream(own._chunks(t.replace(" ", SPACE)))) for t in texts]))
        self._fits: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scoring neighbours merge until none can."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max((self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether the two pieces (or one, after an empty left) stay as they are side by side."""
        key = (left, right)
        if key not in self._fits:
            if len(self._fits) > 1_000_000:
                self._fits.clear()
            self._fits[key] = self.merged(left + right) == ([left, right] if left else [right])
        return self._fits[key]

    def _chunks(self, text: str) -> Iterator[str]:
        """The text in parts of a few times the longest piece, so that ids become final on the way."""
        size = 4 * self.longest
        return (text[i : i + size] for i in range(0, len(text), size))

    def stream(self, chunks: Iterable[str]) -> Iterator[int]:
        """Ids of a text given in chunks of any size, with white space already marked."""
        tails, fits = self.tails.get, self._fits.get
        window, last, due = "", [""], 2 * self.longest  # last[i]: the piece that ends at i
        for chunk in chunks:
            window += chunk
            for end in range(len(last), len(window) + 1):
                start = end - 1
                piece = window[start]
                whole = True  # a single character always stands for itself or for its bytes
                while start >= 0:
                    if whole:
                        left = last[start]
                        known = fits((left, piece))
                        if known or known is None and self.fits(left, piece):
                            last.append(piece)
                            break
                    start -= 1
                    piece = window[start:end]
                    whole = tails(piece)
                else:
                    raise ValueError(f"no piece of the model can end at {window[:end][-20:]!r}")
            if len(window) >= due:
                cut = self._meeting(last)
                if cut:
                    yield from self._ids_of(self._path(last, cut))
                    window, last = window[cut:], last[cut:]
                due = max(2 * self.longest, 2 * len(window))
        yield from self._ids_of(self._path(last, len(window)))

    def _meeting(self, last: list[str]) -> int:
        """The last boundary on the paths from every position where a later piece can start."""
        alive = set(range(max(0, len(last) - self.longest), len(last)))
        while len(alive) > 1:
            end = max(alive)
            alive.remove(end)
            alive.add(end - len(last[end]))
        return alive.pop()

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        pieces = []
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def _ids_of(self, pieces: list[str]) -> Iterator[int]:
        for piece in pieces:
            if piece in self.ids:
                yield self.ids[piece]
            else:
                yield from (self.bytes_from + b for b in piece.encode())

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text. Spans that no piece crosses are encoded once and remembered."""
        for _, data, begins in slices(texts, 1 << 20):
            starts, first = cuts_before_spaces(data, begins, after_space=True)
            leading = np.zeros(len(starts), bool)
            leading[first[:-1][np.diff(first) > 0]] = True
            entries = self.spans.entries(data, starts, np.append(starts[1:], len(data)), leading)
            ids = self.spans.joined(entries)
            ends = np.concatenate([[0], np.cumsum(self.spans.sizes(entries))])[first]
            for a, b in zip(ends[:-1], ends[1:]):
                yield ids[a:b]

    def decode(self, ids: np.ndarray) -> str:
        """The text of `ids`, without the space that encoding puts in front."""
        raw = self.raw
        return b"".join([raw[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


def codec(model: bytes) -> PieceCodec:
    """A codec for a model file's content."""
    return PieceCodec(model)


class _Model:
    """A model file's content to broadcast, and a worker's codec for it.

    A worker drops broadcast values that its next task doesn't use, and with them all that the codec remembers.
    """

    def __init__(self, content: bytes):
        self.content = content

    @cached_property
    def codec(self) -> PieceCodec:
        return codec(self.content)


def _encode(model):
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.value.codec
        for batch in batches:
            for row, data, begins in slices(batch["text"], 8 << 20):
                part = batch.slice(row, len(begins) - 1)
                ids = list(own.encode(part["text"]))
                same = [own.decode(i) == (t or "").replace(SPACE, " ") for i, t in zip(ids, part["text"].to_pylist())]
                sizes = np.array([len(i) for i in ids], np.int64)
                flat = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.concatenate(ids), pa.int32())
                )
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], flat, pa.array(sizes), pa.array(same)], ["doc_id", "token_ids", "n_tokens", "decodes"]
                )

    return run


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, token_ids, n_tokens, decodes) for every document.

    `model` is the content of a SentencePiece BPE model file. The ids are those that the model
    gives the whole text, without begin or end ids. `decodes` tells whether decoding them gives
    the text back (the mark U+2581 itself comes back as a space). A null or empty text has no
    ids. Repeated rows are encoded like any other; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_Model(model))
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _encode(shared), "doc_id long, token_ids array<int>, n_tokens long, decodes boolean"
    )

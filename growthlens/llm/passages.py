"""Repeated passages across documents, found by collinear chaining of shared word k-mers.

Seeds are a fixed choice of k-mers that any two texts with SEED_WORDS + SEED_STEP - 1 equal words
in a row have in common. Every seed is matched with one place only, in the first document that has
it, so a passage in a million documents gives a million matches. Matches of a document with one
earlier document are chained: places must rise in both, and gaps cost. Chains are then aligned
word by word and extended at both ends, which tolerates changed, lost and added words.

The first document with a seed may hold too little of a passage to count. So runs of LEAST_WORDS
words whose seeds are all shared, and that no passage found so far repeats word for word, are then
matched as a whole with the first document that has them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.llm.decontamination import longest_match
from growthlens.llm.tables import KeyFilter, arrow_rows, save, tidy
from growthlens.llm.words import mix, ngrams, run_hashes, words_of

SEED_WORDS = 6
SEED_STEP = 8
LEAST_WORDS = 50  # equal words of a passage
REACH = 64  # words by which a chain may grow at each end
GAP_COST = 0.02  # for each word between two chained matches, in either document
LEAST_SCORE = 1.0

_SEEDS = "seed long, doc_id long, place int, first boolean"
_CHAINS = "doc_id long, source_doc_id long, at array<int>, source_at array<int>, size array<int>"
_WORDS = "doc_id long, words array<int>, common array<int>"
_RUNS = "run long, doc_id long, place int"
_SPANS = "doc_id long, start_word int, end_word int, source_doc_id long, source_word int, matched int, same array<int>"


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def least_keys(keys: np.ndarray) -> np.ndarray:
    """The least key of every SEED_STEP neighbours."""
    n = max(0, len(keys) - SEED_STEP + 1)
    least = keys[:n].copy()
    for i in range(1, SEED_STEP):
        np.minimum(least, keys[i : i + n], out=least)
    return least


def chosen(keys: np.ndarray) -> np.ndarray:
    """Marks the least key of every SEED_STEP neighbours."""
    least = least_keys(keys)
    n = len(least)
    if not n:
        return np.ones(len(keys), bool)
    most = np.zeros(len(keys), keys.dtype)
    for i in range(SEED_STEP):
        np.maximum(most[i : i + n], least, out=most[i : i + n])
    return most == keys


def _seeds(shared: KeyFilter | None):
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["doc_id"])
            for row, words in words_of(batch["text"]):
                keys, first = ngrams(words, SEED_WORDS)
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                at = np.flatnonzero(chosen(keys) & (words.counts >= LEAST_WORDS)[owner])
                at = at[np.lexsort((at, keys[at], owner[at]))]
                new = np.ones(len(at), bool)
                new[1:] = (np.diff(keys[at]) != 0) | (np.diff(owner[at]) != 0)
                head = np.flatnonzero(new)
                turn = np.arange(len(at)) - np.repeat(head, np.diff(np.append(head, len(at))))
                # A seed that returns in a document also counts as its second, third ... turn, so
                # that copies of a text that repeats itself match place by place.
                later = np.flatnonzero(turn)
                seed = np.concatenate([keys[at], mix(keys[at[later]] + turn[later].astype(np.uint64))])
                at, first_turn = np.concatenate([at, at[later]]), np.concatenate([new, np.ones(len(later), bool)])
                if shared is not None:
                    keep = np.flatnonzero(shared.may_have(seed))
                    seed, at, first_turn = seed[keep], at[keep], first_turn[keep]
                place = (at - first[owner[at]]).astype(np.int32)
                yield arrow_rows(_schema(_SEEDS), seed=seed, doc_id=ids[row + owner[at]], place=place, first=first_turn)

    return run


def _anchors(at: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matches that overlap on one diagonal become one longer match: (place, source place, words)."""
    order = np.lexsort((at, source - at))
    at, source = at[order], source[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(source - at) != 0) | (np.diff(at) > SEED_WORDS)
    head = np.flatnonzero(new)
    size = at[np.append(head[1:], len(at)) - 1] - at[head] + SEED_WORDS
    at, source = at[head], source[head]
    order = np.lexsort((-source, at))
    return at[order], source[order], size[order]


def chains(at: np.ndarray, source: np.ndarray) -> Iterator[tuple[list[int], list[int], list[int]]]:
    """The best chains of matches between two documents, no two of them with the same matched words.

    The words between the matches of a chain stay free: a passage that moved can stand there.
    """
    at, source, size = (x.tolist() for x in _anchors(at, source))
    n = len(at)
    rank = {s: i + 1 for i, s in enumerate(sorted(set(source)))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(rank) + 1)  # Fenwick tree of prefix maxima
    score, before = [0.0] * n, [-1] * n
    for i in range(n):
        best, k = (-np.inf, -1), rank[source[i]] - 1
        while k:
            best = max(best, tree[k])
            k &= k - 1
        gain = best[0] - GAP_COST * (at[i] + source[i])
        score[i] = size[i] - SEED_WORDS + 1 + max(0.0, gain)
        before[i] = best[1] if gain > 0 else -1
        entry, k = (score[i] + GAP_COST * (at[i] + source[i] + 2 * size[i]), i), rank[source[i]]
        while k < len(tree):
            tree[k] = max(tree[k], entry)
            k += k & -k
    used = [False] * n
    taken = bytearray(max(map(int.__add__, at, size)))  # 1 for each word in a match of a better chain
    for i in sorted(range(n), key=lambda i: -score[i]):
        if score[i] < LEAST_SCORE:
            break
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        # Neighbouring passages can share a few words, so only matches with half their words taken go.
        chain = [i for i in reversed(chain) if 2 * taken.count(1, at[i], at[i] + size[i]) < size[i]]
        for i in chain:
            taken[at[i] : at[i] + size[i]] = b"\1" * size[i]
        if chain:
            yield [at[i] for i in chain], [source[i] for i in chain], [size[i] for i in chain]


def covering(at: np.ndarray, source: np.ndarray) -> Iterator[tuple[list[int], list[int], list[int]]]:
    """Matches of whole runs, by diagonal: as few as cover every word that is in one of them."""
    order = np.lexsort((at, source - at))
    at, shift = at[order], (source - at)[order]
    head = np.flatnonzero(np.append(True, (np.diff(shift) != 0) | (np.diff(at) > 1)))
    last = np.append(head[1:], len(at)) - 1
    kept: dict[int, list[tuple[int, int]]] = {}
    end, best = -1, None
    for begin, stop, by in [*sorted(zip(at[head].tolist(), (at[last] + LEAST_WORDS).tolist(), shift[head].tolist())), (np.inf, 0, 0)]:
        if best and begin > end:
            kept.setdefault(best[2], []).append(best[:2])
            end, best = best[1], None
        if stop > max(end, best[1] if best else -1):
            best = (begin, stop, by)
    for by, matches in kept.items():
        yield [a for a, _ in matches], [a + by for a, _ in matches], [b - a for a, b in matches]


@tidy
def _chain(batches: Iterator[pa.RecordBatch], link=chains) -> Iterator[pa.RecordBatch]:
    """Chains of every two documents; their matches stand together, possibly over several batches."""
    rest = np.zeros((4, 0), np.int64)

    def solve(rows: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(rows[0]) | np.diff(rows[1])) + 1
        found = []
        for a, b in zip([0, *cuts], [*cuts, rows.shape[1]]):
            found += [(int(rows[0, a]), int(rows[1, a]), *c) for c in link(rows[2, a:b], rows[3, a:b])]
        columns = zip(*found) if found else [[]] * 5
        return arrow_rows(_schema(_CHAINS), **dict(zip(_schema(_CHAINS).names, columns)))

    for batch in batches:
        rows = np.concatenate([rest, np.stack([np.asarray(c).astype(np.int64) for c in batch.columns])], axis=1)
        if not rows.shape[1]:
            continue
        last = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])
        rest = rows[:, last]
        if not last.all():
            yield solve(rows[:, ~last])
    if rest.shape[1]:
        yield solve(rest)


def _common(keys: np.ndarray, first: np.ndarray, counts: np.ndarray, shared: KeyFilter) -> pa.ListArray:
    """Where runs of LEAST_WORDS words begin that have only shared seeds: start, end, start, end ... by document."""
    other = np.concatenate([[0], np.cumsum(~shared.may_have(least_keys(keys)))])
    # Only seeds that the run's own words choose: others depend on what stands around it.
    size = LEAST_WORDS - SEED_WORDS - SEED_STEP + 2
    begins = np.zeros(len(keys), bool)
    n = max(0, len(other) - size)
    begins[:n] = other[size:] == other[:n]
    left = np.repeat(first[:-1] + counts, np.diff(first)) - np.arange(len(keys))
    edges = np.flatnonzero(np.diff(begins & (left >= LEAST_WORDS), prepend=False, append=False))
    owner = np.repeat(np.searchsorted(first, edges[::2], "right") - 1, 2)
    offsets = np.searchsorted(owner, np.arange(len(first)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(edges - first[owner], pa.int32()))


def _words(wanted: KeyFilter, shared: KeyFilter):
    """The word hashes of the wanted documents, 32 bits each, and where they may repeat whole runs."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["doc_id"])
            keep = np.flatnonzero(wanted.may_have(ids))
            for row, words in words_of(batch["text"].take(pa.array(keep))):
                lists = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.hashes.astype(np.uint32).view(np.int32)))
                common = _common(*ngrams(words, SEED_WORDS), words.counts, shared)
                yield arrow_rows(_schema(_WORDS), doc_id=ids[keep[row : row + len(lists)]], words=lists, common=common)

    return run


@tidy
def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs that begin in `common` but not in `same`."""
    for batch in batches:
        for r, doc in enumerate(batch["doc_id"].to_pylist()):
            words, common = (np.asarray(batch[c][r].values) for c in ("words", "common"))
            same = batch["same"][r].as_py() or []
            begins = np.zeros(len(words), bool)
            for a, b in zip(common[::2], common[1::2]):
                begins[a:b] = True
            for a, b in zip(same[::2], same[1::2]):
                begins[a:b] = False
            at = np.flatnonzero(begins)
            if len(at):
                run = run_hashes(words.view(np.uint32), at, LEAST_WORDS)
                yield arrow_rows(_schema(_RUNS), run=run, doc_id=np.full(len(at), doc), place=at.astype(np.int32))


def aligned(own: np.ndarray, source: np.ndarray, at: np.ndarray, source_at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which of the words `own` equal their counterpart in `source`, along a chain of matches.

    Between two matches, words are compared from both sides: along the diagonal of the match before
    up to the first difference, and along that of the match behind. Gaps of equal length lie on one
    diagonal and are compared throughout, as are the words before and after the chain.
    """
    equal = np.zeros(len(own), bool)

    def compare(a: int, b: int, shift: int, run: int = 0) -> None:
        a, b = max(a, 0, -shift), min(b, len(own), len(source) - shift)
        if a < b:
            same = own[a:b] == source[a + shift : b + shift]
            if run > 0:
                same &= np.logical_and.accumulate(same)
            elif run < 0:
                same &= np.logical_and.accumulate(same[::-1])[::-1]
            equal[a:b] |= same

    shift = source_at - at
    compare(0, int(at[0]), int(shift[0]))
    for i in range(len(at)):
        equal[at[i] : at[i] + size[i]] = True
        end = int(at[i] + size[i])
        if i + 1 == len(at):
            compare(end, len(own), int(shift[i]))
        elif shift[i] == shift[i + 1]:
            compare(end, int(at[i + 1]), int(shift[i]))
        else:
            compare(end, int(at[i + 1]), int(shift[i]), 1)
            compare(end, int(at[i + 1]), int(shift[i + 1]), -1)
    return equal


@tidy
def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        columns = [batch[c].to_pylist() for c in ("doc_id", "source_doc_id", "low", "source_low")]
        lists = [batch[c] for c in ("at", "source_at", "size", "own", "source")]
        for r, (doc, other, low, source_low) in enumerate(zip(*columns)):
            at, source_at, size, own, source = (np.asarray(c[r].values) for c in lists)
            at, source_at = at - low, source_at - source_low
            equal = aligned(own, source, at, source_at, size)
            edges = np.flatnonzero(np.diff(equal, prepend=False, append=False)).reshape(-1, 2)
            whole = edges[edges[:, 1] - edges[:, 0] >= LEAST_WORDS]
            todo = [(0, len(equal))]
            while todo:
                a, b = todo.pop()
                match = longest_match(equal[a:b])
                if match and match[2] >= LEAST_WORDS:
                    begin, end = a + match[0], a + match[1]
                    near = int(np.abs(at - begin).argmin())
                    same = low + whole[(whole[:, 0] >= begin) & (whole[:, 1] <= end)] + [0, 1 - LEAST_WORDS]
                    source_word = max(0, source_low + begin + int(source_at[near] - at[near]))
                    found.append((doc, low + begin, low + end, other, source_word, match[2], same.ravel()))
                    todo += [(a, begin), (end, b)]
        columns = zip(*found) if found else [[]] * 7
        yield arrow_rows(_schema(_SPANS), **dict(zip(_schema(_SPANS).names, columns)))


def _linked(matches: DataFrame, link, name: str) -> DataFrame:
    """Chains of the matches (doc_id, source_doc_id, place, source_place)."""
    matches = matches.select("doc_id", "source_doc_id", "place", "source_place").repartition("doc_id")
    return save(matches.sortWithinPartitions("doc_id", "source_doc_id", "place").mapInArrow(partial(_chain, link=link), _CHAINS), name)


def _compared(found: DataFrame, words: DataFrame) -> DataFrame:
    """The passages along chains."""

    def stretch(places: str, low: str) -> Column:
        """The words that a chain covers, and REACH more at each end."""
        size = F.element_at(places, -1) + F.element_at("size", -1) + REACH - F.col(low)
        return F.slice("words", F.col(low) + 1, size)

    words = words.select("doc_id", "words")
    found = found.withColumn("low", F.greatest(F.element_at("at", 1) - REACH, F.lit(0)))
    found = found.withColumn("source_low", F.greatest(F.element_at("source_at", 1) - REACH, F.lit(0)))
    found = found.join(words.withColumnRenamed("doc_id", "source_doc_id"), "source_doc_id").withColumn("source", stretch("source_at", "source_low")).drop("words")
    found = found.join(words, "doc_id").withColumn("own", stretch("at", "low")).drop("words")
    return found.mapInArrow(_align, _SPANS)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, start_word, end_word, source_doc_id, source_word, matched) for each repeated passage.

    A passage of doc_id repeats one of source_doc_id, a smaller id, in at least LEAST_WORDS equal
    words and at least four fifths of its words (A-Z lower-cased). Every run of LEAST_WORDS words that
    an earlier document has lies in reported passages. A changed passage without such a run is missed
    if still earlier documents have each of its seeds, but too little of the passage. One without
    SEED_WORDS equal words in a row, such as a form filled in at every sixth word, is never found;
    with fewer than SEED_WORDS + SEED_STEP - 1 in a row anywhere, it may be missed. The first document with a passage
    is not reported for it. Passages of one document may overlap if they repeat different
    documents or places. Null and short texts have none. doc_id must be unique and not null; other columns
    are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    spread = texts.mapInArrow(_seeds(None), _SEEDS).groupBy("seed").agg(F.min("doc_id").alias("source_doc_id"), F.max("doc_id").alias("last"))
    owners = save(spread.where("source_doc_id != last").select("seed", "source_doc_id"), "shared_seeds")
    shared = KeyFilter(owners, "seed")
    seeds = save(texts.mapInArrow(_seeds(shared), _SEEDS), "seeds")
    sources = seeds.where("first").join(owners, "seed").where("doc_id = source_doc_id")
    sources = sources.select("seed", "source_doc_id", F.col("place").alias("source_place"))
    found = _linked(seeds.join(sources, "seed").where("doc_id > source_doc_id"), chains, "chains")

    wanted = KeyFilter(found.select(F.explode(F.array("doc_id", "source_doc_id")).alias("doc_id")).distinct(), "doc_id")
    words = save(texts.mapInArrow(_words(wanted, shared), _WORDS), "chained_words")
    spans = save(_compared(found, words), "chained_passages")

    same = spans.where("size(same) > 0").groupBy("doc_id").agg(F.flatten(F.collect_list("same")).alias("same"))
    runs = save(words.where("size(common) > 0").join(same, "doc_id", "left").mapInArrow(_runs, _RUNS), "runs")
    firsts = runs.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("source"), F.max("doc_id").alias("last")).where("last > source.doc_id")
    firsts = firsts.select("run", F.col("source.doc_id").alias("source_doc_id"), F.col("source.place").alias("source_place"))
    found = _linked(runs.join(firsts, "run").where("doc_id > source_doc_id"), covering, "run_chains")
    return spans.union(_compared(found, words)).drop("same")


@tidy
def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        at, spans = batch.schema.get_field_index("text"), batch["_spans"]
        marked = np.flatnonzero(np.asarray(spans.is_valid()))
        for row, words in words_of(batch["text"].take(pa.array(marked))):
            for i in range(len(words.first) - 1):
                r = int(marked[row + i])
                gone = np.zeros(int(words.counts[i]) + 1, np.int32)
                for span in spans[r].as_py():
                    gone[span["start_word"]] += 1
                    gone[span["end_word"]] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                if gone.any():
                    edge = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                    own = slice(words.first[i], words.first[i + 1])
                    starts, ends = words.starts[own][edge[::2]], words.ends[own][edge[1::2] - 1]
                    keep = zip([words.begins[i], *ends], [*starts, words.begins[i + 1]])
                    texts[r] = b"".join(words.data[a:b].tobytes() for a, b in keep).decode("utf-8", "replace").strip()
        columns = batch.columns
        columns[at] = pa.array(texts, batch["text"].type)
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names).drop_columns("_spans")


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with the given word spans (doc_id, start_word, end_word) cut out of their texts.

    All columns and all rows stay, also where nothing of a text is left. A text that loses words
    also loses white space at its ends.
    """
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "end_word")).alias("_spans"))
    return documents.join(spans, "doc_id", "left").select(*documents.columns, "_spans").mapInArrow(_cut, documents.schema)

"""N-gram Jaccard join by vertical partitioning, reported as groups of linked documents.

All n-grams have one global order: ordinary ones by hash, then the most frequent ones, rarest
first. The order is cut into fragments. Two texts that are similar enough must share an n-gram
at the front of their sets in this order, which gives the candidate pairs; for each candidate
pair the overlap is counted in every fragment on its own and summed.

Documents with equal n-gram sets are one node. Groups need no pair of each two members: in a
bucket of nodes that share a front n-gram, one node is compared with all others, which usually
joins most of them. Only in buckets that still hold several groups are the others compared too,
between groups; large buckets go through it in blocks that give out just the pairs whose signatures
allow a link. The groups are therefore exactly those that all links give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.components import components
from growthlens.llm.tables import KeyFilter, arrow_rows, discard, save, tidy
from growthlens.llm.words import mix, ngram_sets

# The frequent n-grams that are put last. Their number bounds what every task holds; it has no
# influence on the result, since any fixed order of the n-grams gives the same links.
FREQUENT = 1 << 17
FREQUENT_FROM = 16
FRAGMENTS = 4
SIGNATURE_BITS = 2048
# A bucket with more members is compared in blocks of about BLOCK members, a smaller one pair by pair.
SMALL_BUCKET = 16
BLOCK = 1024

_SETS = "doc_id long, n long, class long, signature array<long>, gram long, seen long"
_FRONT = "gram long, class long"
_PARTS = "doc_id long, fragment int, grams array<long>"


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def _class(grams: np.ndarray) -> int:
    """One key for equal sets."""
    return int(mix(grams + np.uint64(len(grams))).sum(dtype=np.uint64).view(np.int64)) if len(grams) else 0


def _signature(grams: np.ndarray) -> np.ndarray:
    """For each of a number of slots, whether an odd number of n-grams falls into it.

    Every n-gram that only one of two sets has changes one bit, so the sets differ in at least as
    many n-grams as their signatures do in bits. Large sets have SIGNATURE_BITS slots twice, four times
    and so on; their halves, combined by XOR, are the signature with half the slots.
    """
    slots = SIGNATURE_BITS
    while slots < 2 * len(grams):
        slots *= 2
    odd = np.bincount((grams >> np.uint64(8)).astype(np.int64) % slots, minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _describe(size: int):
    """Per document the size, key and signature of its set; per batch the n-grams that many documents share."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow(_SETS)
        for batch in batches:
            sets = list(ngram_sets(batch["text"], size))
            n, none = len(sets), pa.nulls(len(sets), pa.int64())
            yield arrow_rows(schema, doc_id=batch["doc_id"], n=[len(s) for s in sets],
                             **{"class": [_class(s) for s in sets]}, signature=[_signature(s) for s in sets], gram=none, seen=none)
            if not n:
                continue
            grams = np.sort(np.concatenate(sets))
            first = np.flatnonzero(np.concatenate([[len(grams) > 0], grams[1:] != grams[:-1]])[: len(grams)])
            seen = np.diff(np.append(first, len(grams)))
            often = seen >= FREQUENT_FROM // 4
            none = pa.nulls(int(often.sum()), pa.int64())
            yield arrow_rows(schema, doc_id=none, n=none, **{"class": none}, signature=pa.nulls(len(none), pa.list_(pa.int64())), gram=grams[first[often]], seen=seen[often])

    return run


class _Order:
    """The global order of n-grams."""

    def __init__(self, frequent: np.ndarray):
        """frequent: n-grams, rarest first."""
        self.rank = np.argsort(frequent)
        self.grams = frequent[self.rank]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.grams & np.uint64((1 << 20) - 1)] = True

    def front(self, grams: np.ndarray, length: int) -> np.ndarray:
        """The first `length` of a set, given ascending."""
        late = self.maybe[grams & np.uint64((1 << 20) - 1)]
        at = np.flatnonzero(late)
        place = np.minimum(np.searchsorted(self.grams, grams[at]), max(0, len(self.grams) - 1))
        known = self.grams[place] == grams[at] if len(self.grams) else np.zeros(len(at), bool)
        late[at] = known
        early = grams[~late][:length]
        if len(early) == length:
            return early
        order = np.argsort(self.rank[place[known]])
        return np.concatenate([early, grams[at[known]][order][: length - len(early)]])


def _fronts(size: int, percent: int, order, shared: KeyFilter | None):
    """(n-gram, set key) for the front of every set, only `shared` n-grams if given."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, ranks = _arrow(_FRONT), order.value
        for batch in batches:
            keys, fronts = [], []
            for s in ngram_sets(batch["text"], size):
                if len(s):
                    fronts.append(ranks.front(s, len(s) + (-percent * len(s)) // 100 + 1))
                    keys.append(_class(s))
            if not keys:
                continue
            grams = np.concatenate(fronts)
            owner = np.repeat(np.array(keys, np.int64), [len(f) for f in fronts])
            if shared is not None:
                keep = shared.may_have(grams)
                grams, owner = grams[keep], owner[keep]
            yield arrow_rows(schema, gram=grams, **{"class": owner})

    return run


def _parts(size: int, wanted: KeyFilter):
    """Sets of the wanted documents, cut at fixed places of the global order."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow(_PARTS)
        for batch in batches:
            ids = np.asarray(batch["doc_id"])
            keep = np.flatnonzero(wanted.may_have(ids))
            if not len(keep):
                continue
            sets = list(ngram_sets(batch["text"].take(pa.array(keep)), size))
            cuts = [np.searchsorted(s >> np.uint64(62), np.arange(FRAGMENTS + 1)) for s in sets]
            offsets = np.concatenate([[0], np.cumsum([np.diff(c) for c in cuts])])
            yield arrow_rows(
                schema,
                doc_id=np.repeat(ids[keep], FRAGMENTS),
                fragment=np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(sets)),
                grams=pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(sets).view(np.int64))),
            )

    return run


def _linked(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough: overlaps by fragment, summed."""
    left = parts.select(F.col("doc_id").alias("a"), "fragment", F.col("grams").alias("left"))
    right = parts.select(F.col("doc_id").alias("b"), "fragment", F.col("grams").alias("right"))
    return (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("total"), F.size(F.array_intersect("left", "right")).alias("part"))
        .groupBy("a", "b", "total")
        .agg(F.sum("part").alias("overlap"))
        .where(F.col("overlap") * (100 + percent) >= F.col("total") * percent)
        .select("a", "b")
    )


def _compare(texts: DataFrame, signatures: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """The links among candidate pairs (a, b) of documents with n_a and n_b n-grams.

    Sizes and signatures (doc_id, signature) show for most pairs that they cannot link; the sets
    themselves are compared for the others.
    """
    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    pairs = candidates.where(fits).select("a", "b", "n_a", "n_b").distinct()
    for side in "ab":
        pairs = pairs.join(signatures.select(F.col("doc_id").alias(side), F.col("signature").alias(f"signature_{side}")), side)
    # Sizes that fit each other are at most one doubling of the slots apart.
    width = F.least(F.size("signature_a"), F.size("signature_b"))
    halved = lambda s: F.when(F.size(s) > width, F.zip_with(F.slice(s, 1, width), F.slice(s, width + 1, width), lambda x, y: x.bitwiseXOR(y)))
    even = [F.coalesce(halved(f"signature_{side}"), f"signature_{side}") for side in "ab"]
    bits = F.zip_with(*even, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    pairs = pairs.where(differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))
    pairs = save(pairs.select("a", "b", "n_a", "n_b"), "ngram_pairs")
    wanted = KeyFilter(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id")
    parts = save(texts.mapInArrow(_parts(size, wanted), _PARTS), "ngram_parts")
    links = save(_linked(pairs, parts, percent), "ngram_links")
    discard(parts)
    return links


def _undecided(spokes: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is left to compare: pairs of small buckets, and the rows (gram, left, right, node, group) of large ones.

    Buckets lose the node that was compared with all others, and go when one group holds all the
    rest. A large bucket is dealt into blocks, and every two blocks are compared on their own.
    """
    group = F.coalesce("component", "node").alias("group")
    rest = spokes.select("gram", F.col("a").alias("node"), F.col("n_a").alias("n")).join(groups, "node", "left").select("gram", "node", "n", group)
    count = rest.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("members"))
    rest = save(rest.join(count.where("low != high").select("gram", "members"), "gram"), "ngram_buckets")
    small = rest.where(F.col("members") <= SMALL_BUCKET)
    other = small.select("gram", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("group").alias("other"))
    pairs = small.withColumnsRenamed({"node": "a", "n": "n_a"}).join(other, "gram").where("a > b AND group != other")
    blocks = F.ceil(F.col("members") / BLOCK)
    large = rest.where(F.col("members") > SMALL_BUCKET).withColumn("own", F.pmod(F.xxhash64("node"), blocks))
    large = large.withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return pairs, large.select("gram", F.least("own", "with").alias("left"), F.greatest("own", "with").alias("right"), "node", "n", "group")


def _near(percent: int):
    """Pairs of a block in different groups whose signatures allow a link."""

    def run(rows: pa.Table) -> pa.Table:
        nodes, size, group = (rows[c].to_numpy() for c in ("node", "n", "group"))
        words = SIGNATURE_BITS // 64
        short = [np.bitwise_xor.reduce(s.values.to_numpy().reshape(-1, words)) for s in rows["signature"]]
        bits = np.unpackbits(np.array(short).view(np.uint8).reshape(len(nodes), -1), axis=1)
        signs = bits.astype(np.float32) * 2 - 1
        found = []
        for low in range(0, len(nodes), BLOCK):
            own = slice(low, low + BLOCK)
            differ = (SIGNATURE_BITS - signs[own] @ signs.T) / 2
            near = differ * (100 + percent) <= (size[own, None] + size) * (100 - percent)
            i, j = np.nonzero(near & (group[own, None] != group) & (nodes[own, None] > nodes))
            found.append(np.stack([nodes[own][i], nodes[j], size[own][i], size[j]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["a", "b", "n_a", "n_b"])

    return run


def similar_groups(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents link when their sets of `size`-word runs have an intersection of at least
    `percent` hundredths of their union; component_id is the smallest doc_id that links reach.
    Words are lower-cased in A-Z. A text with fewer words has one run, all its words. A null
    text or one without words has n_shingles 0 and stays alone. doc_id must be unique and not
    null; other columns are ignored. An empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    # Frequent n-grams are told by their number in a batch, so these are larger.
    described = save(texts.mapInArrow(_describe(size), _SETS), "ngram_sets", batch_bytes=64 << 20)
    sets = described.where("doc_id IS NOT NULL").select("doc_id", "n", "class")
    signatures = described.where("n > 0").select("doc_id", "signature")
    often = described.where("gram IS NOT NULL").groupBy("gram").agg(F.sum("seen").alias("seen"))
    top = often.where(F.col("seen") >= FREQUENT_FROM).orderBy(F.desc("seen"), "gram").limit(FREQUENT).toArrow()
    order = spark.sparkContext.broadcast(_Order(top["gram"].to_numpy()[::-1].view(np.uint64)))

    ends = texts.mapInArrow(_fronts(size, percent, order, None), _FRONT)
    spread = ends.groupBy("gram").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    shared = KeyFilter(save(spread.where("low != high").select("gram"), "shared_ngrams"), "gram")
    nodes = save(sets.where("n > 0").groupBy("class", "n").agg(F.min("doc_id").alias("node")), "ngram_classes")
    bucket = save(
        texts.mapInArrow(_fronts(size, percent, order, shared), _FRONT).distinct().join(nodes, "class").select("gram", "node", "n"),
        "ngram_buckets",
    )

    hubs = bucket.groupBy("gram").agg(F.min("node").alias("b"), F.min_by("n", "node").alias("n_b"))
    spokes = bucket.join(hubs, "gram").where("node != b").withColumnsRenamed({"node": "a", "n": "n_a"})
    links = _compare(texts, signatures, spokes, size, percent)
    pairs, large = _undecided(spokes, save(components(links, "a", "b"), "ngram_groups"))
    large = large.join(signatures.withColumnRenamed("doc_id", "node"), "node").groupBy("gram", "left", "right")
    pairs = pairs.select("a", "b", "n_a", "n_b").union(large.applyInArrow(_near(percent), "a long, b long, n_a long, n_b long"))
    links = links.union(_compare(texts, signatures, pairs, size, percent))
    groups = save(components(links, "a", "b"), "ngram_groups")
    return (
        sets.join(nodes, ["class", "n"], "left")
        .join(groups, "node", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node", "doc_id").alias("component_id"))
    )

"""The training-data operators on small rows made up for these tests, against plain statements of their rules."""

from __future__ import annotations

import gc
import itertools
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from growthlens.llm import decontamination, huffman, jaccard_join, language, neighbours, passages, quality, sharding, token_counts, token_files
from growthlens.llm.samples import labelled_sample
from growthlens.llm.sentencepiece import PieceCodec, codec, encode_pieces
from growthlens.llm.tables import save, tidy

RNG = random.Random(4)
WORDS = ["".join(RNG.choice("abcdefghijklmnop") for _ in range(RNG.randint(2, 7))) for _ in range(900)]
ODD = [None, "", " \n\t ", "x", "Two words", "é ñ 日本 😀", "a  b   c", "same same same same same same same", "x<|endoftext|>y"]


def prose(n: int, seed: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def table(spark, texts):
    # `class`, `node` and `seed` clash with names that the operators use themselves.
    return spark.createDataFrame([(i, t, 1, 2, 3) for i, t in enumerate(texts)], "doc_id long, text string, class int, node int, seed int").repartition(3)


@pytest.fixture(scope="module")
def texts():
    base = prose(120, 1)
    near = []
    for i in range(70):
        own = list(base)
        for _ in range(i % 6):
            own[RNG.randrange(120)] = "changed"
        near.append(" ".join(own))
    long = " ".join(prose(30_000, 2))
    return ODD + ODD[:4] + near + near[:5] + [long] + [" ".join(prose(80, 10 + i)) for i in range(30)]


def test_similar_groups_equal_those_of_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {tuple(r) for r in jaccard_join.similar_groups(table(spark, texts)).collect()}
    assert got == {(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_shards_hold_near_equal_bytes_and_whole_groups(spark, texts):
    rows = sharding.shard_by_size(table(spark, [t for t in texts if not t or len(t) < 5000]), 4).collect()
    load = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(load) - min(load) <= max(r["size"] for r in rows) * 2
    for s in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert len({(r["text_crc32"], r["size"]) for r in rows}) == len({(r["text_crc32"], r["size"], r["shard"]) for r in rows})


def test_token_counts_equal_the_library_and_are_cached(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    want = {(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    for _ in range(2):
        got = token_counts.count_tokens(table(spark, texts), file, str(tmp_path / "cache"))
        assert {tuple(r)[:3] for r in got.collect()} == want
    assert spark.read.parquet(str(tmp_path / "cache")).count() == len({t or "" for t in texts})


def test_pieces_equal_the_library_and_decode(spark, texts):
    from sentencepiece import SentencePieceProcessor

    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    table_ids = SentencePieceProcessor(model_proto=model)
    rows = encode_pieces(table(spark, texts), model).collect()
    assert {r["doc_id"]: r["token_ids"] for r in rows} == {i: table_ids.encode(t or "") for i, t in enumerate(texts)}
    assert all(r["decodes"] for r in rows)
    unbroken = "▁" + "aab" * 400  # no space: ids are committed while the text still comes in
    assert list(codec(model).stream(iter(unbroken))) == table_ids.encode(unbroken[1:])


def test_pieces_of_a_long_text_without_spaces_become_final_on_the_way(monkeypatch):
    from sentencepiece import SentencePieceProcessor

    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    own, held, text = PieceCodec(model), [], "".join(prose(5000, 300))
    monkeypatch.setattr(own, "_path", lambda last, end: held.append(len(last)) or PieceCodec._path(last, end))
    assert [i.tolist() for i in own.encode(pa.array([text]))] == [SentencePieceProcessor(model_proto=model).encode(text)]
    assert max(held) < 20 * own.longest < len(text)


def test_workers_forget_a_codec_that_their_next_task_does_not_use(spark, texts):
    def codecs(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(type(o).__name__ == "PieceCodec" for o in gc.get_objects())]})

    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    encode_pieces(table(spark, texts), model).collect()
    assert {r["n"] for r in spark.range(0, 64, 1, 16).mapInArrow(codecs, "n long").collect()} == {0}


def test_a_task_gives_unused_arrow_memory_back():
    def anonymous() -> int:
        lines = Path("/proc/self/smaps_rollup").read_text().splitlines()
        return next(int(line.split()[1]) for line in lines if line.startswith("Pss_Anon")) >> 10

    @tidy
    def run(batches):
        for batch in batches:
            parts = [pa.concat_arrays([batch["text"], batch["text"]]) for _ in range(400)]
            yield batch.slice(0, len(parts) // 400)

    before = anonymous()
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 1000] * 150})
    assert sum(map(len, run(iter([batch] * 2)))) == 2
    assert anonymous() - before < 40


def test_saving_passes_long_texts_on_in_small_batches(spark):
    long = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("word "), 200_000).alias("text"))
    sizes = save(long.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches), "n long"), "sizes")
    n = [r["n"] for r in sizes.collect()]
    assert sum(n) == 40 and max(n) <= 10


def test_token_files_round_trip(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    token_files.write_token_files(table(spark, texts), str(tmp_path / "ids"), file, 2)
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    assert [r["token_ids"] for r in got] == want
    assert [r["start"] for r in got] == [0, *itertools.accumulate(map(len, want))][:-1]
    index = token_files.token_file_index(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    assert [r["ids_crc32"] for r in index] == [zlib.crc32(np.array(w, "<u4").tobytes()) for w in want]


def test_huffman_codes_are_complete_and_limited():
    lengths = huffman.code_lengths(np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144]), longest=6)
    assert lengths[0] == 0 and lengths.max() == 6
    assert (2.0 ** -lengths[1:]).sum() == 1


def test_masks_find_any_two_substitutions_in_thirteen_words():
    masks = [[i for i, c in enumerate(m) if c == "1"] for m in decontamination.MASKS]
    for changed in itertools.combinations(range(13), 2):
        assert any(not {o + i for i in m} & {*changed} for m in masks for o in range(13 - m[-1]))


def test_leaks_tolerate_substitutions(spark):
    item = prose(30, 50)
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    docs = [" ".join(prose(40, 51) + p + prose(40, 52)) for p in (item, changed, [])] + [None, "", "short"]
    benchmark = spark.createDataFrame([(7, " ".join(item).upper()), (8, " ".join(item).upper()), (9, None), (10, "short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): (r["start_word"], r["end_word"]) for r in decontamination.find_leaks(table(spark, docs), benchmark).collect()}
    assert got.keys() == {(0, 7), (1, 7)} and got[0, 7] == (40, 70)


def test_passages_are_cut_from_all_but_the_first_document(spark):
    passage = prose(70, 60)
    fuzzy = passage[:30] + ["new"] + passage[31:50] + passage[52:]
    docs = [" ".join(prose(60, 61 + i) + p + prose(60, 80 + i)) for i, p in enumerate((passage, passage, fuzzy, []))] + [None, "", "short"]
    documents = table(spark, docs)
    found = passages.repeated_passages(documents)
    got = {r["doc_id"]: r for r in found.collect()}
    assert got.keys() == {1, 2} and (got[1]["start_word"], got[1]["end_word"], got[1]["source_doc_id"]) == (60, 130, 0)
    cut = {r["doc_id"]: r["text"] for r in passages.without_passages(documents, found).collect()}
    assert cut[1].split() == prose(60, 62) + prose(60, 81)
    assert all(cut[i] == docs[i] for i in (0, 3, 4, 5, 6))


def test_passages_in_another_order_are_all_found(spark):
    x, y, z = prose(100, 200), prose(100, 201), prose(60, 202)
    z_changed = z[:30] + ["new"] + z[31:]
    docs = [" ".join(p) for p in (x + y + z, x + z + y, x + z_changed + y)]
    found = passages.repeated_passages(table(spark, docs)).where("source_doc_id = 0").collect()
    got = {(r["doc_id"], r["start_word"], r["end_word"], r["source_word"]) for r in found}
    assert got == {(i, *span) for i in (1, 2) for span in ((0, 100, 0), (100, 160, 200), (160, 260, 100))}


def test_passages_are_found_when_earlier_documents_quote_only_parts(spark):
    base, docs = prose(300, 210), []
    for size in (45, 80):  # the short quotes come first and are too short to count themselves
        docs += [base[a : a + size] + prose(10, 220 + a) for a in range(0, 221, 20)]
    docs += [["same"] * 60, ["same"] * 300]
    want, seen = set(), set()
    for i, doc in enumerate(docs):
        runs = [tuple(doc[a : a + 50]) for a in range(len(doc) - 49)]
        want |= {(i, a + k) for a, run in enumerate(runs) if run in seen for k in range(50)}
        seen |= set(runs)
    found = passages.repeated_passages(table(spark, [" ".join(d) for d in docs])).collect()
    assert want and want == {(r["doc_id"], k) for r in found for k in range(r["start_word"], r["end_word"])}


def test_neighbours_equal_brute_force_on_few_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.normal(size=(300, 8))] + [[1.0] * 8] * 40
    bad = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8]
    rows = list(enumerate(vectors + bad))
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", 5).collect()
    exact = np.array(vectors, np.float32).astype(float)
    hits = 0
    for q in range(0, 340, 20):
        order = sorted((-float(np.sum(v * exact[q])), i) for i, v in enumerate(exact) if i != q)[:5]
        own = sorted((r["rank"], r["vec_id"]) for r in got if r["query_id"] == q)
        assert len(own) == 5
        hits += len({i for _, i in order} & {i for _, i in own})
    assert hits >= 0.9 * 85


def test_classifiers_learn_and_accept_odd_rows(spark):
    docs = [" ".join(prose(60, 100 + i)) + (" ### !!" * 30 if i % 3 == 0 else "") for i in range(150)] + ODD
    documents = table(spark, docs)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 100)] + [(5000, None)], "doc_id long, label int")
    scores = {r["doc_id"]: r["quality_score"] for r in quality.score_quality(documents, quality.fit_quality(documents, labels)).collect()}
    assert len(scores) == len(docs) and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(100, 150) if i % 3) > max(scores[i] for i in range(100, 150) if i % 3 == 0)
    tongues = {"en": "the cat and the other thing were there with them", "de": "der hund und die katze sind nicht auf dem haus"}
    rows = [(i, text, lang) for i, (lang, text) in enumerate(tongues.items())] + [(2, None, None), (3, "123 !", "en"), (4, "the other cat", None)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(sample, language.fit_languages(sample)).collect()}
    assert got == {0: "en", 1: "de", 2: "und", 3: "und", 4: "en"}


def test_empty_tables_give_no_rows(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(empty, str(tmp_path / "ids"), file, 2)
    results = [
        jaccard_join.similar_groups(empty), sharding.shard_by_size(empty, 3), passages.repeated_passages(empty),
        decontamination.find_leaks(empty, spark.createDataFrame([], "item_id long, text string")),
        language.identify_languages(empty, language.fit_languages(empty)),
        neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true"),
        token_files.token_file_index(spark, str(tmp_path / "ids")),
        token_counts.count_tokens(empty, file, str(tmp_path / "cache")),
    ]
    assert all(r.count() == 0 for r in results)
    assert not len(list(codec(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()).encode(pa.array([], pa.string()))))


def test_samples_take_the_first_hashes_of_each_label(spark):
    rows = spark.range(6000).selectExpr("id AS doc_id", "CASE WHEN id % 100 = 0 THEN 'rare' WHEN id % 7 > 0 THEN 'often' END AS label")
    got = {(r.doc_id, r.label) for r in labelled_sample(rows.select("doc_id"), rows, "label", 200, 1000).collect()}
    want = set()
    for label in ("rare", "often"):
        hashed = rows.where(F.col("label") == label).select(F.xxhash64("doc_id").alias("h"), "doc_id").collect()
        want |= {(r.doc_id, label) for r in sorted(hashed)[:200]}
    assert got == want

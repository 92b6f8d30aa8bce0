"""Saved text artifacts: model completions, ad-copy block files and keyed insight documents.

Each document is one row, and everything that splits or resolves it (lines, blocks, keys)
is done with array expressions inside that row. Work per row is bounded by the row's own
size, and nothing is shuffled except the few keyed aggregations over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.json_text import json_kind, numbers_as_text, parse, with_marked_values, without_strings
from growthlens.functions.numeric import WS_CLASS, cap_rating, compact_number, num, num_or, strip_ws
from growthlens.functions.text import extract_bullets

BLOCK_MARK = "=== Category:"
BLOCK_END = "==="
COPY_LABELS: tuple[str, ...] = ("headlines", "meta", "pdp")

# Fields of one saved insight entry, in the order they are reported as present.
INSIGHT_FIELDS: tuple[str, ...] = ("insights", "confidence", "category", "rating", "reviews", "installs", "price")
INSIGHT_SCHEMA = (
    "insights array<string>, confidence string, category string, rating string, reviews string, "
    "installs string, price string"
)
UNKNOWN_CATEGORY = "Unknown"
NULL_CATEGORY = "None"


# --- completions ---------------------------------------------------------------------


def completion_bullets(completions: DataFrame) -> DataFrame:
    """Each completion parsed into at most nine clean bullet lines."""
    bullets = extract_bullets("completion")
    return completions.select("request_id", "app", bullets.alias("bullets")).withColumn(
        "n_bullets", F.size("bullets").cast("int")
    )


def latest_completion(completions: DataFrame) -> DataFrame:
    """Per app, the newest successful completion (finished_at, then request_id) and its bullets.

    `attempts` counts every request for the app, failed ones included. The grouped
    `max_by` is pre-aggregated per map task, so an app retried very often stays cheap.
    """
    ok = F.col("error").isNull() & F.col("completion").isNotNull()
    per_app = (
        completions.where(F.col("app").isNotNull())
        .groupBy("app")
        .agg(
            F.max_by(
                F.when(ok, F.struct("request_id", "finished_at", "completion", "score")),
                F.when(ok, F.struct("finished_at", "request_id")),
            ).alias("c"),
            F.count(F.lit(1)).cast("bigint").alias("attempts"),
        )
        .where(F.col("c").isNotNull())
    )
    return per_app.select(
        "app",
        F.col("c.request_id").alias("request_id"),
        F.col("c.finished_at").alias("finished_at"),
        extract_bullets(F.col("c.completion")).alias("bullets"),
        F.col("c.score").alias("score"),
        "attempts",
    )


# --- creative block files ------------------------------------------------------------


def _pieces(text: Column) -> Column:
    parts = F.split(F.coalesce(text, F.lit("")), BLOCK_MARK, -1)
    return F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))


def _split_block(piece: Column) -> Column:
    parts = F.split(piece, BLOCK_END, -1)
    return F.struct(
        strip_ws(F.get(parts, 0)).alias("category"),
        strip_ws(F.coalesce(F.get(parts, 1), F.lit(""))).alias("body"),
    )


def creative_blocks(drafts: DataFrame) -> DataFrame:
    """One row per '=== Category: X ===' block of each saved ad-copy file."""
    blocks = F.transform(_pieces(F.col("text")), _split_block)
    return drafts.select("draft_id", F.posexplode(blocks).alias("pos", "b")).select(
        "draft_id", (F.col("pos") + 1).cast("int").alias("block_no"), "b.category", "b.body"
    )


def _labelled(lines: Column, label: str) -> Column:
    prefix = f"{label}:"
    hits = F.filter(lines, lambda l: F.lower(l).startswith(prefix))
    last = F.try_element_at(hits, F.lit(-1))
    return F.coalesce(strip_ws(F.substring(last, len(prefix) + 1, 1 << 30)), F.lit(""))


def parse_labelled(blocks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Headlines, meta and product-page text from 'label:' lines; the last match wins."""
    lines = F.filter(F.transform(F.split(F.col("body"), "\n", -1), strip_ws), lambda l: l != "")
    return blocks.select(
        "draft_id", "block_no", "category", *[_labelled(lines, lab).alias(lab) for lab in COPY_LABELS], *keep
    )


def topic(category: Column) -> Column:
    """What categories are compared by: their text without outer white space and case."""
    return F.lower(strip_ws(category))


def _marked_text(value: Column) -> Column:
    """A JSON text member; members of another type are missing."""
    return F.when(value.startswith("s"), F.substring(value, F.lit(2), F.length(value)))


def written_copy(drafts: DataFrame) -> DataFrame:
    """Every saved block as ad copy: topic, headlines, meta, pdp, its body, and whether it meets the brief.

    A body that is a JSON object is read by its members, any other by its labelled lines, where headlines
    stand in double quotes. The brief asks for headlines of 1 to 12 words, a meta description of at most
    160 characters and a product-page text.
    """
    blocks = parse_labelled(creative_blocks(drafts), keep=("body",))
    quoted = F.split("headlines", '"', -1)
    between = F.filter(quoted, lambda x, i: (i % 2 == 1) & (i < F.size(quoted) - 1))
    is_json = json_kind(F.col("body")) == "object"
    # The marks also stand before the members' names.
    members = parse(with_marked_values(F.col("body")), ", ".join(f"s{label} string" for label in COPY_LABELS))
    listed = parse(members["sheadlines"], "array<string>")
    texts = F.when(members["sheadlines"].startswith("[") & F.forall(listed, lambda x: x.startswith("s")), F.transform(listed, _marked_text))
    read = blocks.withColumns({"is_json": F.coalesce(is_json, F.lit(False)), "members": members}).select(
        "draft_id", "block_no", "body", topic(F.col("category")).alias("topic"),
        F.when(F.col("is_json"), texts).otherwise(between).alias("headlines"),
        *[F.when(F.col("is_json"), _marked_text(F.col(f"members.s{c}"))).otherwise(F.col(c)).alias(c) for c in ("meta", "pdp")],
    )
    words = lambda text: F.size(F.filter(F.split(text, f"{WS_CLASS}+"), lambda w: w != ""))
    meets = (
        (F.size("headlines") > 0) & F.forall("headlines", lambda h: words(h).between(1, 12))
        & (F.length("meta") <= 160) & (strip_ws("meta") != "") & (strip_ws("pdp") != "")
    )
    return read.withColumn("usable", F.coalesce(meets, F.lit(False)))


def newest_copy(drafts: DataFrame) -> DataFrame:
    """Per topic, the newest ad copy that meets the brief (written_at, draft_id, block_no), and how many do."""
    copies = written_copy(drafts).where("usable")
    dated = copies.select("draft_id", "block_no", "topic").join(drafts.select("draft_id", "written_at"), "draft_id")
    # The newest ones are found on narrow rows; only their texts are fetched.
    newest = dated.groupBy("topic").agg(
        F.max(F.struct("written_at", "draft_id", "block_no")).alias("newest"), F.count("*").alias("usable")
    )
    return newest.select("topic", "newest.draft_id", "newest.block_no", "usable").join(
        copies.drop("topic", "usable"), ["draft_id", "block_no"]
    )


def parse_positional(blocks: DataFrame) -> DataFrame:
    """Headlines, meta and product-page text as the first three comma-separated pieces."""
    parts = F.split(F.col("body"), ",", -1)
    return blocks.select(
        "draft_id",
        "block_no",
        "category",
        *[F.coalesce(strip_ws(F.get(parts, i)), F.lit("")).alias(lab) for i, lab in enumerate(COPY_LABELS)],
    )


def block_text(category: Column, body: Column) -> Column:
    """'=== Category: X ===', newline, the body, then a blank line."""
    return F.concat(F.lit(BLOCK_MARK + " "), category, F.lit(" " + BLOCK_END + "\n"), body, F.lit("\n\n"))


def render_blocks(drafts: DataFrame) -> DataFrame:
    """Each block rendered back to text, with the whole draft's text beside it.

    The draft's text is assembled inside its own row before the blocks are exploded, so
    rendering needs no shuffle.
    """
    blocks = F.transform(
        _pieces(F.col("text")),
        lambda p: F.struct(_split_block(p).alias("b")),
    )
    rendered = F.transform(blocks, lambda x: block_text(x["b"]["category"], x["b"]["body"]))
    return drafts.select(
        "draft_id", F.array_join(rendered, "").alias("file_text"), F.posexplode(rendered).alias("pos", "block")
    ).select("draft_id", (F.col("pos") + 1).cast("int").alias("block_no"), "block", "file_text")


# --- keyed insight documents ---------------------------------------------------------


def _is_document(body: Column) -> Column:
    return F.coalesce(json_kind(body) == "object", F.lit(False))


def insight_entries(docs: DataFrame) -> DataFrame:
    """One row per distinct app key of each insight document, in key order.

    A repeated key keeps its first position and takes its last value; a value that is not an
    object has no fields. Fields are kept as
    text (numbers in their JSON spelling) and `field_present` lists the fields the entry has.
    The work per document is a sort of its own entries, with no shuffle.
    """
    # Sort the entries by (key, position) inside the row, flag each key's first and last
    # occurrence by looking at the neighbours, and pair them up: O(k log k) per document.
    sorted_entries = (
        "array_sort(transform(map_entries(_doc), (e, i) -> named_struct('k', e.key, 'i', i, "
        "'v', if(startswith(_shapes[i], '{'), e.value, NULL))))"
    )
    flagged = (
        "transform(_sorted, (x, j) -> named_struct('k', x.k, 'i', x.i, 'v', x.v, "
        "'first', j = 0 OR try_element_at(_sorted, j).k != x.k, "
        "'last', j = size(_sorted) - 1 OR try_element_at(_sorted, j + 2).k != x.k))"
    )
    paired = (
        "array_sort(zip_with("
        "transform(filter(_flagged, x -> x.first), x -> x.i), "
        "filter(_flagged, x -> x.last), "
        "(f, l) -> named_struct('first_i', f, 'app', l.k, 'v', l.v)))"
    )
    docs = (
        docs.where(_is_document(F.col("body")))
        .withColumn("_doc", parse(numbers_as_text(F.col("body")), "map<string,string>"))
        .withColumn("_shapes", F.map_values(parse(without_strings(F.col("body")), "map<string,string>")))
        .withColumn("_sorted", F.expr(sorted_entries))
        .withColumn("_flagged", F.expr(flagged))
    )
    chosen = F.expr(paired)
    exploded = docs.select("doc_id", F.posexplode(chosen).alias("key_pos", "e"))
    value = F.col("e.v")
    fields = parse(value, INSIGHT_SCHEMA)
    present_map = parse(value, "map<string,string>")
    present = F.filter(
        F.array(*[F.lit(f) for f in INSIGHT_FIELDS]), lambda f: F.coalesce(F.map_contains_key(present_map, f), F.lit(False))
    )
    return exploded.select(
        "doc_id",
        F.col("key_pos").cast("int"),
        F.col("e.app").alias("app"),
        fields["insights"].alias("insights"),
        num(fields["confidence"]).alias("confidence"),
        *[fields[f].alias(f) for f in ("category", "rating", "reviews", "installs", "price")],
        present.alias("field_present"),
    )


def unreadable_documents(docs: DataFrame) -> DataFrame:
    """Insight documents that are not a readable JSON object, kept with their doc_id."""
    return docs.where(~_is_document(F.col("body"))).select("doc_id", "path", "written_at", "body")


def normalize_entries(entries: DataFrame, cap: bool = True) -> DataFrame:
    """Dashboard types for insight entries: capped rating, compact counts, numeric price."""
    has_category = F.array_contains("field_present", "category")
    category = F.when(~has_category, F.lit(UNKNOWN_CATEGORY)).otherwise(
        F.coalesce(F.col("category"), F.lit(NULL_CATEGORY))
    )
    rating = cap_rating("rating") if cap else num_or("rating", 0.0)
    return entries.select(
        "doc_id",
        "app",
        "key_pos",
        category.alias("category"),
        rating.alias("rating"),
        compact_number("reviews").alias("reviews"),
        compact_number("installs").alias("installs"),
        num_or("price", 0.0).alias("price"),
        "confidence",
        "insights",
    )

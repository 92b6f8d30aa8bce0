"""App Store payloads taken apart into their leaf fields, without a list of known fields.

Objects are opened level by level until none is left, so any field counts at any depth. Before a
body is parsed, its strings and numbers are marked as such: the JSON functions return every value as
text, and the marks keep "5" and 5 apart and numbers in their own spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.json_text import json_kind, parse, unmarked, with_marked_values
from growthlens.operators.appstore import OK_STATUS, distinct_lines
from growthlens.operators.shared import saved

RECORD = ("fetch_id", "elem_pos")
# Tables with a column for each path are for feeds with a settled set of fields.
MOST_COLUMNS = 1000


def _payloads(fetches: DataFrame) -> DataFrame:
    """(fetch_id, elem_pos, json): every object in the status-200 bodies, its values marked."""
    lines = distinct_lines(fetches.where(F.col("status") == OK_STATUS).select("fetch_id", "body"))
    kind = json_kind(F.col("body"))
    listed = F.when(kind == "object", F.concat(F.lit("["), "body", F.lit("]"))).when(kind == "array", F.col("body"))
    found = lines.select("fetch_id", F.posexplode(parse(with_marked_values(listed), "array<string>")).alias("elem_pos", "json"))
    return found.where(F.col("json").startswith("{"))


def _members(json: Column) -> Column:
    """(name, value) of an object's members; of a repeated name the last one."""
    entries = F.map_entries(parse(json, "map<string,string>"))

    def last_only(e: Column) -> Column:
        later = lambda x, i: F.array_position(F.reverse(e["key"]), x["key"]) == F.size(e) - i
        return F.when(F.size(F.array_distinct(e["key"])) < F.size(e), F.filter(e, later)).otherwise(e)

    # The entries are bound as a lambda variable, so that the object is parsed once.
    return F.get(F.transform(F.array(entries), last_only), F.lit(0))


def _leaf(value: Column) -> list[Column]:
    """kind, value and items of a marked value that is no object."""
    kind = (
        F.when(value.isNull(), "null").when(value.startswith("s"), "text").when(value.startswith("n"), "number")
        .when(value.startswith("["), "list").otherwise("boolean")
    )
    plain = lambda v: F.when(v.startswith("s") | v.startswith("n"), F.substring(v, F.lit(2), F.length(v))).when(
        v.startswith("{") | v.startswith("["), unmarked(v)
    ).otherwise(v)
    listed = value.startswith("[")
    return [
        kind.alias("kind"),
        F.when(~listed, plain(value)).alias("value"),
        F.when(listed, F.transform(parse(value, "array<string>"), plain)).alias("items"),
    ]


def leaf_fields(fetches: DataFrame) -> DataFrame:
    """(fetch_id, elem_pos, path, kind, value, items): one row per member whose value is no object.

    `path` joins the names from the top with '.'. Lists stay whole: `items` has their elements, objects
    and lists among them as JSON. Lines delivered twice count once.
    """
    level = _payloads(fetches).select(*RECORD, F.lit(None).cast("string").alias("path"), F.lit(False).alias("dotted"), "json")
    leaves = None
    while True:
        opened = level.select(*RECORD, "path", "dotted", F.inline(_members(F.col("json"))).alias("name", "value"))
        name = F.expr("substring(name, 2)")
        members = saved(
            opened.select(*RECORD, F.concat_ws(".", "path", name).alias("path"), (F.col("dotted") | name.contains(".")).alias("dotted"), "value"),
            "leaf_fields",
        )
        nested = F.coalesce(F.col("value").startswith("{"), F.lit(False))
        own = members.where(~nested)
        leaves = own if leaves is None else leaves.unionByName(own)
        level = members.where(nested).withColumnRenamed("value", "json")
        if level.isEmpty():
            break
    # Only names with a '.' of their own can lead to a path twice, so only their records are compared.
    unclear = leaves.where("dotted").select(*RECORD).distinct()
    once = leaves.join(unclear, [*RECORD], "left_anti").unionByName(
        leaves.join(unclear, [*RECORD], "left_semi").dropDuplicates([*RECORD, "path"])
    )
    return once.select(F.col("fetch_id"), F.col("elem_pos").cast("int").alias("elem_pos"), "path", *_leaf(F.col("value")))


def flatten(leaves: DataFrame) -> DataFrame:
    """One row per record with a column for each path found, in order of path; lists as arrays.

    Where a path holds lists in some records only, single values come as lists of one. More than
    MOST_COLUMNS paths are an error: the long form suits such feeds.
    """
    leaves = saved(leaves, "leaves")
    paths = leaves.groupBy("path").agg(F.max(F.col("kind") == "list").alias("listed")).orderBy("path").limit(MOST_COLUMNS + 1).collect()
    if len(paths) > MOST_COLUMNS:
        raise ValueError(f"more than {MOST_COLUMNS} different fields")
    fields = F.map_from_entries(F.collect_list(F.struct("path", F.struct("value", "items"))))
    records = leaves.groupBy(*RECORD).agg(fields.alias("fields"))

    def column(path: str, listed: bool) -> Column:
        leaf = F.try_element_at("fields", F.lit(path))
        single = F.when(leaf["value"].isNotNull(), F.array(leaf["value"]))
        return (F.coalesce(leaf["items"], single) if listed else leaf["value"]).alias(path)

    return records.select(*RECORD, *[column(p["path"], p["listed"]) for p in paths])

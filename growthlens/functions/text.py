"""Column expressions over free text: bullet lists, labelled lines and block files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from growthlens.functions.numeric import TRIM_WS, WS_CLASS, strip_ws

# Characters removed from both ends of a bullet line: dashes, asterisks, spaces, newlines.
BULLET_EDGE = r"^[-* \n]+|[-* \n]+\z"
MAX_BULLETS = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_bullets(c: Column | str, limit: int = MAX_BULLETS) -> Column:
    """Clean bullet lines out of model text: at most `limit`, in order.

    Lines that are only white space are dropped; each remaining line loses leading and
    trailing '-', '*', spaces and newlines (tabs, CR and other marks stay); lines left
    empty are dropped. A NULL text gives an empty list.
    """
    lines = F.split(F.coalesce(_col(c), F.lit("")), "\n", -1)
    kept = F.filter(lines, lambda l: F.regexp_replace(l, WS_CLASS, "") != "")
    cleaned = F.transform(kept, lambda l: F.regexp_replace(l, BULLET_EDGE, ""))
    return F.slice(F.filter(cleaned, lambda l: l != ""), 1, limit)


def normalize_header(c: Column | str) -> Column:
    """Header text as matched against column aliases: trimmed and lower-cased."""
    return F.lower(strip_ws(c))


__all__ = ["BULLET_EDGE", "MAX_BULLETS", "TRIM_WS", "extract_bullets", "normalize_header", "strip_ws"]

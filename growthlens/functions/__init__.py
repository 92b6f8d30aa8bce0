"""Column-level building blocks: number parsers, text cleaners and display formats."""

from growthlens.functions.formatting import (
    fixed,
    money,
    plain_decimal,
    plain_number,
    thousands,
    title_label,
    truncated_percent,
)
from growthlens.functions.numeric import (
    cap_rating,
    compact_number,
    installs_digits,
    installs_strict,
    num,
    num_or,
    parse_price,
    percent_rate,
    price_type,
    reviews_count,
    safe_div,
    size_to_mb,
    strip_ws,
    trunc_long,
)
from growthlens.functions.text import extract_bullets, normalize_header

__all__ = [
    "cap_rating",
    "compact_number",
    "extract_bullets",
    "fixed",
    "installs_digits",
    "installs_strict",
    "money",
    "normalize_header",
    "num",
    "num_or",
    "parse_price",
    "percent_rate",
    "plain_decimal",
    "plain_number",
    "price_type",
    "reviews_count",
    "safe_div",
    "size_to_mb",
    "strip_ws",
    "thousands",
    "title_label",
    "trunc_long",
    "truncated_percent",
]

"""Column expressions that read the numbers app stores and campaign sheets write as text.

Every parser here is a native Spark expression, so it stays inside whole-stage code
generation and works unchanged on batch and streaming frames. All of them are safe under
ANSI mode: nothing raises on bad input, bad input becomes NULL or the documented default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's notion of white space as a character class, spelled so that both Java
# regular expressions and RE2 read it the same way.
WS_CLASS = (
    r"[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
TRIM_WS = f"^{WS_CLASS}+|{WS_CLASS}+\\z"
# The same characters as a plain set, for btrim (much cheaper than a regular expression).
WS_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal: optional sign, digits with an optional point, optional exponent.
# Spark's own string-to-double cast also accepts NaN, Infinity and the suffixes d/f,
# which store feeds must not turn into numbers.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, as Python's str.strip() does."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def num(c: Column | str) -> Column:
    """Read text as a plain decimal number; anything else (NaN, inf, commas, $, %) is NULL.

    The text is trimmed first. Values that overflow a double are NULL as well, so the
    result is always a finite double or NULL.
    """
    if isinstance(c, str):
        # A plain column name: build the whole expression from SQL text in one call.
        return F.expr(num_sql(f"`{c}`"))
    t = strip_ws(c.cast("string"))
    d = t.try_cast("double")
    return F.when(t.rlike(PLAIN_DECIMAL) & (F.abs(d) < F.lit(float("inf"))), d)


def sql_string(text: str) -> str:
    """A Spark SQL string literal for any text (non-ASCII and control characters escaped)."""
    out = []
    for ch in text:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif " " <= ch <= "~":
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04x}")
    return "'" + "".join(out) + "'"


def strip_ws_sql(expr: str) -> str:
    """SQL text of strip_ws over a SQL expression."""
    return f"btrim({expr}, {sql_string(WS_CHARS)})"


def num_sql(expr: str) -> str:
    """SQL text of NUM over a SQL expression, for wide projections built in one call."""
    t = strip_ws_sql(f"CAST({expr} AS STRING)")
    return (
        f"CASE WHEN {t} RLIKE {sql_string(PLAIN_DECIMAL)} "
        f"AND abs(try_cast({t} AS DOUBLE)) < CAST('Infinity' AS DOUBLE) THEN try_cast({t} AS DOUBLE) END"
    )


def num_or(c: Column | str, default: float) -> Column:
    """NUM with NULL replaced by a default."""
    return F.coalesce(num(c), F.lit(float(default)))


def trunc_long(d: Column) -> Column:
    """Truncate a double toward zero into a bigint; out-of-range values become NULL."""
    return d.try_cast("bigint")


def installs_digits(c: Column | str) -> Column:
    """Light installs parsing: drop ',' and '+', then the first run of ASCII digits.

    '10,000+' is 10000, '1.5M' is 1, 'Free' or NULL is NULL.
    """
    s = F.translate(_col(c), ",+", "")
    return F.regexp_substr(s, F.lit("[0-9]+")).try_cast("bigint")


def installs_strict(c: Column | str) -> Column:
    """Strict installs parsing: drop ',' and '+', read the whole text, truncate; 0 on failure."""
    return F.coalesce(trunc_long(num(F.translate(_col(c), ",+", ""))), F.lit(0).cast("bigint"))


def parse_price(c: Column | str) -> Column:
    """Price text to dollars: every '$' removed, then NUM; 0 when unreadable ('$1,000' is 0)."""
    return num_or(F.replace(_col(c), F.lit("$"), F.lit("")), 0.0)


def size_to_mb(c: Column | str) -> Column:
    """Listing size in MB: 'M' values as is, 'k' values divided by 1024, else NULL.

    Case-sensitive, as the store writes it: '512K' and 'Varies with device' are NULL.
    """
    x = _col(c)
    return (
        F.when(x.contains("M"), num(F.replace(x, F.lit("M"), F.lit(""))))
        .when(x.contains("k"), num(F.replace(x, F.lit("k"), F.lit(""))) / 1024.0)
    )


def reviews_count(c: Column | str) -> Column:
    """Review count: NUM truncated toward zero, 0 on failure ('3.0M' is 0)."""
    return F.coalesce(trunc_long(num(c)), F.lit(0).cast("bigint"))


def compact_number(c: Column | str) -> Column:
    """Counts written compactly ('3.0M', '12K', '1,234') as a whole number.

    Upper-case, drop commas and trim; a final 'M' multiplies by a million and 'K' by a
    thousand, truncating the double product ('4.1M' is 4099999). '' and 'N/A' are 0, as is
    anything unreadable ('10,000+').
    """
    t = strip_ws(F.replace(F.upper(_col(c).cast("string")), F.lit(","), F.lit("")))
    body = F.substring(t, F.lit(1), F.length(t) - 1)
    scaled = (
        F.when(t.endswith("M"), num(body) * 1_000_000.0)
        .when(t.endswith("K"), num(body) * 1_000.0)
        .otherwise(num(t))
    )
    return F.coalesce(trunc_long(scaled), F.lit(0).cast("bigint"))


def cap_rating(c: Column | str, cap: float = 5.0) -> Column:
    """Rating capped at 5 with no lower bound; unreadable or missing ratings are 0."""
    return F.least(num_or(c, 0.0), F.lit(float(cap)))


def percent_rate(c: Column | str) -> Column:
    """Opt-in percent reading: '2.5%' is 0.025, while '2.88' stays 2.88."""
    x = _col(c)
    return F.when(x.contains("%"), num(F.btrim(x, F.lit("%"))) / 100.0).otherwise(num(x))


def safe_div(a: Column | str, b: Column | str) -> Column:
    """a / b, NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(_col(a), _col(b))


def price_type(price: Column | str) -> Column:
    """'Paid' when the price is above zero, else 'Free'."""
    return F.when(_col(price) > 0, F.lit("Paid")).otherwise(F.lit("Free"))

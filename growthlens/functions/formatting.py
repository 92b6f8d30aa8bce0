"""Number formats used by reports and dashboards, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def thousands(c: Column | str, decimals: int = 0) -> Column:
    """Round half to even on the exact binary value and group digits with ','.

    1234567.5 -> '1,234,568'; 0 -> '0'.
    """
    return F.format_number(_col(c), decimals)


def fixed(c: Column | str, decimals: int) -> Column:
    """Fixed decimals without grouping: 26.825 -> '26.82' (the binary value is below the half)."""
    return F.replace(F.format_number(_col(c), decimals), F.lit(","), F.lit(""))


def money(c: Column | str) -> Column:
    """'$' and two decimals, no grouping."""
    return F.concat(F.lit("$"), fixed(c, 2))


def plain_decimal(c: Column | str) -> Column:
    """A double as its shortest decimal with at least one fractional digit ('318.0', '4.63').

    Digits are written out at every magnitude, never in exponent form: '12345678.5', '0.00001'.
    """
    text = _col(c).cast("double").cast("string")
    part = [F.regexp_extract(text, r"^(-?)([0-9])[.]([0-9]+)E(-?[0-9]+)$", i) for i in range(1, 5)]
    digits = F.concat(part[1], F.when(part[2] == "0", F.lit("")).otherwise(part[2]))
    power = part[3].try_cast("int")
    padded = F.concat(digits, F.repeat(F.lit("0"), power + 2 - F.length(digits)))
    large = F.concat(part[0], F.substring(padded, F.lit(1), power + 1), F.lit("."), F.substring(padded, power + 2, F.length(padded)))
    small = F.concat(part[0], F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power >= 0, large).when(power < 0, small).otherwise(text)


def plain_number(c: Column | str) -> Column:
    """A value for prompts: numbers in plain decimal (never exponent form), text as written."""
    raw = _col(c)
    number = F.regexp_replace(plain_decimal(raw.try_cast("double")), r"[.]0$", "")
    return F.coalesce(number, raw.cast("string"))


def title_label(c: Column | str) -> Column:
    """'first_purchase' -> 'First Purchase'."""
    return F.initcap(F.replace(_col(c), F.lit("_"), F.lit(" ")))


def truncated_percent(c: Column | str) -> Column:
    """A 0-1 score as a whole percent, truncating the double product: 0.879 -> '87%'."""
    return F.concat((_col(c) * 100.0).try_cast("bigint").cast("string"), F.lit("%"))

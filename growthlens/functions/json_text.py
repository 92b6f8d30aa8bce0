"""Strict reading of JSON texts with native expressions, keeping every number as it was written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard JSON only, and no limit on the length of a value.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str((1 << 31) - 1),
    "maxNumLen": str((1 << 31) - 1),
}

# Control characters can't stand in a valid JSON string, so they are free to mark places.
_TOKEN, _BACKSLASH, _QUOTE = "\x01", "\x02", "\x03"
_STRING = '"[^"]*+"'
_NUMBER = "-?[0-9][0-9.eE+-]*+"


def _replace(text: Column, *changes: tuple[str, str]) -> Column:
    for old, new in changes:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _without_escaped_quotes(text: Column) -> Column:
    return _replace(text, ("\\\\", _BACKSLASH), ('\\"', _QUOTE))


def parse(text: Column, schema: str) -> Column:
    """`text` read into `schema`; a repeated field takes its last value."""
    return F.from_json(text, schema, JSON_OPTIONS)


def json_kind(text: Column) -> Column:
    """'object' or 'array'; NULL for other JSON values and for texts that are not exactly one JSON value."""
    # Followed by one more element, a single value makes an array of two. Anything after the value
    # makes it longer, ends it early or breaks it.
    alone = F.size(parse(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>")) == 2
    head = F.substring(F.ltrim(_replace(text, ("\n", " "), ("\r", " "), ("\t", " "))), 1, 1)
    return F.when(alone & (head == "{"), F.lit("object")).when(alone & (head == "["), F.lit("array"))


def numbers_as_text(text: Column) -> Column:
    """The same JSON with every number as a string of its own spelling (4.50 becomes "4.50")."""
    marked = F.regexp_replace(_without_escaped_quotes(text), f"({_STRING}|{_NUMBER})", f"{_TOKEN}$1{_TOKEN}")
    return _replace(
        marked, (f'{_TOKEN}"', '"'), (f'"{_TOKEN}', '"'), (_TOKEN, '"'), (_QUOTE, '\\"'), (_BACKSLASH, "\\\\")
    )


def without_strings(text: Column) -> Column:
    """The same JSON with every string empty, which tells objects from strings that look like one."""
    return F.regexp_replace(_without_escaped_quotes(text), _STRING, '""')


def with_marked_values(text: Column) -> Column:
    """The same JSON with every string as "s..." and every number as "n...", in its own spelling.

    Names of members are strings too.
    """
    tokens = F.regexp_replace(_without_escaped_quotes(text), f"({_STRING}|{_NUMBER})", f"{_TOKEN}$1{_TOKEN}")
    strings = _replace(tokens, (f'{_TOKEN}"', '"s'), (f'"{_TOKEN}', '"'))
    numbers = F.regexp_replace(strings, f"{_TOKEN}([^{_TOKEN}]*+){_TOKEN}", '"n$1"')
    return _replace(numbers, (_QUOTE, '\\"'), (_BACKSLASH, "\\\\"))


def unmarked(text: Column) -> Column:
    """The JSON that `with_marked_values` marked."""
    numbers = F.regexp_replace(_without_escaped_quotes(text), '"n([^"]*+)"', "$1")
    return _replace(F.regexp_replace(numbers, '"s([^"]*+)"', '"$1"'), (_QUOTE, '\\"'), (_BACKSLASH, "\\\\"))

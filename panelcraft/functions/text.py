"""Text parsing as built-in column expressions (no Python UDFs)."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character Python's str.strip() removes: Java white space, Unicode space
# separators (no-break spaces included) and NEL.
_WS = r"[\p{javaWhitespace}\p{Z}\x{85}]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of every kind (tabs included)."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def remove_ws(c: Column) -> Column:
    """Remove white space of every kind, also inside the text."""
    return F.regexp_replace(c, rf"{_WS}+", "")


def extract_title(name: Column) -> Column:
    """Honorific between the first comma and the next dot, stripped.

    NULL when the name has no comma or the piece is empty.
    """
    rest = F.when(F.instr(name, ",") > 0, name.substr(F.instr(name, ",") + 1, F.lit(1 << 30)))
    title = strip_ws(F.substring_index(rest, ".", 1))
    return F.when(title != "", title)


def extract_surname(name: Column) -> Column:
    """Text before the first comma (the whole name if none), stripped."""
    return strip_ws(F.substring_index(name, ",", 1))


def first_char_or(c: Column, default: str) -> Column:
    """First character of ``c``; ``default`` when ``c`` is NULL."""
    return F.coalesce(F.substring(c, 1, 1), F.lit(default))


def first_token(c: Column, sep: str = " ") -> Column:
    """Text before the first ``sep`` (the whole value if none), not stripped."""
    return F.substring_index(c, sep, 1)


def split_type_subtype(c: Column, sep: str = "-") -> tuple[Column, Column]:
    """Split at every ``sep``: (first piece, second piece or else the first), stripped."""
    parts = F.split(c, sep)
    first = strip_ws(F.get(parts, 0))
    second = F.get(parts, 1)
    return first, F.coalesce(strip_ws(second), first)


def first_matching_rule(c: Column, rules: list[tuple[tuple[str, ...], str]], default: str) -> Column:
    """Label of the first rule whose substrings occur in ``c`` (case-sensitive)."""
    out = None
    for needles, label in rules:
        cond = None
        for needle in needles:
            hit = F.instr(c, needle) > 0
            cond = hit if cond is None else (cond | hit)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(default)


@lru_cache(maxsize=1)
def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, derived from the Unicode database."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def ascii_digits(c: Column) -> Column:
    """Replace every non-ASCII decimal digit (full-width and other scripts) by its value."""
    src, dst = _decimal_digit_map()
    return F.translate(c, src, dst)


def earliest_year(text: Column, literal_years: dict[str, int] | None = None) -> Column:
    """Smallest of the non-overlapping four-digit runs read left to right.

    ``literal_years`` maps whole texts without any four-digit run to a year.
    """
    runs = F.regexp_extract_all(ascii_digits(text), F.lit("[0-9]{4}"), 0)
    year = F.array_min(F.transform(runs, lambda r: r.cast("int")))
    if literal_years:
        patch = F.create_map(*[x for k, v in literal_years.items() for x in (F.lit(k), F.lit(v))])
        year = F.coalesce(year, F.try_element_at(patch, text))
    return year

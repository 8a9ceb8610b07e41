"""Column expressions shared by the operators.

Everything here is a plain ``pyspark.sql.Column`` built from Spark built-ins,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Whole text: optional minus and ASCII digits (\z: no trailing line break).
INT_PATTERN = r"^-?[0-9]+\z"
FIELD_SEP = "\u0001"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_empty(c: ColumnOrName) -> Column:
    """True when the string is neither null nor ``""``."""
    c = col(c)
    return c.isNotNull() & (c != "")


def strict_int(c: ColumnOrName, type_name: str = "int") -> Column:
    """Parse text as an integer: optional ``-``, ASCII digits, in range; else null.

    Spark's cast also trims blanks and accepts ``+``; this helper does not.
    """
    c = col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast(type_name))


def contains_any(c: ColumnOrName, terms: Iterable[str]) -> Column:
    """Literal, case-sensitive: the text holds at least one term."""
    c = col(c)
    terms = list(terms)
    if not terms:
        return F.lit(False)
    expr = None
    for term in terms:
        hit = c.contains(F.lit(term))
        expr = hit if expr is None else (expr | hit)
    return F.coalesce(expr, F.lit(False))


def contains_none(c: ColumnOrName, terms: Iterable[str]) -> Column:
    """Literal, case-sensitive: the text holds none of the terms (null text holds none)."""
    return ~contains_any(c, terms)


def contains_all(c: ColumnOrName, terms: Iterable[str]) -> Column:
    c = col(c)
    expr = F.lit(True)
    for term in terms:
        expr = expr & F.coalesce(c.contains(F.lit(term)), F.lit(False))
    return expr


def ends_with_any(c: ColumnOrName, suffixes: Iterable[str]) -> Column:
    c = col(c)
    expr = F.lit(False)
    for suffix in suffixes:
        expr = expr | F.coalesce(c.endswith(F.lit(suffix)), F.lit(False))
    return expr


def split_fields(value: ColumnOrName, sep: str = FIELD_SEP) -> Column:
    """Split a delimited line at every separator after dropping trailing empty fields.

    A line ``a<sep>b<sep><sep>`` therefore has two fields, as a JVM ``split``
    without a limit would report.
    """
    stripped = F.regexp_replace(col(value), _regex_escape(sep) + r"+\z", "")
    return F.split(stripped, _regex_escape(sep), -1)


def field(fields: ColumnOrName, n: int) -> Column:
    """1-based field of a split line, null when absent."""
    return F.get(col(fields), n - 1)


def _regex_escape(text: str) -> str:
    out = []
    for ch in text:
        if ch.isalnum() or ord(ch) > 127:
            out.append(ch)
        elif ord(ch) < 32:
            out.append("\\x{%X}" % ord(ch))
        else:
            out.append("\\" + ch)
    return "".join(out)


def regex_escape(text: str) -> str:
    """Escape a literal for use inside a Java regular expression."""
    return _regex_escape(text)


def split_words(c: ColumnOrName, sep: str = " ") -> Column:
    """Split on a literal separator and drop empty pieces; null gives ``[]``."""
    parts = F.split(F.coalesce(col(c), F.lit("")), _regex_escape(sep), -1)
    return F.filter(parts, lambda x: x != "")


def unit_hash(seed: str, key: ColumnOrName) -> Column:
    """Reproducible uniform number in [0, 1) from ``md5(seed + ':' + key)``.

    The first eight hex digits of the digest, read as an unsigned 32-bit
    number, divided by 2^32. It depends only on the key, so a sample or split
    never depends on partitioning or on other rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(float(2 ** 32))


def decimal_text(c: ColumnOrName, places: int) -> Column:
    """Format like ``DecimalFormat('#.###')``: half-even, no trailing zeros."""
    return F.call_function("format_number", col(c), F.lit("#." + "#" * places))


def truncate_decimals(c: ColumnOrName, places: int) -> Column:
    """Truncate toward zero to ``places`` decimals (0.29 may become 0.28999)."""
    scale = float(10 ** places)
    return (col(c) * F.lit(scale)).cast("long") / F.lit(scale)


def tag_fields(label_map: ColumnOrName, version: str) -> Column:
    """Tags of one label version in order, skipping null entries and null tags; ``[]`` if absent."""
    entries = F.try_element_at(col(label_map), F.lit(version))
    tags = F.transform(F.filter(entries, lambda e: e.isNotNull() & e["tag"].isNotNull()),
                       lambda e: e["tag"])
    return F.coalesce(tags, F.array().cast("array<string>"))

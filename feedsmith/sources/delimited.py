"""Delimited text lines: U+0001 corpus lines, tab-separated logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import FIELD_SEP, field, split_fields

CORPUS_FIELDS = ("category", "title", "content", "extra")


def with_fields(lines: DataFrame, value_col: str = "value", sep: str = FIELD_SEP) -> DataFrame:
    """Add ``fields`` (split at every separator, trailing empty fields dropped) and ``n_fields``."""
    parts = split_fields(F.col(value_col), sep)
    return lines.withColumn("fields", parts).withColumn("n_fields", F.size("fields"))


def read_delimited(lines: DataFrame, names: tuple[str, ...] = CORPUS_FIELDS,
                   min_fields: int | None = None, value_col: str = "value",
                   sep: str = FIELD_SEP, keep_value: bool = False, exact: bool = False) -> DataFrame:
    """Typed rows of the lines that have at least (or, with ``exact``, exactly) ``min_fields`` fields.

    Fields are counted after trailing empty fields are dropped and taken as
    written (no trimming); fields beyond ``names`` are ignored. ``min_fields``
    defaults to ``len(names)``.
    """
    need = len(names) if min_fields is None else min_fields
    count = F.col("n_fields")
    parsed = with_fields(lines, value_col, sep).where(count == need if exact else count >= need)
    cols = [field("fields", i + 1).alias(name) for i, name in enumerate(names)]
    if keep_value:
        cols.append(F.col(value_col))
    return parsed.select(*cols)


def rejected_lines(lines: DataFrame, min_fields: int = len(CORPUS_FIELDS),
                   value_col: str = "value", sep: str = FIELD_SEP) -> DataFrame:
    """The lines ``read_delimited`` leaves out, for reporting."""
    return with_fields(lines, value_col, sep).where(F.col("n_fields") < min_fields).select(value_col)


def split_limited(value: str, sep: str, limit: int) -> F.Column:
    """Split into at most ``limit`` fields; the last field keeps the rest of the line whole.

    Trailing empty fields are kept when a limit is given.
    """
    from ..functions.columns import regex_escape
    return F.split(F.col(value), regex_escape(sep), limit)


def split_key(key: str, sep: str = "@", names: tuple[str, str] = ("user_id", "item_id")) -> list:
    """Columns for the two halves of a compound ``a@b`` key (split at the first ``sep``)."""
    first = F.substring_index(F.col(key), sep, 1)
    rest = F.when(F.instr(F.col(key), sep) > 0,
                  F.expr(f"substr({key}, instr({key}, '{sep}') + {len(sep)})"))
    return [first.alias(names[0]), rest.alias(names[1])]


def read_impression_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Impression lines ``user@item`` TAB flag TAB source, exactly three fields, typed."""
    parsed = with_fields(lines, value_col, "\t").where(F.col("n_fields") == 3)
    fields = parsed.select(field("fields", 1).alias("key"), field("fields", 2).alias("flag"),
                           field("fields", 3).alias("source"))
    return fields.select(*split_key("key"),
                         F.col("flag").try_cast("int").alias("clicked"),
                         F.col("source").try_cast("int").alias("page_source"))


def read_corpus(lines: DataFrame, keep_value: bool = False) -> DataFrame:
    """Corpus lines as ``category, title, content, extra`` (at least four fields)."""
    return read_delimited(lines, CORPUS_FIELDS, keep_value=keep_value)

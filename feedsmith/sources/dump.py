"""Article backup dumps: one serialised article per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.documents import whole_json

VIDEO_MARKER = "v1.1_video"


def _string_member(doc: Column, key: str) -> Column:
    """The value of ``key`` when it is a JSON string, else null."""
    value = F.try_variant_get(doc, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING",
                  F.try_variant_get(doc, f"$.{key}", "string"))


def parse_article_dump(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``item_id, title, content`` of every line that is a whole JSON object.

    Other lines (cut, comments, empty, text behind the object, a key given
    twice) are dropped. A key that is absent or
    not a string gives null. Parsing is Spark's own (``try_parse_json``).
    """
    doc = whole_json(F.col(value_col))
    parsed = lines.select(doc.alias("doc"))
    return (parsed.where(F.col("doc").isNotNull()
                         & F.schema_of_variant("doc").startswith("OBJECT"))
            .select(_string_member(F.col("doc"), "id").alias("item_id"),
                    _string_member(F.col("doc"), "title").alias("title"),
                    _string_member(F.col("doc"), "content").alias("content")))


def _quoted_values(value: Column, key: str) -> Column:
    """Every JSON string value directly after the exact quoted key, escapes decoded."""
    # Unrolled loop with possessive quantifiers: plain characters in bulk,
    # then any escape pair; no per-character recursion on long values.
    pattern = '"' + key + r'":"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
    raw = F.regexp_extract_all(value, F.lit(pattern), 1)
    return F.transform(raw, lambda s: F.get(
        F.from_json(F.concat(F.lit('["'), s, F.lit('"]')), "array<string>"), 0))


def scrape_article_dump(lines: DataFrame, value_col: str = "value",
                        exclude: str = VIDEO_MARKER) -> DataFrame:
    """``title, content`` scraped from lines that do not mention ``exclude``.

    Tolerates broken lines: each field is every string value that directly
    follows its exact quoted key, joined by ``,``; ``""`` when none.
    """
    value = F.col(value_col)
    kept = lines.where(~value.contains(exclude))
    return kept.select(
        F.array_join(F.filter(_quoted_values(value, "title"), lambda x: x.isNotNull()), ",").alias("title"),
        F.array_join(F.filter(_quoted_values(value, "content"), lambda x: x.isNotNull()), ",").alias("content"),
    )


def dump_lines(parsed: DataFrame) -> DataFrame:
    """Export form of parsed articles: ``title@id`` U+0001 content."""
    return parsed.select(F.concat_ws("\u0001", F.concat_ws("@", F.coalesce("title", F.lit("")),
                                                          F.coalesce("item_id", F.lit(""))),
                                     F.coalesce("content", F.lit(""))).alias("value"))

"""Article store: wide-column cells to typed article rows, tag dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import strict_int
from ..functions.documents import whole_json

LABEL_MAP_TYPE = "map<string,array<struct<tag:string,score:double>>>"

# Store qualifier -> article column.
ARTICLE_CELLS = {
    "title": "title",
    "media_name": "publisher",
    "meta_keywords": "keywords",
    "content": "content",
    "mmStatus": "status",
    "read_count": "read_count",
    "mmLabel": "label_map",
}


def scan_articles(cells: DataFrame, family: str = "a",
                  qualifiers: dict[str, str] = ARTICLE_CELLS) -> DataFrame:
    """One typed article row per row key from a long cell table.

    ``cells`` has ``row_key, family, qualifier, value, ts``. Only ``family``
    counts; per (row key, qualifier) the value with the largest ``ts`` wins.
    All qualifiers are projected in a single grouped aggregation (one shuffle
    on ``row_key`` with map-side partial aggregation). Missing cells give null;
    integers must be strictly numeric; labels are parsed from JSON (null when
    they do not parse).
    """
    picked = cells.where(F.col("family") == family).select("row_key", "qualifier", "value", "ts")
    aggs = [F.max_by("value", F.when(F.col("qualifier") == q, F.col("ts"))).alias(name)
            for q, name in qualifiers.items()]
    wide = picked.groupBy("row_key").agg(*aggs)
    return wide.select(
        F.col("row_key").alias("item_id"),
        "title", "publisher", "keywords", "content",
        strict_int("status", "int").alias("status"),
        strict_int("read_count", "bigint").alias("read_count"),
        F.when(whole_json(F.col("label_map")).isNotNull(), F.from_json("label_map", LABEL_MAP_TYPE)).alias("label_map"),
    )


def load_tag_dictionary(dictionary: DataFrame) -> DataFrame:
    """Invert ``name, tag_id`` lines into ``tag_id, name, short_name``.

    Rows with an empty id are ignored. ``name`` is the greatest name of the
    id in code-point order; ``short_name`` the greatest name once each is cut
    before its first ``_``.
    """
    return (dictionary.where(F.col("tag_id").isNotNull() & (F.col("tag_id") != ""))
            .groupBy("tag_id")
            .agg(F.max("name").alias("name"),
                 F.max(F.substring_index("name", "_", 1)).alias("short_name")))

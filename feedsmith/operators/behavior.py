"""Behaviour logs: selecting events, impressions, item tags and tag events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import non_empty, tag_fields

CLICK = 3
VIEW = 4
TEXT_TAGS = "v1.1_text"
VIDEO_TAGS = "v1.1_video"


def select_behavior(events: DataFrame, click: int = CLICK, view: int = VIEW, os: int = 1,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Click (``clicked=1``) and view (``clicked=0``) events of non-empty users on one OS.

    Output ``clicked, user_id, item_ids, page_source`` plus any ``keep``
    columns (such as ``day``). The predicates are simple comparisons, so they
    are pushed to the Parquet scan.
    """
    picked = events.where(F.col("event_code").isin(click, view)
                          & (F.col("os") == os)
                          & non_empty("user_id"))
    return picked.select(
        F.when(F.col("event_code") == click, 1).otherwise(0).alias("clicked"),
        "user_id", "item_ids", "page_source", *keep)


def explode_impressions(behavior: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-empty listed item: ``user_id, item_id, clicked, page_source``.

    Repeated ids and repeated records stay (each is an impression).
    """
    return (behavior
            .select("user_id", F.explode("item_ids").alias("item_id"), "clicked", "page_source", *keep)
            .where(non_empty("item_id")))


def impressions(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Impressions straight from decoded events (select, then explode)."""
    return explode_impressions(select_behavior(events, keep=keep), keep=keep)


def extract_tags(articles: DataFrame, versions: tuple[str, ...] = (TEXT_TAGS, VIDEO_TAGS)) -> DataFrame:
    """``item_id, tags``: tag fields of the given label versions, in order, repeats kept."""
    tags = F.concat(*[tag_fields("label_map", v) for v in versions])
    return articles.select("item_id", tags.alias("tags"))


def item_tag_sets(articles: DataFrame, versions: tuple[str, ...] = (TEXT_TAGS, VIDEO_TAGS)) -> DataFrame:
    """``item_id, tags``: the distinct non-empty tags an article carries (text and video), maybe none."""
    tags = F.concat(*[tag_fields("label_map", v) for v in versions])
    return articles.select("item_id", F.array_distinct(F.filter(tags, lambda t: t != "")).alias("tags"))


def item_tag_pairs(articles: DataFrame, versions: tuple[str, ...] = (TEXT_TAGS, VIDEO_TAGS)) -> DataFrame:
    """``item_id, tag``: each distinct non-empty tag an article carries (text and video)."""
    return item_tag_sets(articles, versions).select("item_id", F.explode("tags").alias("tag"))


def attach_item_tags(imps: DataFrame, articles: DataFrame) -> DataFrame:
    """``clicked, item_id, tags`` for impressions of known articles (untagged ones give ``[]``)."""
    tags = extract_tags(articles)
    return imps.join(tags, "item_id", "inner").select("clicked", "item_id", "tags")


def tag_events(imps: DataFrame, articles: DataFrame) -> DataFrame:
    """``tag, clicked``: one row per impression and per tag occurrence of its article."""
    tagged = attach_item_tags(imps, articles)
    return tagged.select(F.explode("tags").alias("tag"), "clicked")


def clicks_by_page_source(imps: DataFrame, excluded_devices: DataFrame,
                          device_col: str = "line") -> DataFrame:
    """``page_source, clicks``: click impressions per page source, leaving out listed devices.

    The device list is a small dimension: the planner broadcasts it from its
    file size, so the click rows are never shuffled for the anti-join; the
    count per page source is combined map-side before its shuffle.
    """
    devices = excluded_devices.select(F.col(device_col).alias("user_id")).distinct()
    clicks = imps.where(F.col("clicked") == 1).select("user_id", "page_source")
    return (clicks.join(devices, "user_id", "left_anti")
            .groupBy("page_source").agg(F.count(F.lit(1)).alias("clicks")))


def page_source_ctr(imps: DataFrame) -> DataFrame:
    """``day, page_source, clicks, pv, ctr``: daily click-through rate per page source.

    A null page source forms its own group. Few groups, so partial
    aggregation leaves almost nothing to shuffle.
    """
    counts = imps.groupBy("day", "page_source").agg(
        F.sum("clicked").cast("long").alias("clicks"), F.count(F.lit(1)).alias("pv"))
    return counts.withColumn("ctr", F.col("clicks") / F.col("pv"))


def tag_event_counts(imps: DataFrame, articles: DataFrame) -> DataFrame:
    """``clicked, tag, n``: tag occurrences on clicked and on viewed impressions.

    Impressions are first reduced to per-item click/view totals, so a hot
    article contributes one row per partition before the join with its tags.
    """
    per_item = imps.groupBy("item_id", "clicked").agg(F.count(F.lit(1)).alias("k"))
    tags = extract_tags(articles)
    joined = per_item.join(tags, "item_id", "inner")
    return (joined.select("clicked", F.explode("tags").alias("tag"), "k")
            .groupBy("clicked", "tag").agg(F.sum("k").alias("n")))


def tag_click_view_ratio(counts: DataFrame) -> DataFrame:
    """``tag, clicks, views, ratio`` from ``clicked, tag, n`` counts; ratio is null without views."""
    per_tag = counts.groupBy("tag").agg(
        F.sum(F.when(F.col("clicked") == 1, F.col("n")).otherwise(0)).cast("long").alias("clicks"),
        F.sum(F.when(F.col("clicked") == 0, F.col("n")).otherwise(0)).cast("long").alias("views"))
    return per_tag.withColumn(
        "ratio", F.try_divide(F.col("clicks").cast("double"), F.col("views").cast("double")))


def behavior_lines(behavior: DataFrame) -> DataFrame:
    """Tab-separated record lines: flag, user, comma-joined ids, page source (empty when null)."""
    return behavior.select(
        "day" if "day" in behavior.columns else F.lit(None).alias("day"),
        F.concat_ws("\t", F.col("clicked").cast("string"), F.col("user_id"),
                    F.array_join("item_ids", ","),
                    F.coalesce(F.col("page_source").cast("string"), F.lit(""))).alias("line"))

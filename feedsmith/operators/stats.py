"""Click statistics per item, user and tag.

Every aggregate starts from impressions reduced to (user, item) totals. That
map-side-combined reduction shrinks the heaviest input first: a hot device
or a hot article collapses to one row per (user, item) and partition before
any shuffle, and only then are totals credited to the article's tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import decimal_text
from ..functions.sizing import broadcast_if


def user_item_totals(imps: DataFrame) -> DataFrame:
    """``user_id, item_id, clicks, pv`` (pv counts clicks and views)."""
    return imps.groupBy("user_id", "item_id").agg(
        F.sum("clicked").cast("long").alias("clicks"),
        F.count(F.lit(1)).alias("pv"))


def item_stats(imps: DataFrame) -> DataFrame:
    """``item_id, clicks, pv`` over all impressions of each item."""
    return imps.groupBy("item_id").agg(
        F.sum("clicked").cast("long").alias("clicks"),
        F.count(F.lit(1)).alias("pv"))


def tag_item_stats(items: DataFrame, item_tags: DataFrame) -> DataFrame:
    """``tag, item_id, clicks, pv``: each item's totals credited to each distinct tag it carries."""
    return (items.join(item_tags, "item_id", "inner")
            .select("tag", "item_id", "clicks", "pv"))


def user_tag_stats(imps: DataFrame, item_tags: DataFrame) -> DataFrame:
    """``user_id, tag, clicks, pv, ctr`` with the unrounded click-through rate."""
    totals = user_item_totals(imps).join(item_tags, "item_id", "inner")
    return (totals.groupBy("user_id", "tag")
            .agg(F.sum("clicks").alias("clicks"), F.sum("pv").alias("pv"))
            .withColumn("ctr", F.col("clicks") / F.col("pv")))


def tag_stats(user_tags: DataFrame) -> DataFrame:
    """``tag, clicks, pv, ctr, users`` summed over users.

    ``users`` is exact: each (user, tag) pair appears once in ``user_tags``.
    """
    return (user_tags.groupBy("tag")
            .agg(F.sum("clicks").alias("clicks"), F.sum("pv").alias("pv"),
                 F.count(F.lit(1)).alias("users"))
            .withColumn("ctr", F.col("clicks") / F.col("pv")))


def tag_reach(user_tags: DataFrame) -> DataFrame:
    """``tag, users``: distinct users with any impression on the tag."""
    return user_tags.groupBy("tag").agg(F.count(F.lit(1)).alias("users"))


def tag_means(tags: DataFrame) -> DataFrame:
    """``tag, clicks, pv, users, mean_clicks, mean_pv`` (totals per reached user)."""
    return tags.select("tag", "clicks", "pv", "users",
                       (F.col("clicks") / F.col("users")).alias("mean_clicks"),
                       (F.col("pv") / F.col("users")).alias("mean_pv"))


def low_ctr_items(items: DataFrame, below: float = 0.35) -> DataFrame:
    """``item_id, clicks, pv, ctr`` of items whose CTR is strictly below ``below``."""
    with_ctr = items.withColumn("ctr", F.col("clicks") / F.col("pv"))
    return with_ctr.where(F.col("ctr") < below)


def user_tag_summary(user_tags: DataFrame, tags: DataFrame, broadcast: bool = False) -> DataFrame:
    """Per user: ``first_tag`` (smallest tag), its ``pv`` and ``ctr``, and all tags with their CTR.

    The per-user list is bounded by the number of distinct tags. With
    ``broadcast`` (tag vocabulary size checked) the per-tag table is
    broadcast instead of reshuffling the user-tag table by tag.
    """
    tag_ctr = tags.select("tag", F.col("ctr").alias("tag_ctr"))
    joined = user_tags.join(broadcast_if(tag_ctr, broadcast), "tag", "inner")
    summary = joined.groupBy("user_id").agg(
        F.min_by(F.struct("tag", "pv", "ctr"), F.col("tag")).alias("first"),
        F.sort_array(F.collect_list(F.struct("tag", "tag_ctr"))).alias("tags"))
    return summary.select("user_id", F.col("first.tag").alias("first_tag"),
                          F.col("first.pv").alias("pv"), F.col("first.ctr").alias("ctr"), "tags")


def ctr_report_lines(user_tags: DataFrame) -> DataFrame:
    """Export form of user-tag CTRs: ``user@tag`` TAB pv TAB ctr with at most 4 decimals."""
    return user_tags.select(F.concat_ws("\t", F.concat_ws("@", "user_id", "tag"),
                                        F.col("pv").cast("string"),
                                        decimal_text("ctr", 4)).alias("value"))

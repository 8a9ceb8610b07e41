"""Negative feedback: tag priors, smoothed CTR, gray-list scores and payloads.

A user's CTR on a tag is smoothed toward the tag's average with a per-tag
Beta-style prior ``alpha = mean_clicks / divisor``, ``beta = mean_pv /
divisor`` (means per reached user). A (user, tag) pair is gray-listed when
the smoothed CTR divided by the tag's CTR is below 1: the user clicks the
tag less than average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import decimal_text, tag_fields, truncate_decimals
from ..functions.sizing import broadcast_if


def tag_priors(means: DataFrame, min_mean_pv: float = 1, min_pv: float = 10,
               divisor: float = 30.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """``tag, alpha, beta`` and ``keep`` for tags with ``mean_pv > min_mean_pv`` and ``pv > min_pv`` (strict)."""
    kept = means.where((F.col("mean_pv") > min_mean_pv) & (F.col("pv") > min_pv))
    return kept.select("tag", (F.col("mean_clicks") / F.lit(divisor)).alias("alpha"),
                       (F.col("mean_pv") / F.lit(divisor)).alias("beta"), *keep)


def smooth_ctr(user_tags: DataFrame, priors: DataFrame, broadcast: bool = False,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """``user_id, tag, clicks, pv, s_clicks, s_pv, smooth_ctr`` and ``keep`` of the priors; tags without a prior drop out.

    The priors table has one row per tag. With ``broadcast`` (the caller has
    checked the tag vocabulary's size) it is broadcast, so the large user-tag
    side is never reshuffled by tag; otherwise adaptive execution decides.
    """
    joined = user_tags.join(broadcast_if(priors, broadcast), "tag", "inner")
    s_clicks = F.col("alpha") + F.col("clicks")
    s_pv = F.col("beta") + F.col("pv")
    return joined.select("user_id", "tag", "clicks", "pv",
                         s_clicks.alias("s_clicks"), s_pv.alias("s_pv"),
                         (s_clicks / s_pv).alias("smooth_ctr"), *keep)


def negative_feedback(smoothed: DataFrame, tags: DataFrame | None = None, below: float = 1.0,
                      broadcast: bool = False) -> DataFrame:
    """``user_id, tag, clicks, pv, score`` with ``score = smooth_ctr / tag_ctr < below``.

    Tags with a zero CTR give no score and drop out. Without ``tags``,
    ``smoothed`` holds ``tag_ctr`` already. ``broadcast`` as in ``smooth_ctr``.
    """
    if tags is not None:
        tag_ctr = tags.select("tag", (F.col("clicks") / F.col("pv")).alias("tag_ctr"))
        smoothed = smoothed.join(broadcast_if(tag_ctr, broadcast), "tag", "inner")
    scored = smoothed.select(
        "user_id", "tag", "clicks", "pv",
        F.try_divide(F.col("smooth_ctr"), F.col("tag_ctr")).alias("score"))
    return scored.where(F.col("score") < below)


def user_graylist(scores: DataFrame) -> DataFrame:
    """``user_id, tags``: each user's (tag, score) pairs sorted by tag then score.

    Scores hold one row per (user, tag), so every pair appears once without
    set semantics; the list per user is bounded by the tag vocabulary.
    """
    return scores.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("tag", "score"))).alias("tags"))


def graylist_text(lists: DataFrame) -> DataFrame:
    """Export form: ``user`` TAB ``tag@score`` joined by ``,``."""
    items = F.transform("tags", lambda t: F.concat_ws("@", t["tag"], t["score"].cast("string")))
    return lists.select(F.concat_ws("\t", "user_id", F.array_join(items, ",")).alias("value"))


def graylist_payloads(scores: DataFrame, places: int = 5) -> DataFrame:
    """``user_id, payload``: ``tag:S@clk:C,pv:P.0`` per gray-listed tag, sorted by tag, joined by ``#``.

    ``S`` is the score truncated toward zero to ``places`` decimals, written
    without trailing zeros; ``C`` and ``P`` are the user's raw counts.
    """
    entry = F.struct(
        F.col("tag"),
        F.concat(F.col("tag"), F.lit(":"), decimal_text(truncate_decimals("score", places), places),
                 F.lit("@clk:"), F.col("clicks").cast("string"),
                 F.lit(",pv:"), F.col("pv").cast("string"), F.lit(".0")).alias("text"))
    grouped = scores.groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return grouped.select("user_id", F.array_join(F.col("entries.text"), "#").alias("payload"))


def profile_rows(scores: DataFrame, version: str = "v1.0.0", places: int = 5) -> DataFrame:
    """``user_id, negative``: ``{version: [(tag, truncated score)]}`` sorted by tag."""
    pair = F.struct(F.col("tag"), truncate_decimals("score", places).alias("score"))
    grouped = scores.groupBy("user_id").agg(F.sort_array(F.collect_list(pair)).alias("pairs"))
    return grouped.select("user_id", F.create_map(F.lit(version), F.col("pairs")).alias("negative"))


def below_average_pairs(user_tags: DataFrame, min_pv: int = 10) -> DataFrame:
    """``user_id, tag``: pairs whose user clicks the tag less often than all users together.

    Only tags with more than ``min_pv`` impressions, and more than one for
    some user, are judged. Rates are compared as fractions, so equal ones never count as lower.
    """
    tags = (user_tags.groupBy("tag").agg(F.sum("clicks").alias("tag_clicks"), F.sum("pv").alias("tag_pv"),
                                         F.count(F.lit(1)).alias("users"))
            .where((F.col("tag_pv") > min_pv) & (F.col("tag_pv") > F.col("users"))))
    exact = "decimal(19)"
    lower = F.col("clicks").cast(exact) * F.col("tag_pv") < F.col("tag_clicks").cast(exact) * F.col("pv")
    return user_tags.join(tags, "tag").where(lower).select("user_id", "tag")


def backtest(later: DataFrame, gray: DataFrame, item_tags: DataFrame) -> DataFrame:
    """``day, gray, impressions, clicks, ctr``: how gray-listed articles did on later days.

    ``later`` holds impressions with their ``day``, ``gray`` the pairs
    ``user_id, tag``, ``item_tags`` each article's ``tags``. An impression is
    gray if its article carries any tag that is gray for its user. Users
    without gray tags and articles without tags are left out.
    """
    totals = later.groupBy("day", "user_id", "item_id").agg(
        F.sum("clicked").cast("long").alias("clicks"), F.count(F.lit(1)).alias("pv"))
    lists = gray.groupBy("user_id").agg(F.collect_list("tag").alias("gray_tags"))
    judged = (totals.join(item_tags.where(F.size("tags") > 0), "item_id").join(lists, "user_id")
              .withColumn("gray", F.arrays_overlap("tags", "gray_tags")))
    return (judged.groupBy("day", "gray").agg(F.sum("pv").alias("impressions"), F.sum("clicks").alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("impressions")))


def profile_tags(profiles: DataFrame, version: str = "v1.0.0") -> DataFrame:
    """``user_id, tags``: the distinct non-empty gray tags of each stored profile, maybe none."""
    tags = F.filter(tag_fields("negative", version), lambda tag: tag != "")
    return profiles.select("user_id", F.array_distinct(tags).alias("tags"))


def profile_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """``user_id, added, removed``: tags that changed between two tables of :func:`profile_tags`.

    A user without a row has no tags; users whose tags stayed are left out.
    """
    none = F.array().cast("array<string>")
    both = (before.withColumnRenamed("tags", "old").join(after.withColumnRenamed("tags", "new"), "user_id", "full")
            .select("user_id", F.coalesce("old", none).alias("old"), F.coalesce("new", none).alias("new")))
    return (both.select("user_id", F.sort_array(F.array_except("new", "old")).alias("added"),
                        F.sort_array(F.array_except("old", "new")).alias("removed"))
            .where((F.size("added") > 0) | (F.size("removed") > 0)))

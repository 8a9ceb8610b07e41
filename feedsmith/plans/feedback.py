"""Behaviour, click statistics and negative-feedback jobs over a folder of tables.

Each query function takes ``(spark, root)`` where ``root`` is a folder of
Parquet tables (``feed_events``, ``articles``, ``text_lists``, ...) and returns
a DataFrame. ``run_*`` functions also write their intermediate and final
outputs under an output folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import behavior as B
from ..operators import feedback as FB
from ..operators import stats as S
from ..functions.sizing import within
from ..session import cut_lineage
from ..sinks import serving
from ..sources.tables import table, text_list

GRAY_PREFIX = "gray:"
PUBLISH_AT = "2026-12-01 00:00:00"
AUDIT_AT = "2026-12-15 00:00:00"
PROFILE_VERSION = "v1.0.0"


def impressions(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return B.impressions(table(spark, root, "feed_events"), keep=keep)


def item_tags(spark: SparkSession, root: str) -> DataFrame:
    return B.item_tag_pairs(table(spark, root, "articles"))


def tags_bounded(item_tags: DataFrame) -> bool:
    """Whether per-tag tables may be broadcast: the store's tag vocabulary is within the limit."""
    return within(item_tags.select("tag").distinct())


def _user_tags(spark: SparkSession, root: str) -> DataFrame:
    return S.user_tag_stats(impressions(spark, root), item_tags(spark, root))


def _tags(spark: SparkSession, root: str) -> DataFrame:
    return S.tag_stats(_user_tags(spark, root))


# ---------------------------------------------------------------- behaviour

def select_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Click and view events of non-empty users on OS 1."""
    return B.select_behavior(table(spark, root, "feed_events"))


def explode_impressions(spark: SparkSession, root: str) -> DataFrame:
    """One row per item impression of the selected behaviour records."""
    return impressions(spark, root)


def write_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Tab-separated behaviour lines with their day (see ``sinks.text.write_by_day``)."""
    behavior = B.select_behavior(table(spark, root, "feed_events"), keep=("day",))
    return B.behavior_lines(behavior)


def attach_item_tags(spark: SparkSession, root: str) -> DataFrame:
    """Impressions of known articles with the article's text and video tags."""
    return B.attach_item_tags(impressions(spark, root), table(spark, root, "articles"))


def extract_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each article's text tags then video tags, in order."""
    return B.extract_tags(table(spark, root, "articles"))


def tag_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per impression and tag occurrence."""
    return B.tag_events(impressions(spark, root), table(spark, root, "articles"))


def tag_click_view_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, views and their ratio per tag over tag events (from per-item counts)."""
    return B.tag_click_view_ratio(tag_event_counts(spark, root))


def tag_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each tag on clicked and on viewed impressions."""
    return B.tag_event_counts(impressions(spark, root), table(spark, root, "articles"))


def clicks_by_page_source(spark: SparkSession, root: str) -> DataFrame:
    """Click impressions per page source without the excluded devices."""
    return B.clicks_by_page_source(impressions(spark, root),
                                   text_list(spark, root, "excluded_devices"))


def page_source_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Daily clicks, impressions and CTR per page source."""
    return B.page_source_ctr(impressions(spark, root, keep=("day",)))


# --------------------------------------------------------------- statistics

def item_stats(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and impressions per item."""
    return S.item_stats(impressions(spark, root))


def tag_item_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each item's totals credited to each distinct tag it carries."""
    return S.tag_item_stats(item_stats(spark, root), item_tags(spark, root))


def user_tag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, impressions and CTR per user and tag."""
    return _user_tags(spark, root)


def tag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, impressions and CTR per tag."""
    return _tags(spark, root).select("tag", "clicks", "pv", "ctr")


def tag_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per tag."""
    return S.tag_reach(_user_tags(spark, root))


def user_click_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per-tag totals, reach and means per reached user."""
    return S.tag_means(_tags(spark, root))


def low_ctr_items(spark: SparkSession, root: str, below: float = 0.35) -> DataFrame:
    """Items whose CTR is strictly below ``below``."""
    return S.low_ctr_items(item_stats(spark, root), below)


def user_tag_click_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-user summary: first tag's pv and CTR, and every seen tag with its global CTR."""
    user_tags = _user_tags(spark, root)
    return S.user_tag_summary(user_tags, S.tag_stats(user_tags),
                              tags_bounded(item_tags(spark, root)))


# ---------------------------------------------------------- negative feedback

def tag_priors(spark: SparkSession, root: str, min_mean_pv: float = 1, min_pv: float = 10,
               divisor: float = 30.0) -> DataFrame:
    """Per-tag smoothing prior from mean clicks and views per reached user."""
    return FB.tag_priors(S.tag_means(_tags(spark, root)), min_mean_pv, min_pv, divisor)


def _smoothed_and_tags(spark: SparkSession, root: str):
    user_tags = _user_tags(spark, root)
    tags = S.tag_stats(user_tags)
    priors = FB.tag_priors(S.tag_means(tags))
    return FB.smooth_ctr(user_tags, priors, tags_bounded(item_tags(spark, root))), tags


def smooth_user_tag_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed CTR per user and tag."""
    smoothed, _ = _smoothed_and_tags(spark, root)
    return smoothed.select("user_id", "tag", "s_clicks", "s_pv", "smooth_ctr")


def graylist_scores(user_tags: DataFrame, broadcast_tags: bool = False) -> DataFrame:
    """Gray-list rows from user-tag totals: ``user_id, tag, clicks, pv, score``.

    ``broadcast_tags`` broadcasts the per-tag tables (pass ``tags_bounded``).
    """
    # The tag's own rate comes along with its prior, so the totals over all users are taken once.
    means = S.tag_means(S.tag_stats(user_tags)).withColumn("tag_ctr", F.col("clicks") / F.col("pv"))
    priors = FB.tag_priors(means, keep=("tag_ctr",))
    return FB.negative_feedback(FB.smooth_ctr(user_tags, priors, broadcast_tags, keep=("tag_ctr",)))


def publish_graylist(spark: SparkSession, root: str) -> DataFrame:
    """(user, tag) pairs the user clicks less than the tag's average, with the score."""
    return graylist_scores(_user_tags(spark, root), tags_bounded(item_tags(spark, root)))


def user_graylist(spark: SparkSession, root: str) -> DataFrame:
    """Each user's gray-listed (tag, score) pairs in one sorted list."""
    return FB.user_graylist(publish_graylist(spark, root))


def graylist_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payload text per gray-listed user."""
    return FB.graylist_payloads(publish_graylist(spark, root))


def publish_profiles(spark: SparkSession, root: str, previous: DataFrame | None = None) -> DataFrame:
    """Profile snapshot after upserting this run's gray lists."""
    profiles = FB.profile_rows(publish_graylist(spark, root), PROFILE_VERSION)
    return serving.publish_profiles(profiles, previous)


def publish_entries(spark: SparkSession, root: str, now: str = PUBLISH_AT,
                    previous: DataFrame | None = None) -> DataFrame:
    """Key-value snapshot after upserting this run's payloads with a 90-day expiry."""
    return serving.publish_entries(graylist_payloads(spark, root), GRAY_PREFIX, now, 90, previous)


def read_back_entries(spark: SparkSession, root: str, at: str = AUDIT_AT) -> DataFrame:
    """Audit of the published entries at a later time."""
    # Written once: the entries and the keys to look up come from the same rows.
    payloads = cut_lineage(FB.graylist_payloads(publish_graylist(spark, root)))
    entries = serving.publish_entries(payloads, GRAY_PREFIX, PUBLISH_AT, 90)
    # One payload row per gray-listed user, so its keys are every user once.
    keys = payloads.select(F.concat(F.lit(GRAY_PREFIX), F.col("user_id")).alias("key"))
    return serving.read_back(keys, entries, at)


# ------------------------------------------------------------------ full job

def run_graylist(spark: SparkSession, user_tags: DataFrame, out: str,
                 now: str | dt.datetime = PUBLISH_AT, previous_profiles: DataFrame | None = None,
                 previous_entries: DataFrame | None = None) -> dict[str, str]:
    """Score, write and publish gray lists from user-tag totals.

    Writes ``user_tag_stats``, ``tag_stats``, ``graylist`` (10 text files,
    one line per user), a new ``profiles`` and ``entries`` snapshot and an
    ``audit`` table under ``out``. Each step reads the table the previous
    step wrote, which also cuts the lineage.
    """
    from ..sinks.text import write_text

    paths = {name: f"{out}/{name}" for name in
             ("user_tag_stats", "tag_stats", "graylist", "graylist_text", "profiles", "entries", "audit")}
    user_tags.write.mode("errorifexists").parquet(paths["user_tag_stats"])
    user_tags = spark.read.parquet(paths["user_tag_stats"])
    S.tag_stats(user_tags).write.mode("errorifexists").parquet(paths["tag_stats"])
    # The written per-tag table's row count is the proven bound for broadcasting it.
    scores = graylist_scores(user_tags, within(spark.read.parquet(paths["tag_stats"])))
    scores.write.mode("errorifexists").parquet(paths["graylist"])
    scores = spark.read.parquet(paths["graylist"])
    write_text(FB.graylist_text(FB.user_graylist(scores)), paths["graylist_text"], files=10)
    profiles = serving.publish_profiles(FB.profile_rows(scores, PROFILE_VERSION), previous_profiles)
    serving.write_snapshot(profiles, paths["profiles"])
    entries = serving.publish_entries(FB.graylist_payloads(scores), GRAY_PREFIX, now, 90,
                                      previous_entries)
    serving.write_snapshot(entries, paths["entries"])
    keys = scores.select(F.concat(F.lit(GRAY_PREFIX), F.col("user_id")).alias("key")).distinct()
    audit = serving.read_back(keys, spark.read.parquet(paths["entries"]), now)
    audit.write.mode("errorifexists").parquet(paths["audit"])
    return paths


def run_daily_counts(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Add the user-tag counts of days that are new since the last run, then replace the totals over all days.

    Read the totals with :func:`daily_totals`.
    """
    from ..sinks.versions import replace_parts
    from ..streaming.daily_counts import read_merged, update_daily_slices

    paths = {"slices": f"{out}/slices", "totals": f"{out}/totals"}
    update_daily_slices(spark, table(spark, root, "feed_events"), table(spark, root, "articles"), paths["slices"])
    replace_parts(read_merged(spark, paths["slices"]).withColumn("part", F.lit("all days")), paths["totals"], "part", ["all days"])
    return paths


def daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, tag, clicks, pv, days`` as the last :func:`run_daily_counts` left them."""
    from ..sinks.versions import read_parts

    return read_parts(spark, path, "user_id string, tag string, clicks long, pv long, days long", "part", "string").drop("part")


def merge_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, tag) totals over daily slices, with the number of days holding the pair."""
    from ..streaming.daily_counts import merged_counts
    return merged_counts(table(spark, root, "feed_events"), table(spark, root, "articles"))

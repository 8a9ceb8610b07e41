"""Jobs that start from raw log envelopes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import behavior as B
from ..operators import feedback as FB
from ..operators import stats as S
from ..sinks.versions import read_parts, replace_parts
from ..sources import logs as LG
from ..sources.tables import table
from .feedback import graylist_scores, run_graylist, tags_bounded

LAST_DAY = "2026-11-30"
DAYS = 30


def behavior_from_envelopes(envelopes: DataFrame) -> DataFrame:
    """Selected behaviour records (with ``day``) decoded from envelopes.

    A message needs code 3 or 4, a non-empty device id, OS 1 and at least
    one item id.
    """
    events = LG.decode_log_events(envelopes)
    behavior = B.select_behavior(events, keep=("day",))
    return behavior.where(F.size("item_ids") > 0)


def impressions_from_envelopes(envelopes: DataFrame) -> DataFrame:
    """``day, user_id, item_id, clicked, page_source``: one row per non-empty item id."""
    behavior = behavior_from_envelopes(envelopes)
    return B.explode_impressions(behavior, keep=("day",)).select(
        "day", "user_id", "item_id", "clicked", "page_source")


def extract_user_behavior(spark: SparkSession, root: str, last_day: str = LAST_DAY,
                          days: int = DAYS) -> DataFrame:
    """Impressions decoded from the envelopes of the requested day range."""
    envelopes = LG.read_daily_logs(table(spark, root, "log_envelopes"), last_day, days)
    return impressions_from_envelopes(envelopes)


def graylist_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Gray-list payload per user, computed from the raw envelopes of every day."""
    imps = impressions_from_envelopes(table(spark, root, "log_envelopes"))
    item_tags = B.item_tag_pairs(table(spark, root, "articles"))
    scores = graylist_scores(S.user_tag_stats(imps, item_tags), tags_bounded(item_tags))
    return FB.graylist_payloads(scores)


def run_extract_user_behavior(spark: SparkSession, root: str, out: str, last_day: str = LAST_DAY,
                              days: int = DAYS, impression_files: int = 20,
                              behavior_files: int | None = None) -> dict[str, str]:
    """Write behaviour records and impressions as lines by day, impressions with ``impression_files`` tasks.

    Only the requested days are read, and exactly those are replaced in both
    tables: a day that has become empty has no lines afterwards. Read them
    with :func:`extracted_lines`.
    """
    envelopes = LG.read_daily_logs(table(spark, root, "log_envelopes"), last_day, days)
    first, last = LG.day_range(last_day, days)
    wanted = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    paths = {"behavior": f"{out}/behavior", "impressions": f"{out}/impressions"}
    behavior = behavior_from_envelopes(envelopes)
    replace_parts(B.behavior_lines(behavior), paths["behavior"], "day", wanted, behavior_files)
    imps = B.explode_impressions(behavior, keep=("day",))
    lines = imps.select("day", F.concat_ws("\t", F.concat_ws("@", "user_id", "item_id"), F.col("clicked").cast("string"),
                                           F.col("page_source").cast("string")).alias("line"))
    replace_parts(lines, paths["impressions"], "day", wanted, impression_files)
    return paths


def extracted_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line, day`` of a table that :func:`run_extract_user_behavior` keeps."""
    return read_parts(spark, path, "line string", "day", "date")


def run_graylist_from_logs(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Decode envelopes, write impressions and statistics, then score and publish gray lists."""
    imps_path = f"{out}/impressions"
    impressions_from_envelopes(table(spark, root, "log_envelopes")).write.mode(
        "errorifexists").parquet(imps_path)
    imps = spark.read.parquet(imps_path)
    item_tags = B.item_tag_pairs(table(spark, root, "articles"))
    paths = run_graylist(spark, S.user_tag_stats(imps, item_tags), out)
    paths["impressions"] = imps_path
    return paths

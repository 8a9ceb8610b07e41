"""Jobs around published negative-feedback profiles: audit, change report, back-test, recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import behavior as B
from ..operators import feedback as FB
from ..operators import stats as S
from ..operators.recommend import recommended
from ..session import work_folder
from ..sinks import serving
from ..sources.tables import table
from .feedback import PROFILE_VERSION, impressions, item_tags, publish_graylist

LATEST = "2026-11-30"
BEFORE = "2026-11-23"


def stored_profiles(spark: SparkSession, root: str, day: str) -> DataFrame:
    """``user_id, negative`` as the serving store held them on ``day``."""
    return table(spark, root, "profile_snapshots").where(F.col("snapshot_day") == F.lit(day).cast("date")).select("user_id", "negative")


def recommend_unseen_articles(spark: SparkSession, root: str, day: str = LATEST) -> DataFrame:
    """Ten most clicked articles for every profiled user, without seen ones and gray-listed tags."""
    profiles = stored_profiles(spark, root, day)
    unwanted = FB.profile_tags(profiles, PROFILE_VERSION).select("user_id", F.explode("tags").alias("tag"))
    seen = impressions(spark, root)
    clicked = seen.where(F.col("clicked") == 1).groupBy("item_id").agg(F.count(F.lit(1)).alias("clicks"))
    candidates = table(spark, root, "articles").select("item_id").join(clicked, "item_id")
    return recommended(profiles.select("user_id"), seen.select("user_id", "item_id"), unwanted, candidates, item_tags(spark, root))


def graylist_backtest(spark: SparkSession, root: str, last_day: str = BEFORE) -> DataFrame:
    """Click-through rates after ``last_day`` of articles that the days up to it would gray-list, and of others."""
    imps = impressions(spark, root, keep=("day",))
    known = F.col("day") <= F.lit(last_day).cast("date")
    gray = FB.below_average_pairs(S.user_tag_stats(imps.where(known), item_tags(spark, root)))
    return FB.backtest(imps.where(~known), gray, B.item_tag_sets(table(spark, root, "articles")))


def graylist_profile_diff(spark: SparkSession, root: str, before: str = BEFORE, after: str = LATEST) -> DataFrame:
    """Users whose published gray tags changed between two days, with the tags added and removed."""
    old, new = (FB.profile_tags(stored_profiles(spark, root, day), PROFILE_VERSION) for day in (before, after))
    return FB.profile_diff(old, new)


def run_profile_audit(spark: SparkSession, root: str, out: str, day: str = LATEST) -> dict[str, str]:
    """Publish this run's gray lists over the profiles of ``day``, then look every known user up in the result.

    Writes the new snapshot and the audit rows under ``out``. Users are those
    of the gray list and of all stored snapshots.
    """
    paths = {name: f"{out}/{name}" for name in ("fresh", "profiles", "audit")}
    serving.write_snapshot(FB.profile_rows(publish_graylist(spark, root), PROFILE_VERSION), paths["fresh"])
    fresh = serving.read_snapshot(spark, paths["fresh"], serving.PROFILE_SCHEMA)
    serving.write_snapshot(serving.publish_profiles(fresh, stored_profiles(spark, root, day)), paths["profiles"])
    users = fresh.select("user_id").union(table(spark, root, "profile_snapshots").select("user_id"))
    published = serving.read_snapshot(spark, paths["profiles"], serving.PROFILE_SCHEMA)
    serving.write_snapshot(serving.audit_profiles(users, published, PROFILE_VERSION), paths["audit"])
    return paths


def read_back_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the profiles after publishing: every known user, and the list found for them."""
    return spark.read.parquet(run_profile_audit(spark, root, work_folder(spark, "profiles"))["audit"])

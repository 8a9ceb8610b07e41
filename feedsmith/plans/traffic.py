"""Jobs on what readers did: views behind clicks, related articles, traffic by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import traffic as TR
from ..sources.tables import table, text_list
from .feedback import impressions


def attribute_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Every click with the latest view of the same article by the same user."""
    return TR.attributed_clicks(impressions(spark, root, keep=("logged_at",)))


def related_articles(spark: SparkSession, root: str) -> DataFrame:
    """For every clicked article, the ten whose readers overlap most with its own."""
    clicks = impressions(spark, root).where(F.col("clicked") == 1)
    excluded = text_list(spark, root, "excluded_devices").select(F.col("line").alias("user_id"))
    return TR.related_articles(clicks, table(spark, root, "articles"), excluded)


def category_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily impressions, clicks and readers: all, by top category and by category."""
    return TR.category_traffic(impressions(spark, root, keep=("day",)), table(spark, root, "articles"),
                               table(spark, root, "tag_dictionary"))

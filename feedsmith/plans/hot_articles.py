"""The most clicked articles of every hour, from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_folder
from ..sources.schemas import TABLE_SCHEMAS
from ..streaming.hot_articles import follow_hot_articles, read_hot_articles


def run_hot_articles(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Bring the hot articles under ``out`` up to date with the events of the folder."""
    # Streams take single files only by pattern, and the table may be a file or a folder.
    return follow_hot_articles(spark, f"{root.rstrip('/')}/{{feed_events}}.parquet", TABLE_SCHEMAS["feed_events"], out)


def hourly_hot_articles(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most clicked articles of every hour, all events read as a stream."""
    out = work_folder(spark, "hot-articles")
    run_hot_articles(spark, root, out)
    return read_hot_articles(spark, out)

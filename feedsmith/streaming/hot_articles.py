"""The most clicked articles of every hour, kept up to date from the event stream.

Each batch of new events adds its clicks per hour and article to a table of
counts, under its own number, and ranks the days it touched again. An event
counts in the hour it was logged, however late it arrives: the counts are
kept in files, not in a window that closes. After a stop, Spark repeats the
unfinished batch under the same number, which replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import behavior as B
from ..sinks.versions import read_parts, replace_parts


def hourly_clicks(events: DataFrame) -> DataFrame:
    """``hour, item_id, clicks``: clicks per article and the hour they were logged in."""
    clicks = B.impressions(events, keep=("logged_at",)).where(F.col("clicked") == 1)
    return (clicks.groupBy(F.date_trunc("hour", "logged_at").alias("hour"), "item_id")
            .agg(F.count(F.lit(1)).alias("clicks")))


def hottest_per_hour(counts: DataFrame, top: int = 20) -> DataFrame:
    """``hour, rank, item_id, clicks``: the ``top`` articles of each hour, ties by ``item_id``."""
    totals = counts.groupBy("hour", "item_id").agg(F.sum("clicks").alias("clicks"))
    order = Window.partitionBy("hour").orderBy(F.desc("clicks"), "item_id")
    return (totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("hour", "rank", "item_id", "clicks"))


def follow_hot_articles(spark: SparkSession, events_path: str, events_schema: str, out: str, top: int = 20,
                        files_per_batch: int | None = None) -> dict[str, str]:
    """Take in all events that have arrived since the last call, then return the paths of the tables.

    ``out/hot`` holds the ranked articles by day, ``out/counts`` the clicks by
    day and batch, ``out/progress`` what has been read. Call it again with the
    same ``out`` to go on from there.
    """
    paths = {name: f"{out}/{name}" for name in ("hot", "counts", "progress")}
    reader = spark.readStream.schema(events_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def take_in(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        fresh = hourly_clicks(batch).withColumns({"day": F.to_date("hour"), "batch": F.lit(number)})
        replace_parts(fresh, paths["counts"], "batch", [number])
        counts = read_parts(session, paths["counts"], "hour timestamp, item_id string, clicks long, day date", "batch", "int")
        # A batch touches few days.
        days = [row["day"] for row in counts.where(F.col("batch") == number).select("day").distinct().collect()]
        if days:
            hot = hottest_per_hour(counts.where(F.col("day").isin(days)), top).withColumn("day", F.to_date("hour"))
            replace_parts(hot, paths["hot"], "day", days)

    query = (reader.parquet(events_path).writeStream.foreachBatch(take_in)
             .option("checkpointLocation", paths["progress"]).trigger(availableNow=True).start())
    query.awaitTermination()
    return paths


def read_hot_articles(spark: SparkSession, out: str) -> DataFrame:
    """The ranked articles that :func:`follow_hot_articles` keeps under ``out``."""
    return read_parts(spark, f"{out}/hot", "hour timestamp, rank int, item_id string, clicks long", "day", "date").drop("day")

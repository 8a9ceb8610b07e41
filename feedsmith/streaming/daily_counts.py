"""Per-day user-tag click counts kept as replaceable slices and merged into totals.

A slice holds, for one day, ``user_id, tag, clicks, pv``. Processing a day
again replaces its slice, also when nothing is left of it, so no day ever
counts twice (see ``sinks.versions``). Totals are a grouped sum over the slices.

Two drivers fill the slice table:

* ``update_daily_slices`` (batch) processes every day not yet present
  (resuming after a stop) or an explicit list of days (reprocessing).
* ``stream_daily_slices`` (Structured Streaming) reads events as a stream;
  each micro-batch writes its partial counts under its own batch id, which
  makes a replayed batch idempotent, and the query checkpoint resumes after
  a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import behavior as B
from ..sinks.versions import finished_parts, read_parts, replace_parts


def day_slices(imps: DataFrame, item_tags: DataFrame) -> DataFrame:
    """``day, user_id, tag, clicks, pv`` from impressions carrying ``day``."""
    per_item = imps.groupBy("day", "user_id", "item_id").agg(
        F.sum("clicked").cast("long").alias("clicks"), F.count(F.lit(1)).alias("pv"))
    return (per_item.join(item_tags, "item_id", "inner")
            .groupBy("day", "user_id", "tag")
            .agg(F.sum("clicks").alias("clicks"), F.sum("pv").alias("pv")))


def merge_slices(slices: DataFrame, one_row_per_day: bool = False) -> DataFrame:
    """``user_id, tag, clicks, pv, days``: totals over slices and the days holding the pair.

    Day slices written per day hold one row per (day, user, tag), so days
    are a row count; partial slices from stream batches may repeat a day
    and are first folded per day.
    """
    if not one_row_per_day:
        slices = slices.groupBy("day", "user_id", "tag").agg(
            F.sum("clicks").alias("clicks"), F.sum("pv").alias("pv"))
    return slices.groupBy("user_id", "tag").agg(
        F.sum("clicks").alias("clicks"), F.sum("pv").alias("pv"),
        F.count(F.lit(1)).alias("days"))


def merged_counts(events: DataFrame, articles: DataFrame) -> DataFrame:
    """Totals with day counts straight from events (no slice table)."""
    imps = B.impressions(events, keep=("day",))
    return merge_slices(day_slices(imps, B.item_tag_pairs(articles)), one_row_per_day=True)


def finished_days(spark: SparkSession, path: str) -> list:
    """Days that have a slice, empty ones too."""
    return finished_parts(spark, path, "day", "date")


def update_daily_slices(spark: SparkSession, events: DataFrame, articles: DataFrame, path: str,
                        days: list | None = None) -> list:
    """Write the slices of ``days`` (default: every day with events not yet written).

    Returns the days processed. The day list is read from the events'
    ``day`` values, one small aggregate.
    """
    if days is None:
        done = set(finished_days(spark, path))
        available = [r["day"] for r in events.select("day").distinct().collect()]
        days = sorted(d for d in available if d not in done)
    if not days:
        return []
    imps = B.impressions(events.where(F.col("day").isin(*days)), keep=("day",))
    replace_parts(day_slices(imps, B.item_tag_pairs(articles)), path, "day", days)
    return days


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Totals over the slice table (one row per day and pair: days are replaced whole)."""
    slices = read_parts(spark, path, "user_id string, tag string, clicks long, pv long", "day", "date")
    return merge_slices(slices, one_row_per_day=True)


def stream_daily_slices(spark: SparkSession, events_path: str, events_schema, articles: DataFrame,
                        slices_path: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Run a Structured Streaming query that appends partial day slices, then stop.

    Each micro-batch writes ``batch=<id>/day=.../`` with dynamic partition
    overwrite, so a batch replayed after a failure replaces its own output
    and nothing else. Totals are then
    ``merge_slices`` over the whole slice table. Uses ``availableNow`` so
    the call processes what is there and returns.
    """
    item_tags = B.item_tag_pairs(articles)
    reader = spark.readStream.schema(events_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(events_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        imps = B.impressions(batch, keep=("day",))
        slices = day_slices(imps, item_tags).withColumn("batch", F.lit(batch_id))
        (slices.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch", "day").parquet(slices_path))

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query

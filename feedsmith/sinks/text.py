"""Text sinks: line files with a chosen file count, optionally one folder per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import FIELD_SEP


def join_fields(*cols, sep: str = FIELD_SEP) -> F.Column:
    """One delimited line from columns; null fields are written as empty fields."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def write_text(lines: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists",
               value_col: str | None = None, sort_by: list | None = None) -> None:
    """Write one string column as text lines.

    The target must not exist unless another ``mode`` is asked for.
    ``files`` sets the file count. ``sort_by`` (columns or sort expressions
    over ``lines``) writes a globally ordered output through Spark's
    range-partitioned sort; with ``files`` the ordered partitions are then
    merged without another shuffle.
    """
    column = value_col or lines.columns[0]
    if sort_by:
        ordered = lines.orderBy(*sort_by)
        if files:
            ordered = ordered.coalesce(files)
        out = ordered.select(F.col(column).alias("value"))
    else:
        out = lines.select(F.col(column).alias("value"))
        if files:
            out = out.repartition(files) if files > 1 else out.coalesce(1)
    out.write.mode(mode).text(path)


def write_by_day(lines: DataFrame, path: str, day_col: str = "day", value_col: str = "line",
                 files: int | None = None) -> None:
    """Write lines into one ``day=YYYY-MM-DD`` folder per day.

    With dynamic partition overwrite, rerunning a day replaces only that
    day's folder; folders of other days are left as they are. Each task sorts its rows by day and writes one file per day
    it holds; no shuffle, so a heavy day is still written by many tasks.
    """
    out = lines.select(F.col(value_col).alias("value"), F.col(day_col).alias("day"))
    if files:
        # Round-robin into ``files`` tasks: at most ``files`` files per day,
        # and a heavy day is still spread over all of them.
        out = out.repartition(files)
    (out.sortWithinPartitions("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").text(path))

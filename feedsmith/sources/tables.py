"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import TABLE_SCHEMAS


def table(spark: SparkSession, root: str, name: str, infer: bool = False) -> DataFrame:
    """Read one table of the folder ``root``, with its declared schema unless ``infer``."""
    reader = spark.read
    if not infer and name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_list(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lines of one small line file kept in the ``text_lists`` table: ``line_no, line``."""
    lists = table(spark, root, "text_lists")
    return lists.where(F.col("list") == name).select("line_no", "line")

"""Tables whose parts, such as days, can be replaced as a whole.

No file is ever changed or removed. A write adds a new version of its parts
and then one commit, a single small file, that names them, so readers see
all of it or nothing. The latest committed version of a part counts. A part
can be committed without rows: it is then finished and empty.
"""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _commits(spark: SparkSession, path: str, key: str, kind: str) -> DataFrame:
    """``key, version``: the version that counts for each part; empty before the first write."""
    schema = f"{key} {kind}, version string"
    try:
        found = spark.read.schema(schema).parquet(f"{path}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], schema)
    return found.groupBy(key).agg(F.max("version").alias("version"))


def replace_parts(rows: DataFrame, path: str, key: str, parts: Iterable, files: int | None = None) -> None:
    """Make ``rows`` the whole content of the ``parts`` (values of the column ``key``) of the table at ``path``.

    Parts without rows become empty, all others stay as they are. ``files``
    sets how many tasks write, and so the most files of a part.
    """
    spark, kind = rows.sparkSession, rows.schema[key].dataType.simpleString()
    parts = list(parts)
    last = _commits(spark, path, key, kind).agg(F.max("version")).first()[0]
    version = f"{int(last.split('-')[0]) + 1 if last else 1:09d}-{uuid4().hex}"
    if files:
        rows = rows.repartition(files)
    (rows.where(F.col(key).isin(parts)).withColumn("version", F.lit(version)).write.mode("append")
     .partitionBy(key, "version").parquet(f"{path}/rows"))
    (spark.createDataFrame([(part, version) for part in parts], f"{key} {kind}, version string")
     .coalesce(1).write.mode("append").parquet(f"{path}/commits"))


def finished_parts(spark: SparkSession, path: str, key: str, kind: str) -> list:
    """All parts that have been written, empty ones too, in order."""
    return sorted(row[key] for row in _commits(spark, path, key, kind).collect())


def read_parts(spark: SparkSession, path: str, schema: str, key: str, kind: str) -> DataFrame:
    """Current rows of the table: the columns of ``schema`` and ``key``."""
    rows = spark.read.schema(f"{schema}, {key} {kind}, version string").parquet(f"{path}/rows")
    # A row for each part, such as a day.
    return rows.join(F.broadcast(_commits(spark, path, key, kind)), [key, "version"]).drop("version")

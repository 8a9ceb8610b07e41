"""Positions in a global order, and the first rows of one, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

# Ranks of an approximate percentile are off by one part in so many.
ACCURACY = 100_000


def ranked(rows: DataFrame, order: list[Column | str], name: str = "rank") -> DataFrame:
    """``rows`` with their position from 1 in the order of ``order``, which must leave no ties.

    Rows are range-partitioned and checkpointed; each partition numbers its
    own and adds what the partitions before it hold, a table with one row
    per partition.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(rows.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    own = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (placed.withColumn(name, own).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before"))


def first_rows(rows: DataFrame, order: Column, n: int, ties: Column | str | None = None) -> DataFrame:
    """The ``n`` rows with the smallest ``order`` (a number), then smallest ``ties``; all when there are fewer.

    An approximate percentile, whose error is bounded, gives a value that at
    least ``n`` rows reach. Only rows up to it are sorted: about ``n`` meet in
    the last task, however many partitions there are.
    """
    total = rows.count()
    if total <= n:
        return rows
    share = min(1.0, n / total + 2 / ACCURACY)
    cut = rows.agg(F.percentile_approx(order, F.lit(share), F.lit(ACCURACY))).first()[0]
    by = [order] if ties is None else [order, ties]
    return rows.where(order.isNull() | (order <= F.lit(cut))).orderBy(*by).limit(n)

"""Steps that several operators share: lineage cuts, ordered numbers, connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder, so that later steps start from there.

    A folder beside the warehouse is used only where ``spark.checkpoint.dir`` is unset.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def ordered_names(values: DataFrame, order: list[str], name: str) -> DataFrame:
    """Distinct rows with an integer that increases in the order of ``order`` (with gaps).

    The rows are sorted over the whole cluster; a row's number comes from its
    partition and its place there, so no task sees all of them.
    """
    return stored(values.orderBy(*order).withColumn(name, F.monotonically_increasing_id()))


def numbered(rows: DataFrame, within: list[str], order: list[str], name: str) -> DataFrame:
    """``rows`` with a gapless number from 0 within each group of equal ``within`` columns.

    Each partition numbers its own rows and adds what earlier partitions
    hold, so a group with most of the rows is numbered by many tasks. Rows
    are numbered as they lie in partitions, by ``order`` inside each.
    """
    rows = stored(rows.withColumn("_part", F.spark_partition_id()))
    keys = [*within, "_part"]
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(*(F.col(key).alias(f"_{key}") for key in keys),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = rows.withColumn("_local", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    same: Column = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    return (local.join(offsets, same)
            .withColumn(name, F.col("_before") + F.col("_local") - 1)
            .drop("_part", "_local", "_n", "_before", *(f"_{key}" for key in keys)))


def components(edges: DataFrame) -> DataFrame:
    """``vertex, component`` for every vertex of the edges ``a, b``; a component is named by its smallest vertex.

    Alternates large-star and small-star steps: every vertex hands its larger,
    then its smaller neighbours to the smallest vertex it knows, until all
    edges point at the smallest vertex of their component.
    """
    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct())
    state = None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
        both = pairs.union(pairs.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        pairs = stored(small.select("e.*").where("a <> b").distinct())
    return (pairs.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
            .union(pairs.select("b", "b").distinct()))

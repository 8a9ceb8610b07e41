"""Label-pair co-occurrence: documents holding both labels of listed pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if


def document_labels(docs: DataFrame) -> DataFrame:
    """Add ``label_set``: labels split at ``&``, cut at ``-`` then ``_``, distinct."""
    parts = F.split(F.coalesce(F.col("labels"), F.lit("")), "&", -1)
    base = F.transform(parts, lambda x: F.substring_index(F.substring_index(x, "-", 1), "_", 1))
    return docs.withColumn("label_set", F.array_distinct(base))


def label_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``label_a, label_b`` from ``a,b`` lines (split at the first comma); repeats kept."""
    value = F.col(line_col)
    has_comma = F.instr(value, ",") > 0
    return lines.select(
        F.when(has_comma, F.substring_index(value, ",", 1)).otherwise(value).alias("label_a"),
        F.when(has_comma, F.expr(f"substr({line_col}, instr({line_col}, ',') + 1)")).alias("label_b"))


def label_pair_documents(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``label_a, label_b, labels, payload``: one row per document and pair line it satisfies.

    Written as an equi-join on ``label_a`` (each document is exploded over
    its distinct labels) followed by a membership test for ``label_b``, so
    no document is compared with pairs it cannot match.
    """
    labelled = document_labels(docs.where(F.col("payload").isNotNull()))
    exploded = labelled.select("labels", "payload", "label_set",
                               F.explode("label_set").alias("label_a"))
    joined = exploded.join(pairs, "label_a", "inner")
    matched = joined.where(F.array_contains("label_set", F.col("label_b")))
    return matched.select("label_a", "label_b", "labels", "payload")


def label_pair_support(matches: DataFrame, broadcast: bool = False) -> DataFrame:
    """Add ``support``, the pair's row count.

    Counted with a grouped aggregate (partial counts map-side) and joined
    back on the pair, rather than a window: a pair holding a large share of
    all rows never gathers in one task. The support table has at most one
    row per listed pair; with ``broadcast`` (pair list size checked) it is
    broadcast, so the matches are not reshuffled by pair.
    """
    support = matches.groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("support"))
    return (matches.join(broadcast_if(support, broadcast), ["label_a", "label_b"], "inner")
            .select("label_a", "label_b", "support", "labels", "payload"))


def cap_pair_examples(stamped: DataFrame, keep: int = 100, above: int = 101) -> DataFrame:
    """Pairs with support above ``above`` keep their first ``keep`` rows by (labels, payload).

    The ranked part uses ``row_number() <= keep``, which Spark plans as a
    group limit applied before the shuffle, so each partition sends at most
    ``keep`` rows per pair.
    """
    from pyspark.sql import Window

    small = stamped.where(F.col("support") <= above)
    large = stamped.where(F.col("support") > above)
    order = Window.partitionBy("label_a", "label_b").orderBy("labels", "payload")
    capped = (large.withColumn("rn", F.row_number().over(order))
              .where(F.col("rn") <= keep).drop("rn"))
    return small.unionByName(capped)


def pair_lines(stamped: DataFrame) -> DataFrame:
    """Export form: ``a,b-support`` U+0001 labels U+0001 payload."""
    head = F.concat(F.col("label_a"), F.lit(","), F.coalesce(F.col("label_b"), F.lit("")),
                    F.lit("-"), F.col("support").cast("string"))
    return stamped.select(F.concat_ws("\u0001", head, "labels", "payload").alias("value"))

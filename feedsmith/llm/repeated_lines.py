"""Removal of repeated runs of lines with a suffix array over line numbers.

Equal lines get one integer, so a document is a sequence of integers.
Prefix doubling names longer and longer stretches: the name of ``2 ** (k + 1)``
lines comes from sorting the pairs of names of ``2 ** k`` lines. Suffixes with
equal names share a prefix of that length and lie side by side in the suffix
array: an interval with a common prefix. All but its first copy go. Together
the intervals cover every maximal repeated run, up to its last line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import free_name, ordered_names, stored

BLANK = " \t\x0b\x0c\r"


def repeated_line_runs(documents: DataFrame, min_chars: int = 60) -> DataFrame:
    """``doc_id, removed``: line numbers (from 0) of later copies of repeated runs, for documents that have some.

    A run is one or more neighbouring lines, blank ones left out, with
    ``min_chars`` characters together. It is a later copy if the same lines
    stand earlier: in a document of smaller ``doc_id``, or further up.

    Every line of a long repeated run lies in a repeated stretch that would be
    too short without its first or without its last line. So only these
    stretches are compared, and the suffix array is sorted no deeper than they are long.
    """
    split = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n", -1)
    filled = F.filter(F.transform(split, lambda line, place: F.struct(
        place.alias("place"), F.unhex(F.md5(line)).alias("digest"), F.length(line).alias("chars"),
        (F.length(F.btrim(line, F.lit(BLANK))) > 0).alias("filled"))), lambda line: line["filled"])
    lines = (documents.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(filled).alias("i", "line"))
             .select("doc_id", "i", "line.place", "line.digest", "line.chars"))
    names = ordered_names(lines.groupBy("digest").count().where("count > 1").select("digest"), ["digest"], "name")
    ordered = Window.partitionBy("doc_id").orderBy("i")
    run = Window.partitionBy("doc_id", "run").orderBy("i")
    enough = Window.partitionBy("doc_id", "run").orderBy("before").rangeBetween(Window.currentRow, min_chars - 1)
    # The same without the first line: up to so many lines, a stretch needs its first one to be long enough.
    tight = Window.partitionBy("doc_id", "run").orderBy("after").rangeBetween(Window.currentRow, min_chars - 1)
    level = stored(
        lines.join(names, "digest").dropDuplicates(["doc_id", "i"])
        .withColumn("run", F.col("i") - F.row_number().over(ordered))
        .withColumn("after", F.sum("chars").over(run)).withColumn("before", F.col("after") - F.col("chars"))
        .withColumn("length", F.count(F.lit(1)).over(enough))
        .withColumn("whole", F.sum("chars").over(enough) >= min_chars)
        .withColumn("most", F.greatest("length", F.count(F.lit(1)).over(tight)))
        .select("doc_id", "run", "i", "place", "name", "length", "most", "whole"))
    places = level.select("doc_id", "i", "place")
    longest = level.where("whole").agg(F.max("most")).first()[0] or 0
    copies, size = None, 1
    while size <= longest:
        # A stretch of ``length`` lines is named by its first and its last ``size`` lines.
        tail = level.select("doc_id", F.col("i").alias("last"), F.col("name").alias("tail"))
        stretch = (level.where(f"whole AND most >= {size} AND length < {2 * size}")
                   .withColumn("length", F.explode(F.sequence(F.greatest("length", F.lit(size)), F.least("most", F.lit(2 * size - 1)))))
                   .withColumn("last", F.col("i") + F.col("length") - size).join(tail, ["doc_id", "last"])
                   .select("doc_id", "i", "name", "tail", "length"))
        first = stretch.groupBy("name", "tail", "length").agg(
            F.min(F.struct("doc_id", "i")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        later = (stretch.join(first, ["name", "tail", "length"]).where("struct(doc_id, i) <> first")
                 .select("doc_id", F.explode(F.sequence("i", (F.col("i") + F.col("length") - 1).cast("int"))).alias("i")))
        copies = later if copies is None else copies.union(later)
        if 2 * size <= longest:
            pairs = level.withColumn("next", F.lead("name", size).over(run)).where("next IS NOT NULL")
            doubled = ordered_names(pairs.select("name", "next").distinct(), ["name", "next"], "both")
            level = stored(pairs.join(doubled, ["name", "next"]).drop("name", "next").withColumnRenamed("both", "name"))
        size *= 2
    if copies is None:
        return level.groupBy("doc_id").agg(F.collect_set("place").alias("removed")).where("false")
    return copies.join(places, ["doc_id", "i"]).groupBy("doc_id").agg(F.collect_set("place").alias("removed"))


def without_repeated_lines(documents: DataFrame, min_chars: int = 60) -> DataFrame:
    """``documents`` with later copies of repeated line runs deleted from ``text``.

    All rows and columns stay; ``removed_lines`` counts what was deleted. See
    :func:`repeated_line_runs` for what counts as a copy. A null text stays
    null, and rows without ``doc_id`` stay as they are. Rows that share a
    ``doc_id`` should be copies: lines are removed from all of them alike. A
    column ``removed_lines`` is replaced.
    """
    owner, places, split = (free_name(documents, name) for name in ("_owner", "_places", "_split"))
    removed = repeated_line_runs(documents.select("doc_id", "text"), min_chars).toDF(owner, places)
    lines = documents.join(removed, documents["doc_id"] == removed[owner], "left") \
        .withColumn(split, F.when(F.col(places).isNotNull(), F.split(documents["text"].cast("string"), "\n", -1)))
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), places)
    text = F.array_join(F.transform(kept, lambda place: F.get(split, place)), "\n")
    return lines.select(*(F.coalesce(text, F.col("text")).alias("text") if name == "text" else documents[name]
                          for name in documents.columns if name.lower() != "removed_lines"),
                        F.coalesce(F.size(places), F.lit(0)).alias("removed_lines"))

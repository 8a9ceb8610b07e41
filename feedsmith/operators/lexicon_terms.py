"""How well the segmentation lexicon fits a corpus, and which words it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lexicon import HAN_RANGE
from ..session import cut_lineage


def lexicon_coverage(segmented: DataFrame) -> DataFrame:
    """``label, characters, covered, coverage``: share of each label's characters in lexicon terms of two or more.

    ``segmented`` holds ``label, tokens``; a token of several characters is a lexicon term.
    """
    def characters(tokens):
        return F.aggregate(tokens, F.lit(0).cast("long"), lambda total, token: total + F.char_length(token))

    counts = segmented.select("label", characters(F.col("tokens")).alias("characters"),
                              characters(F.filter("tokens", lambda token: F.char_length(token) > 1)).alias("covered"))
    return (counts.groupBy("label").agg(F.sum("characters").alias("characters"), F.sum("covered").alias("covered"))
            .where(F.col("characters") > 0).withColumn("coverage", F.col("covered") / F.col("characters")))


def string_counts(texts: DataFrame, longest: int) -> DataFrame:
    """``term, n``: how often each string of up to ``longest`` characters occurs in unbroken Chinese text."""
    runs = texts.select(F.explode(F.split("text", f"[^{HAN_RANGE}]+")).alias("run")).where(F.col("run") != "")
    strings = F.flatten(F.transform("letters", lambda _, start: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(longest), F.char_length("run") - start)),
        lambda length: F.array_join(F.slice("letters", start + 1, length), ""))))
    return (runs.withColumn("letters", F.split("run", "")).select(F.explode(strings).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("n")))


def neighbours(strings: DataFrame, terms: DataFrame, buckets: int = 1 << 20) -> DataFrame:
    """``term, left_neighbours, right_neighbours``: how many ``strings`` (``term``) are a term with one more character before or after it.

    Only strings whose term shares a hash bucket with one of ``terms`` are
    grouped, so a few other terms come along. However many terms there are,
    the list of their buckets has ``buckets`` rows at most.
    """
    def bucket(rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)))

    inner = F.array(F.struct(F.expr("substring(term, 2)").alias("term"), F.lit(True).alias("left")),
                    F.struct(F.expr("left(term, char_length(term) - 1)").alias("term"), F.lit(False).alias("left")))
    wanted = F.broadcast(bucket(terms).select("bucket").distinct())
    return (bucket(strings.select(F.inline(inner))).join(wanted, "bucket", "left_semi")
            .groupBy("term").agg(F.count_if("left").alias("left_neighbours"), F.count_if(~F.col("left")).alias("right_neighbours")))


def missing_terms(texts: DataFrame, lexicon: DataFrame, longest: int = 4, min_count: int = 5, min_cohesion: int = 20,
                  min_neighbours: int = 3) -> DataFrame:
    """``term, n, cohesion, left_neighbours, right_neighbours``: likely words that ``lexicon`` (``term``) lacks.

    A word's characters occur together far more often than apart (cohesion:
    how many times more often than by chance, for the weakest cut), while
    what stands beside it varies.

    Every string is counted once, one character longer than terms may be: the
    neighbours of a term are the longer strings that start or end with it.
    Nearly all strings are rare. A part of a term is as frequent as the term, so
    rare strings are never looked up as parts, and of the longer strings only
    those around cohesive terms are grouped.
    """
    counts = cut_lineage(string_counts(texts, longest + 1))
    size = F.char_length("term")
    total = counts.where(size == 1).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = counts.where(F.col("n") >= min_count)
    frequent = (parts.where(size.between(2, longest))
                .join(lexicon.select("term").distinct(), "term", "left_anti"))
    cuts = frequent.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "term", "n", F.expr("left(term, cut)").alias("head"), F.expr("substring(term, cut + 1)").alias("tail"))
    # Products of counts outgrow 64 bits in a large corpus.
    wide = "decimal(19,0)"
    together, apart = F.col("n").cast(wide) * F.lit(total).cast(wide), F.col("heads").cast(wide) * F.col("tails").cast(wide)
    cohesive = (cuts.join(parts.select(F.col("term").alias("head"), F.col("n").alias("heads")), "head")
                .join(parts.select(F.col("term").alias("tail"), F.col("n").alias("tails")), "tail")
                .groupBy("term", "n").agg(
                    F.min(together.cast("double") / apart.cast("double")).alias("cohesion"),
                    F.bool_and(apart * F.lit(min_cohesion) <= together).alias("enough"))
                .where("enough").drop("enough"))
    cohesive = cut_lineage(cohesive)
    return (cohesive.join(neighbours(counts.where(size > 2), cohesive), "term")
            .where((F.col("left_neighbours") >= min_neighbours) & (F.col("right_neighbours") >= min_neighbours))
            .select("term", "n", "cohesion", "left_neighbours", "right_neighbours"))

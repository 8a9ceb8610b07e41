"""From a table of documents to packed training sequences.

Toxic documents go, then repeated lines, then near-duplicates; sources are
mixed to their target weights, and what the mix takes is packed. Every stage
takes ``(spark, docs, folder)``, ``folder`` holding the tables ``documents``
and ``labels``, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.mixing import mixed
from feedsmith.llm.queries import TOXIC_FROM, in_sequences, scored
from feedsmith.llm.repeated_lines import without_repeated_lines
from feedsmith.llm.shared import free_name, stored
from feedsmith.llm.similar_documents import similar_documents
from feedsmith.sources.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that the classifier finds toxic. Null and empty texts stay."""
    aside = free_name(docs, "_own_toxicity")
    clean = scored(spark, docs.withColumnRenamed("toxicity", aside), folder).where(F.col("toxicity") < TOXIC_FROM)
    return clean.drop("toxicity").withColumnRenamed(aside, "toxicity").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of repeated lines; those that held nothing else go. Null and empty texts stay."""
    aside = free_name(docs, "_own_lines")
    left = without_repeated_lines(docs.withColumnRenamed("removed_lines", aside)) \
        .where("removed_lines = 0 OR text RLIKE '[^ \\\\s]'")
    left = left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return left.drop("removed_lines").withColumnRenamed(aside, "removed_lines").select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return docs.join(similar_documents(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice."""
    times = mixed(docs).where("times > 0").select("doc_id", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("time")).select("doc_id")
    return docs.join(times, "doc_id").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all tokens in training sequences."""
    return in_sequences(docs)


STAGES = [("toxicity", drop_toxic), ("repeated lines", drop_repeated_lines), ("similar documents", drop_similar),
          ("source mix", mix_sources), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each starting from what the one before has written."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)

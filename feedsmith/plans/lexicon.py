"""Jobs on the segmentation lexicon: how well it covers the corpus, and which terms it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lexicon_terms import lexicon_coverage, missing_terms
from ..sources.tables import table, text_list
from .curation import segment_corpus


def segmentation_lexicon_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each label's characters that lexicon terms of several characters cover."""
    return lexicon_coverage(segment_corpus(spark, root))


def discover_lexicon_terms(spark: SparkSession, root: str) -> DataFrame:
    """Likely words of the corpus that the segmentation lexicon lacks."""
    lexicon = text_list(spark, root, "vocabulary").select(F.substring_index("line", "\u0001", 1).alias("term"))
    return missing_terms(table(spark, root, "labelled_docs"), lexicon)

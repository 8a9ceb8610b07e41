"""Segmented training documents: raw labelled text, positives, negatives, header terms.

``segment`` arguments are ``Column -> Column`` tokenizers such as
``functions.lexicon.segmenter``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import non_empty, split_words
from ..functions.ranking import first_rows

Segmenter = Callable[[Column], Column]


def segment_corpus(docs: DataFrame, segment: Segmenter) -> DataFrame:
    """``doc_id, label, tokens`` for labelled documents whose text gives tokens."""
    labelled = docs.where(non_empty("label"))
    tokens = labelled.select("doc_id", "label", segment(F.col("text")).alias("tokens"))
    return tokens.where(F.size("tokens") > 0)


def header_terms(rows: DataFrame, segment: Segmenter) -> Column:
    """Segmented title words, then publisher and keyword words split on spaces."""
    return F.concat(segment(F.col("title")), split_words("publisher"), split_words("keywords"))


def header_term_counts(rows: DataFrame, segment: Segmenter) -> DataFrame:
    """``term, n``: header term occurrences over all rows."""
    terms = rows.select(F.explode(header_terms(rows, segment)).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def positive_examples(curated: DataFrame, articles: DataFrame, segment: Segmenter,
                      boost: bool = False) -> DataFrame:
    """``label, title, tokens``: header terms plus segmented content, label 1.

    Each curated row pairs with every distinct content of an article with
    the same title. With ``boost`` each header term repeats
    ``1 + content_tokens // header_tokens`` times.
    """
    contents = (articles.where(non_empty("content"))
                .select("title", "content").distinct())
    joined = curated.join(contents, "title", "inner")
    head = header_terms(joined, segment)
    body = segment(F.col("content"))
    rows = joined.select("title", head.alias("head"), body.alias("body"))
    if boost:
        times = F.lit(1) + F.floor(F.size("body") / F.greatest(F.size("head"), F.lit(1))).cast("int")
        head_col = F.flatten(F.transform("head", lambda t: F.array_repeat(t, times)))
    else:
        head_col = F.col("head")
    return rows.select(F.lit(1).alias("label"), "title", F.concat(head_col, "body").alias("tokens"))


def negative_examples(corpus: DataFrame, segment: Segmenter, cap: int | None = 30_967) -> DataFrame:
    """``label, tokens``: segmented title+content of corpus lines, label -1, at most ``cap`` rows.

    Which lines stay is decided by a hash of their text, before they are
    segmented; those that stay are spread over all tasks again.
    """
    text = F.concat(F.coalesce("title", F.lit("")), F.coalesce("content", F.lit("")))
    lines = corpus.select(text.alias("text"))
    if cap is not None:
        kept = first_rows(lines, F.xxhash64("text"), cap)
        lines = kept if kept is lines else kept.repartition("text")
    return lines.select(F.lit(-1).alias("label"), segment(F.col("text")).alias("tokens"))


def token_lines(docs: DataFrame) -> DataFrame:
    """Export form: label, a space, then the space-joined tokens."""
    return docs.select(F.concat_ws(" ", F.col("label").cast("string"),
                                   F.array_join("tokens", " ")).alias("value"))

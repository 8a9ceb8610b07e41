"""Rules over a labelled corpus of ``category, title, content, extra`` lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import wordlists as W
from ..functions.columns import contains_any, contains_none, non_empty, unit_hash


def is_weak_positive(verbs: Iterable[str] = W.ANNOUNCEMENT_VERBS, appearance: Iterable[str] = W.APPEARANCE_VERBS,
                     excluded: Iterable[str] = W.GOSSIP_CATEGORIES) -> Column:
    """Whether a line has an announcement title outside gossip categories."""
    return contains_any("title", verbs) & contains_none("title", appearance) & contains_none("category", excluded)


def is_weak_negative(verbs: Iterable[str] = W.ANNOUNCEMENT_VERBS) -> Column:
    """Whether a line has no announcement verb in its title, and content and extra fields."""
    return contains_none("title", verbs) & non_empty("content") & non_empty("extra")


def weak_positives(corpus: DataFrame, verbs: Iterable[str] = W.ANNOUNCEMENT_VERBS,
                   appearance: Iterable[str] = W.APPEARANCE_VERBS,
                   excluded: Iterable[str] = W.GOSSIP_CATEGORIES) -> DataFrame:
    """``category, title, content`` of announcement titles outside gossip categories."""
    return corpus.where(is_weak_positive(verbs, appearance, excluded)).select("category", "title", "content")


def weak_negative_candidates(corpus: DataFrame,
                             verbs: Iterable[str] = W.ANNOUNCEMENT_VERBS) -> DataFrame:
    """Lines without announcement verbs whose content and extra fields are non-empty."""
    return corpus.where(is_weak_negative(verbs))


def weak_negatives(corpus: DataFrame, fraction: float = 0.15, seed: str = "1",
                   key: str = "value") -> DataFrame:
    """About ``fraction`` of the candidates, chosen by a hash of the whole line.

    Equal lines hash alike, so repeated lines are kept or dropped together,
    and the choice never depends on partitioning.
    """
    picked = weak_negative_candidates(corpus).where(unit_hash(seed, F.col(key)) < fraction)
    return picked.select("category", "title", "content")


def project_corpus(corpus: DataFrame) -> DataFrame:
    """``title, content`` of every qualifying line."""
    return corpus.select("title", "content")


def clean_release_candidates(corpus: DataFrame,
                             appearance: Iterable[str] = W.APPEARANCE_VERBS) -> DataFrame:
    """Whole lines with content and extra fields and no public-appearance verb in the title."""
    return (corpus.where(non_empty("content") & non_empty("extra")
                         & contains_none("title", appearance))
            .select("value"))


def sample_fraction(rows: DataFrame, key: str, fraction: float = 0.15, seed: str = "1") -> DataFrame:
    """Bernoulli sample by key hash: reproducible and independent of partitioning."""
    return rows.where(unit_hash(seed, F.col(key)) < fraction)

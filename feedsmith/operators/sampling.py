"""Reproducible splits and caps.

Every choice is a function of the row's own key (``unit_hash``), never of
row order or partitioning, so reruns and re-partitioned inputs agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import unit_hash
from ..functions.ranking import first_rows


def train_test_split(docs: DataFrame, key: str = "doc_id", test_fraction: float = 0.2,
                     seed: str = "1") -> DataFrame:
    """Add ``split``: ``test`` when ``hash(seed, key) < test_fraction``, else ``train``."""
    return docs.withColumn(
        "split", F.when(unit_hash(seed, F.col(key)) < test_fraction, "test").otherwise("train"))


def labelled_documents(docs: DataFrame, labels: tuple[int, ...] = (1, -1)) -> DataFrame:
    """Positive and negative documents (others, including null labels, left out)."""
    return docs.where(F.col("label").isin(*labels))


def take_first(rows: DataFrame, order: str, n: int = 30_967) -> DataFrame:
    """The first ``n`` rows by the numeric column ``order``."""
    return first_rows(rows, F.col(order), n)

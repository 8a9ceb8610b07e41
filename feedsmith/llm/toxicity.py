"""Toxicity scores from positive and unlabelled texts.

Confirmed toxic texts are the only labelled class. A linear classifier is
fitted with the non-negative positive-unlabelled risk: unlabelled texts count
as negatives, the share of toxic texts among them (the class prior) is taken
out again, and that corrected part is kept from going below zero, which is
what stops a flexible model from calling every unlabelled text clean.

A word is described by itself and its first letters, so that endings the
training texts never showed still count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
WORD = re.compile(r"\w+")
CACHED_WORDS = 60_000


@lru_cache(CACHED_WORDS)
def word_features(word: str) -> frozenset[int]:
    """Hashed features of a lower-case word: the word and its beginnings of 4 to 6 letters."""
    parts = {word} | {word[:n] + "*" for n in (4, 5, 6) if len(word) >= n}
    return frozenset(crc32(part.encode("utf-8", "replace")) % BUCKETS for part in parts)


def text_features(text: str | None) -> np.ndarray:
    """Distinct features of a whole text; empty for null and empty texts."""
    found: set[int] = set()
    for word in set(WORD.findall((text or "").lower())):
        found |= word_features(word)
    return np.fromiter(found, np.int32, len(found))


def telling_features(positive: list[np.ndarray], unlabelled: list[np.ndarray], share: float = 0.02,
                     ratio: float = 3.0) -> np.ndarray:
    """Mask of the features that a ``share`` of the toxic texts (3 at least) holds, ``ratio`` times as often as other texts.

    Everything else in long texts is noise that would add up.
    """
    toxic = np.bincount(np.concatenate([*positive, np.empty(0, np.int32)]).astype(int), minlength=BUCKETS)
    other = np.bincount(np.concatenate([*unlabelled, np.empty(0, np.int32)]).astype(int), minlength=BUCKETS)
    return (toxic >= max(3, share * len(positive))) & (toxic * len(unlabelled) > ratio * other * len(positive))


def fit_nnpu(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, seed: int = 0,
             epochs: int = 40, batch: int = 256, rate: float = 0.05, decay: float = 0.0) -> np.ndarray:
    """Weights of the features, with the intercept last.

    Each step takes a batch of either class and follows the gradient of
    ``prior * loss(P, +) + max(0, loss(U, -) - prior * loss(P, -))`` for the
    logistic loss (Adam steps). When the second part is negative the step
    goes up that part instead.
    """
    rng = np.random.default_rng(seed)
    size = BUCKETS + 1
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    weights[-1] = np.log(prior / (1 - prior))

    def sample(rows: list[np.ndarray], picked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = [len(rows[i]) for i in picked]
        columns = np.concatenate([rows[i] for i in picked]) if picked.size else np.empty(0, np.int32)
        owner = np.repeat(np.arange(picked.size), lengths)
        scores = np.bincount(owner, weights[columns], picked.size) + weights[-1]
        return columns, owner, 1 / (1 + np.exp(-np.clip(scores, -30, 30)))

    steps = 0
    for _ in range(epochs):
        order = rng.permutation(len(unlabelled))
        for start in range(0, len(order), batch):
            steps += 1
            p_columns, p_owner, p = sample(positive, rng.integers(0, len(positive), batch))
            u_columns, u_owner, u = sample(unlabelled, order[start:start + batch])
            corrected = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
            if corrected >= 0:
                p_slope, u_slope = prior * (p - 1) - prior * p, u
            else:
                p_slope, u_slope = prior * p, -u
            p_slope, u_slope = p_slope / len(p), u_slope / len(u)
            slope = (np.bincount(p_columns, p_slope[p_owner], size) + np.bincount(u_columns, u_slope[u_owner], size)
                     + decay * weights)
            slope[-1] = p_slope.sum() + u_slope.sum()
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope * slope
            weights -= rate * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-6)
    return weights


def telling_weights(documents: DataFrame, labels: DataFrame, positives: int = 4000, unlabelled: int = 12000,
                    members: int = 2, prior: float | None = None) -> dict[int, float] | None:
    """Mean feature weights of ``members`` classifiers, the intercept under ``BUCKETS``; None without toxic examples.

    ``labels`` (``doc_id, toxic``) names the rows that may teach. At most
    ``positives`` toxic texts and ``unlabelled`` others are used, the first
    by a hash of their ids; their class is known only where it is toxic. The
    class prior is the toxic share of the labelled rows unless given.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    prior = prior if prior is not None else labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not prior:
        return None
    prior = min(max(prior, 1e-3), 0.5)
    chance = F.xxhash64(F.lit("training"), "doc_id")
    toxic = labels.where("toxic = 1").select("doc_id", F.lit(1).alias("toxic")).orderBy(chance).limit(positives)
    others = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.lit(0).alias("toxic")) \
        .orderBy(chance).limit(unlabelled)
    # At most ``positives + unlabelled`` ids: small whatever the size of the corpus.
    texts = documents.select("doc_id", "text").join(F.broadcast(toxic.union(others)), "doc_id")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"],
                                "features": [np.sort(text_features(text)) for text in frame["text"]]})
        # Workers outlive their task and stand beside the memory of later steps.
        word_features.cache_clear()

    described = texts.repartition(48, "doc_id").mapInPandas(describe, "doc_id long, toxic int, features array<int>") \
        .dropDuplicates(["toxic", "features"])
    member = F.when(F.col("toxic") == 1, F.sequence(F.lit(0), F.lit(members - 1))) \
        .otherwise(F.array(F.pmod(F.xxhash64("doc_id"), F.lit(members)).cast("int")))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["toxic", "doc_id"])
        rows = {label: [np.asarray(x, np.int32) for x in frame["features"][frame["toxic"] == label]] for label in (0, 1)}
        if not rows[0] or not rows[1]:
            return pd.DataFrame({"feature": [], "weight": []})
        telling = telling_features(rows[1], rows[0])
        weights = fit_nnpu(*([x[telling[x]] for x in rows[label]] for label in (1, 0)), prior=prior,
                           seed=int(frame["member"].iloc[0]))
        found = np.r_[np.flatnonzero(telling), BUCKETS]
        return pd.DataFrame({"feature": found, "weight": weights[found]})

    fitted = (described.withColumn("member", F.explode(member)).groupBy("member").applyInPandas(fit, "feature int, weight double")
              .groupBy("feature").agg((F.sum("weight") / members).alias("weight")))
    return {row["feature"]: row["weight"] for row in fitted.collect()} or None


def toxicity(documents: DataFrame, weights: dict[int, float] | None) -> DataFrame:
    """``documents`` with ``toxicity``: 0 to 1, higher when the text is more likely toxic.

    Only the text decides, all of it. Null and empty texts get the score of a
    text without telling words; without a classifier every score is 0.
    """
    if weights is None:
        return documents.withColumn("toxicity", F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = shared.value
        known = _TellingParts(weights)
        for batch in texts:
            sums = np.fromiter((sum(map(weights.get, known.of(text))) for text in batch), float, len(batch))
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums + weights[BUCKETS], -30, 30))))

    return documents.withColumn("toxicity", score(F.col("text").cast("string")))


class _TellingParts(dict):
    """The features with a weight that a word has; words without any share one empty set."""

    def __init__(self, weights: dict[int, float]) -> None:
        super().__init__()
        self.weights, self.none = weights, frozenset()

    def __missing__(self, word: str) -> frozenset[int]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        parts = frozenset(x for x in word_features.__wrapped__(word) if x in self.weights) or self.none
        self[word] = parts
        return parts

    def of(self, text: str | None) -> frozenset[int]:
        return self.none.union(*filter(None, map(self.__getitem__, set(WORD.findall((text or "").lower())))))

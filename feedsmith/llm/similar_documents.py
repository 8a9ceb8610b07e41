"""Similarity join of documents on word shingles, by chosen paths.

Every document is a set of MinHash tokens. A run starts with all documents
in one bucket and splits it: each bucket picks some of the possible tokens
by a hash of its path, and documents that hold a picked token meet in a
bucket of their own. Large buckets are split again, unless a split leaves
most of a bucket together: such documents are alike, and comparing them is
the work to be done. Runs repeat until the wanted recall is reached.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .near import SIMILARITY, candidates, jaccard_at_least, linked, minhashes, shingles, sizes_allow
from .shared import components, stored

TOKENS = 64
SHARED_TOKENS = 2.0
# Chance that a similar pair shares no bucket at the end of one run, however
# deep: the fixed point of f = exp(-SHARED_TOKENS * (1 - f)).
MISSED_BY_RUN = 0.2032


def chosen_paths(sets: DataFrame, similarity: float, recall: float, small: int) -> DataFrame:
    """``id, bucket``: the buckets in which documents of ``id, tokens`` are to be compared.

    A similar pair shares about ``SHARED_TOKENS`` picked tokens at each split.
    Buckets of ``small`` members or fewer, and those that keep half of the
    bucket they come from, aren't split again.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(MISSED_BY_RUN))
    picked = int(SHARED_TOKENS / (similarity * TOKENS) * (1 << 30))
    open_ = sets.select("id", "tokens", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long"))).alias("bucket"),
                        F.lit(0).cast("long").alias("used"), F.lit(None).cast("long").alias("n"))
    done = []
    while True:
        split = (open_.select("id", "bucket", "used", "n", F.posexplode("tokens").alias("place", "token"))
                 .where("(shiftright(used, place) & 1) = 0")
                 .where(F.xxhash64("bucket", "place", "token").bitwiseAND((1 << 30) - 1) < picked)
                 .select("id", F.xxhash64("bucket", "place", "token", F.lit("child")).alias("bucket"),
                         F.expr("used | shiftleft(1L, place)").alias("used"), F.col("n").alias("parent")))
        sizes = split.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        split = stored(split.join(sizes, "bucket"))
        large = (F.col("n") > small) & (F.col("parent").isNull() | (F.col("n") * 2 < F.col("parent")))
        done.append(split.where(~large).select("id", "bucket"))
        rest = split.where(large)
        if rest.isEmpty():
            break
        open_ = rest.join(sets, "id").select("id", "tokens", "bucket", "used", "n")
    found = done[0]
    for part in done[1:]:
        found = found.union(part)
    return found


def tokens_agree(similarity: float) -> callable:
    """Quick test on sketches: share of equal tokens, four standard deviations below ``similarity`` at least."""
    least = TOKENS * similarity - 4 * math.sqrt(TOKENS * similarity * (1 - similarity))

    def agree(frame: pd.DataFrame, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        tokens = np.stack(frame["tokens"].to_numpy()).astype(np.uint16)
        return (tokens[i] == tokens[j]).sum(axis=1) >= least

    return agree


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY, recall: float = 0.998,
                      small: int = 1000) -> DataFrame:
    """Class and number of links of each document.

    Documents link when the Jaccard similarity of their five-word shingles
    (lower-cased, split at white space) reaches ``similarity``. Returns
    ``doc_id, class_id`` (smallest ``doc_id`` reachable by links, itself
    included), ``n_links`` (other documents linked directly) and ``kept``
    (the document is the one that stands for its class). Texts with equal
    shingles are compared once and counted as often as they occur. Null texts
    and texts without words link with nothing. Rows without ``doc_id`` are
    left out, repeated rows count once, other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .where("doc_id IS NOT NULL")

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            found = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                values = shingles(text)
                found.append((doc_id, hashlib.md5(values.tobytes()).digest(), minhashes(values, TOKENS).view(np.int32))
                             if len(values) else (doc_id, None, None))
            yield pd.DataFrame(found, columns=["doc_id", "digest", "tokens"])

    sketches = stored(texts.mapInPandas(sketch, "doc_id long, digest binary, tokens array<int>").dropDuplicates(["doc_id"]))
    distinct = stored(sketches.where("digest IS NOT NULL").groupBy("digest")
                      .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("tokens").alias("tokens")))
    members = chosen_paths(distinct.select("id", "tokens"), similarity, recall, small)
    likely = stored(linked(candidates(members, distinct.select("id", "weight", "tokens")), tokens_agree(similarity)))
    members = likely.select("id", "bucket").distinct()
    wanted = distinct.join(members.select("id").distinct(), "id").select(F.col("id").alias("doc_id"), "weight")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield pd.DataFrame({"id": frame["doc_id"], "weight": frame["weight"],
                                "shingles": [shingles(text).tobytes() for text in frame["text"]]})

    records = texts.join(wanted, "doc_id").select("doc_id", "weight", "text") \
        .mapInPandas(sets, "id long, weight long, shingles binary")
    links = stored(linked(candidates(members, records), sizes_allow(similarity), jaccard_at_least(similarity)))
    classes = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = (distinct.select("digest", "id", "weight").join(counts, "id", "left")
             .join(classes.withColumnRenamed("vertex", "id"), "id", "left")
             .select("digest", F.coalesce("component", "id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    return (sketches.select("doc_id", "digest").join(known, "digest", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))

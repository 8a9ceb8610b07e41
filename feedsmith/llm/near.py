"""Word shingles, MinHash sketches and pair comparison inside buckets.

Near-duplicate search works in three steps: every record names the buckets
it falls into, records that share a bucket are compared, and only per-record
sums and one link to the smallest similar record leave the comparison. Pairs
themselves are never written out. A bucket with many members is compared in
blocks, each pair of blocks in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 5
SIMILARITY = 0.8
CACHED_WORDS = 300_000
BLOCK = 512
LINKS = "bucket long, id long, links long, root long"


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return value


_hashes = _WordHashes()


def shingles(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of every ``width`` neighbouring words, lower-cased.

    A shorter text has one shingle of all its words, a text without words none.
    """
    words = (text or "").lower().split()
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(width, len(words))
    count = len(words) - width + 1
    mixed = np.zeros(count, np.uint64)
    for start in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[start:start + count]
    mixed ^= mixed >> np.uint64(33)
    mixed *= np.uint64(0xFF51AFD7ED558CCD)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


@lru_cache
def _mixers(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    return random.integers(0, 2**64, count, np.uint64), random.integers(0, 2**64, count, np.uint64) | np.uint64(1)


def minhashes(values: np.ndarray, count: int) -> np.ndarray:
    """``count`` 32-bit MinHash values of a non-empty set of 64-bit hashes."""
    flip, odd = _mixers(count)
    low = np.full(count, 2**64 - 1, np.uint64)
    for start in range(0, len(values), 4096):
        low = np.minimum(low, ((values[start:start + 4096, None] ^ flip) * odd).min(axis=0))
    return (low >> np.uint64(32)).astype(np.uint32)


def candidates(members: DataFrame, records: DataFrame, block: int = BLOCK) -> DataFrame:
    """Rows to compare: ``records`` once for each shared bucket and pair of blocks there.

    ``members`` holds ``id, bucket``, ``records`` holds ``id, weight`` and what
    the comparison needs. Buckets with one member go first, by counts alone.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = (members.join(sizes, "bucket").groupBy("id").agg(F.collect_list(F.struct("bucket", "n")).alias("met"))
           .withColumn("buckets", F.sort_array(F.col("met.bucket"))))
    rows = (records.join(met, "id").withColumn("met", F.explode("met"))
            .withColumn("bucket", F.col("met.bucket"))
            .withColumn("blocks", F.ceil(F.col("met.n") / block))
            .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("met", "blocks", "other"))
    return rows.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "id")


def linked(rows: DataFrame, quick: Callable, exact: Callable | None = None) -> DataFrame:
    """Compare the rows of :func:`candidates` pair by pair, as ``bucket, id, links, root``.

    ``quick(frame, i, j)`` and ``exact(frame, i, j)`` say which pairs of row
    numbers are similar. A pair that shares several buckets counts in the
    smallest one. ``links`` sums the weights of the similar records met in a
    bucket, ``root`` is the smallest record reached from there.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, ["bucket", "low", "high"]):
            yield compare_frame(frame, quick, exact)

    return rows.mapInPandas(compare, LINKS)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Batches of sorted rows, cut so that no group of equal keys is split."""
    rest = None
    for frame in batches:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        if not len(frame):
            continue
        last = np.logical_and.reduce([frame[key].to_numpy() == frame[key].iloc[-1] for key in keys])
        cut = len(frame) - int(last.sum())
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        rest = frame.iloc[cut:].reset_index(drop=True)
    if rest is not None:
        yield rest


def compare_frame(frame: pd.DataFrame, quick: Callable, exact: Callable | None) -> pd.DataFrame:
    frame = frame.drop_duplicates(["bucket", "low", "high", "id"]).reset_index(drop=True)
    bucket, own, ids = (frame[key].to_numpy() for key in ("bucket", "own", "id"))
    across = frame["low"].to_numpy() != frame["high"].to_numpy()
    edges = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (frame["low"].to_numpy()[1:] != frame["low"].to_numpy()[:-1])
                                 | (frame["high"].to_numpy()[1:] != frame["high"].to_numpy()[:-1])])
    sizes = np.diff(np.r_[edges, len(frame)])
    lengths = frame["buckets"].map(len).to_numpy()
    shared = np.full((len(frame), lengths.max()), np.iinfo(np.int64).max)
    shared[np.arange(shared.shape[1]) < lengths[:, None]] = np.concatenate(frame["buckets"].to_numpy())
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for i, j in _pairs(edges, sizes):
        for test in (lambda i, j: ~across[i] | (own[i] != own[j]), lambda i, j: quick(frame, i, j),
                     lambda i, j: _meet_here_first(shared, bucket, i, j),
                     lambda i, j: exact(frame, i, j) if exact else np.ones(len(i), bool)):
            if len(i):
                similar = test(i, j)
                i, j = i[similar], j[similar]
        left.append(i)
        right.append(j)
    i, j = np.concatenate(left), np.concatenate(right)
    weight = frame["weight"].to_numpy()
    links = np.bincount(i, weight[j], len(frame)) + np.bincount(j, weight[i], len(frame))
    root = np.arange(len(frame))
    while True:
        lower = root.copy()
        np.minimum.at(lower, i, root[j])
        np.minimum.at(lower, j, root[i])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    found = links > 0
    return pd.DataFrame({"bucket": bucket[found], "id": ids[found], "links": links[found].astype(np.int64),
                         "root": ids[root[found]]})


def _pairs(starts: np.ndarray, sizes: np.ndarray, most: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs inside the groups, many groups of one size at a time."""
    for size in np.unique(sizes[sizes > 1]):
        first, second = np.triu_indices(size, 1)
        at = starts[sizes == size]
        step = max(1, most // len(first))
        for begin in range(0, len(at), step):
            base = at[begin:begin + step, None]
            yield (base + first).ravel(), (base + second).ravel()


def _meet_here_first(shared: np.ndarray, bucket: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether the records of a pair share no smaller bucket than the one they are compared in."""
    first = np.ones(len(i), bool)
    for column in range(shared.shape[1]):
        ask = np.flatnonzero(first & (shared[i, column] < bucket[i]))
        if not len(ask):
            break
        first[ask] = (shared[j[ask]] != shared[i[ask], column][:, None]).all(axis=1)
    return first


def sizes_allow(similarity: float) -> Callable:
    """Quick test on packed sets: sizes so different that the sets cannot be similar fail."""

    def allow(frame: pd.DataFrame, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        size = frame["shingles"].map(len).to_numpy()
        return np.minimum(size[i], size[j]) >= similarity * np.maximum(size[i], size[j])

    return allow


def jaccard_at_least(similarity: float) -> Callable:
    """Exact test on packed sets (sorted 64-bit values): Jaccard similarity of ``similarity`` or more."""

    def similar(frame: pd.DataFrame, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        sets = [np.frombuffer(packed, np.uint64) for packed in frame["shingles"]]
        order = np.argsort(i, kind="stable")
        result = np.zeros(len(i), bool)
        for part in np.split(order, np.flatnonzero(np.diff(i[order])) + 1):
            own, others = sets[i[part[0]]], [sets[k] for k in j[part]]
            sizes = np.array([len(other) for other in others])
            values = np.concatenate(others)
            hit = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            common = np.add.reduceat(hit, np.r_[0, np.cumsum(sizes)[:-1]], dtype=np.int64)
            result[part] = common >= similarity * (len(own) + sizes - common) - 1e-9
        return result

    return similar

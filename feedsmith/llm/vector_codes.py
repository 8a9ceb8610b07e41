"""Compression of vectors to short codes: one small codebook for each part of a vector.

The nearest entry is found by Orchard's search. Every entry keeps the others
sorted by distance; the search follows the list of the best entry so far,
moves to the list of any better one it meets, skips entries it has seen, and
ends where a list goes beyond twice the current distance, since nothing
behind that can be nearer.

All arithmetic is on integers, so that codes and codebooks don't depend on
how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import stored

SCALE = 4096
# Scaled components beyond this count as this, so that squared distances fit 64 bits.
MOST = 1 << 26


def usable(embedding: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return embedding.isNotNull() & ~F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def scaled_parts(vectors: pd.Series, parts: int) -> np.ndarray:
    """Vectors of one length as ``floor(SCALE * x)``, cut into ``parts`` equal parts (zeros fill up the last)."""
    whole = np.stack(vectors.to_numpy()).astype(float)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return np.clip(np.floor(SCALE * whole), -MOST, MOST).astype(np.int64) \
        .reshape(len(whole), parts, whole.shape[1] // parts)


class Orchard:
    """Nearest entries of one codebook by squared Euclidean distance, ties to the lower number."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        apart = ((entries[:, None] - entries) ** 2).sum(axis=2)
        self.lists = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.lists, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry for each point, and the squared distance to it."""
        best = np.zeros(len(points), np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((len(points), len(self.entries)), bool)
        seen[:, 0] = True
        place = np.zeros(len(points), np.int64)
        active = np.arange(len(points))
        while True:
            active = active[place[active] < len(self.entries)]
            # Twice the distance is four times its square.
            active = active[self.apart[best[active], place[active]] <= 4 * distance[active]]
            if not len(active):
                return best, distance
            entry = self.lists[best[active], place[active]]
            place[active] += 1
            new = ~seen[active, entry]
            asked, entry = active[new], entry[new]
            seen[asked, entry] = True
            found = ((points[asked] - self.entries[entry]) ** 2).sum(axis=1)
            better = (found < distance[asked]) | (found == distance[asked]) & (entry < best[asked])
            moved = asked[better]
            best[moved], distance[moved], place[moved] = entry[better], found[better], 0


def _by_length(frame: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
    for length, same in frame.groupby(frame["embedding"].map(len)):
        yield int(length), same


def learned_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> dict[int, np.ndarray]:
    """Codebooks of ``vectors`` (``vec_id, embedding``), as arrays of part, entry and component for each vector length.

    A codebook starts as that part of the vectors with the smallest ``vec_id``.
    Each round gives every vector's parts to their nearest entries, then moves
    every entry to the rounded-down mean of what it got; entries without any
    stay. Vectors that aren't :func:`usable` are left out; with fewer vectors
    than ``entries`` there are fewer entries. Tasks send only sums per entry.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable(F.col("embedding")))
    first = Window.partitionBy(F.size("embedding")).orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
    start = vectors.withColumn("place", F.row_number().over(first)).where(F.col("place") <= entries).toPandas()
    books = {length: scaled_parts(same.sort_values("place")["embedding"], parts).transpose(1, 0, 2).copy()
             for length, same in _by_length(start)}

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orchards = {length: [Orchard(book) for book in own] for length, own in books.items()}
        totals = {length: np.zeros((*own.shape[:2], own.shape[2] + 1), np.int64) for length, own in books.items()}
        for frame in batches:
            for length, same in _by_length(frame):
                points = scaled_parts(same["embedding"], parts)
                for part, orchard in enumerate(orchards[length]):
                    code, _ = orchard.nearest(points[:, part])
                    np.add.at(totals[length][part], code, np.pad(points[:, part], ((0, 0), (0, 1)), constant_values=1))
        for length, total in totals.items():
            cells = np.flatnonzero(total.any(axis=2).ravel())
            yield pd.DataFrame({"length": length, "cell": cells, "sums": pd.Series(list(total.reshape(-1, total.shape[2])[cells]), dtype=object)})

    for _ in range(rounds if books else 0):
        found = (vectors.select("embedding").mapInPandas(sums, "length int, cell int, sums array<long>")
                 .select("length", "cell", F.posexplode("sums").alias("place", "sum"))
                 .groupBy("length", "cell", "place").agg(F.sum("sum").alias("sum"))
                 .groupBy("length", "cell").agg(F.sort_array(F.collect_list(F.struct("place", "sum")))["sum"].alias("sums")))
        moved = {length: own.copy() for length, own in books.items()}
        for row in found.collect():
            *total, count = row["sums"]
            own = moved[row["length"]]
            own[row["cell"] // own.shape[1], row["cell"] % own.shape[1]] = np.array(total, np.int64) // count
        books = moved
    return books


def codebook_digest(books: dict[int, np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, by vector length, part, entry and place."""
    numbers = np.concatenate([np.empty(0, np.int64), *(books[length].ravel() for length in sorted(books))])
    return hashlib.sha256(",".join(map(str, numbers.tolist())).encode()).hexdigest()


def compressed(vectors: DataFrame, books: dict[int, np.ndarray], parts: int = 8) -> DataFrame:
    """``vectors`` with ``code`` (an entry number for each part) in place of ``embedding``, and ``error``.

    ``error`` is the sum of the squared distances between scaled parts and
    their entries. Vectors that aren't :func:`usable` are left out, all other
    rows and columns stay; columns ``code`` and ``error`` are replaced.
    """

    @F.pandas_udf("code array<int>, error long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        orchards = {length: [Orchard(book) for book in own] for length, own in books.items()}
        for batch in batches:
            codes, errors = np.zeros((len(batch), parts), np.int64), np.zeros(len(batch), np.int64)
            frame = pd.DataFrame({"embedding": batch.to_numpy()})
            for length, same in _by_length(frame):
                points = scaled_parts(same["embedding"], parts)
                for part, orchard in enumerate(orchards[length]):
                    codes[same.index, part], distance = orchard.nearest(points[:, part])
                    errors[same.index] += distance
            yield pd.DataFrame({"code": pd.Series(list(codes), dtype=object), "error": errors})

    kept = vectors.where(usable(F.col("embedding").cast("array<double>")))
    if not books:
        return kept.drop("embedding").withColumns({"code": F.lit(None).cast("array<int>"), "error": F.lit(None).cast("long")})
    coded = kept.withColumn("embedding", encode(F.col("embedding").cast("array<double>")))
    return coded.withColumns({"code": F.col("embedding.code"), "error": F.col("embedding.error")}).drop("embedding")


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the errors of all rows with the same ``label`` together (nulls are equal).

    The sums are stored before they are joined back, so that Spark can split
    a label that most rows have over several tasks.
    """
    coded = stored(coded)
    sums = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    return coded.drop("label_error").join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")

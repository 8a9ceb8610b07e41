"""Near-duplicate vectors by learned binary codes (iterative quantisation).

A rotation learned on a sample turns centred vectors into 64 balanced bits.
Tables index short stretches of the code, and of codes by further rotations,
so that similar vectors, whose codes differ in few bits, meet in some table.
There are as many tables as it takes for pairs at the threshold to meet.
What meets is compared by Hamming distance, then by the vectors themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .near import candidates, linked
from .shared import components, stored

BITS = 64
SAMPLE = 10_000
# Vectors that share a key by chance: comparing so many costs about as much as one more table.
BUCKET = 200


class Index(NamedTuple):
    """How vectors are coded: the first ``BITS`` columns of ``projection`` give the code, all of them the keys."""

    mean: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    most_bits: int

    def bits(self, unit: np.ndarray) -> np.ndarray:
        return (unit - self.mean) @ self.projection >= 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """One key for each table, from bits that no other table uses."""
        each = BITS // self.key_bits
        places = np.arange(self.tables)
        starts = places // each * BITS + places % each * self.key_bits
        keys = places[None, :] + np.zeros((len(bits), 1), np.int64)
        for place in range(self.key_bits):
            keys = (keys << 1) | bits[:, starts + place]
        return keys


def learn_rotation(vectors: np.ndarray, rounds: int = 50, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection (dimensions x ``BITS``) whose signs lose the least.

    Alternates between the codes for a rotation and the rotation that fits
    the codes best. Vectors with fewer dimensions than bits are first spread
    over random directions.
    """
    random = np.random.default_rng(seed)
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    _, _, axes = np.linalg.svd(centred.T @ centred)
    axes = axes[:BITS].T
    if axes.shape[1] < BITS:
        axes = axes @ random.normal(size=(axes.shape[1], BITS))
    reduced = centred @ axes
    rotation = np.linalg.qr(random.normal(size=(BITS, BITS)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(reduced.T @ np.where(reduced @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return mean, axes @ rotation


def fitted_index(unit: np.ndarray, count: int, similarity: float, recall: float) -> Index:
    """Index for ``count`` vectors like the sample ``unit``, in which a share ``recall`` of similar pairs meets.

    The share is measured on partners of the sample, turned towards other
    vectors until their cosine is just ``similarity``. Longer keys, which
    more vectors need, get more tables.
    """
    random = np.random.default_rng(1)
    own = unit[random.integers(0, len(unit), 4000)]
    aside = unit[random.integers(0, len(unit), len(own))] - unit[random.integers(0, len(unit), len(own))]
    aside += random.normal(size=own.shape) * 1e-3
    aside -= np.einsum("ij,ij->i", aside, own)[:, None] * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partners = similarity * own + math.sqrt(max(0.0, 1 - similarity ** 2)) * aside

    key_bits = min(32, max(1, round(math.log2(max(count, 1) / BUCKET))))
    mean, projection = learn_rotation(unit)
    index = Index(mean, projection, key_bits, BITS // key_bits, BITS)
    differ = index.bits(own) ^ index.bits(partners)
    most_bits = max(24, int(np.quantile(differ.sum(axis=1), 0.999)))
    met, tables, projections = np.zeros(len(own), bool), 0, [projection]
    while True:
        for start in range(0, BITS - key_bits + 1, key_bits):
            met |= ~differ[:, start:start + key_bits].any(axis=1)
            tables += 1
            if met.mean() >= recall:
                return Index(mean, np.hstack(projections), key_bits, tables, most_bits)
        # Random rotations: learned ones could settle on the same bits again.
        projections.append(learn_rotation(unit, 0, len(projections))[1])
        fresh = index._replace(projection=projections[-1])
        differ = fresh.bits(own) ^ fresh.bits(partners)


def similar_vectors(vectors: DataFrame, similarity: float = 0.9, sample: int = SAMPLE, recall: float = 0.98) -> DataFrame:
    """Links and components of vectors with a cosine of ``similarity`` or more.

    Takes ``vec_id, embedding`` and returns ``vec_id, n_links`` (other vectors
    linked directly), ``component_id`` (smallest ``vec_id`` reachable by links,
    itself included) and ``kept``, one row per input row. Null, empty and zero
    vectors and those with null or non-finite components link with nothing.
    Vectors link only with others of their length. Equal ones are compared once.

    Each length has an index of its own, fitted on ``sample`` vectors; every vector is indexed. Links
    that are reported are exact. Of the pairs with a cosine of just
    ``similarity`` about a share ``recall`` is found, of closer ones more,
    however many vectors there are.
    """
    ids = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = ids.where(F.size("embedding") > 0).where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))).where(
        F.exists("embedding", lambda x: x != 0))
    distinct = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.countDistinct("vec_id").alias("weight")))
    lengths = distinct.groupBy(F.size("embedding").alias("n")).agg(F.sum("weight").alias("vectors")).collect()
    if not lengths:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    links = reduce(DataFrame.union, [_links(distinct.where(F.size("embedding") == row["n"]), row["vectors"], similarity, sample, recall)
                                     for row in lengths])
    grouped = components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("vertex", "id")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (distinct.join(counts, "id", "left").join(grouped, "id", "left")
             .select("embedding", F.coalesce("component", "id").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links")))
    return (ids.join(found, "embedding", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _links(distinct: DataFrame, count: int, similarity: float, sample: int, recall: float) -> DataFrame:
    """Links between different vectors of one length."""
    known = distinct.select("embedding", F.xxhash64("id").alias("chance")).orderBy("chance").limit(sample)
    index = fitted_index(_unit(known.toPandas()["embedding"]), count, similarity, recall)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            bits = index.bits(_unit(frame["embedding"]))
            code = np.packbits(bits[:, :BITS], axis=1)
            yield frame.assign(code=code.view(np.int64).ravel(), keys=list(index.keys(bits)))

    coded = stored(distinct.mapInPandas(encode, "embedding array<double>, id long, weight long, code long, keys array<long>"))

    def near(frame: pd.DataFrame, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        code = frame["code"].to_numpy().view(np.uint64)
        return np.bitwise_count(code[i] ^ code[j]) <= index.most_bits

    def alike(frame: pd.DataFrame, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        unit = _unit(frame["embedding"])
        return np.einsum("ij,ij->i", unit[i], unit[j]) >= similarity

    return stored(linked(candidates(coded.select("id", F.explode("keys").alias("bucket")), coded.drop("keys")), near, alike))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(float) if len(vectors) else np.zeros((0, 1))
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=5e-324)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)

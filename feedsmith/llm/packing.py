"""Packing of tokenised documents into sequences of a fixed length.

Documents are cut at full windows; what is left of each goes into a histogram
of lengths. Combinations of two or three lengths that fill a window are given
repeat counts by non-negative least squares against that histogram, and a
greedy pass packs what rounding leaves over. The plan depends on the window,
not on the number of documents, and every piece finds its place by its rank
among the pieces of its length.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import numbered

WINDOW = 2048
CACHED_UNITS = 400_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNIT = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[^\S \n]")


class _Encoder(dict):
    """Token ids of texts as packed 32-bit numbers, remembering the words met so far.

    Tokens never run from a word into the white space behind it, so a text
    can be encoded word by word, each with the white space before it.
    """

    def __init__(self, path: str, special: dict[str, int]) -> None:
        import tiktoken

        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.encode = lambda text: encoding.encode(text, allowed_special="all")
        self.special = tuple(special)

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= CACHED_UNITS:
            self.clear()
        packed = np.array(self.encode(unit), "<u4").tobytes()
        if len(unit) < 64:
            self[unit] = packed
        return packed

    def packed(self, text: str) -> bytes:
        if OTHER_SPACE.search(text) or any(name in text for name in self.special):
            return np.array(self.encode(text), "<u4").tobytes()
        return b"".join(map(self.__getitem__, UNIT.findall(text)))


@lru_cache(1)
def encoder(path: str, special: tuple[tuple[str, int], ...]) -> _Encoder:
    """One encoder for each Python worker, kept from task to task."""
    return _Encoder(path, dict(special))


def combinations_of(window: int) -> np.ndarray:
    """Two or three lengths that fill the window, three to a row with 0 for none."""
    lengths = np.arange(1, window)
    half = (window - lengths) // 2
    found = np.stack([np.r_[lengths, lengths, lengths], np.r_[window - lengths, lengths, half],
                      np.r_[0 * lengths, window - 2 * lengths, window - lengths - half]], axis=1)
    found = found[(found[:, 1] > 0) & (found[:, 2] >= 0)]
    return np.unique(np.sort(found, axis=1), axis=0)


def fitted_repeats(combinations: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeats that bring the combinations' lengths closest to the histogram (multiplicative updates)."""
    used = combinations > 0
    wanted = np.where(used, histogram[combinations], 0).sum(axis=1).astype(float)
    repeats = wanted / 3
    for _ in range(rounds):
        made = np.bincount(combinations[used], np.broadcast_to(repeats[:, None], used.shape)[used], len(histogram))
        repeats *= wanted / np.maximum(np.where(used, made[combinations], 0).sum(axis=1), 1e-12)
    return repeats


def packing_plan(histogram: np.ndarray, window: int = WINDOW) -> pd.DataFrame:
    """Where the pieces of each length go: ``length, first`` (rank), ``sequence, offset``, in order of length and rank.

    ``histogram[n]`` counts the pieces of ``n`` tokens. The piece of rank
    ``first + k`` goes to ``sequence + k``, up to the next row's ``first``.
    """
    left, placed, plan, sequence = histogram.astype(np.int64).copy(), np.zeros(window + 1, np.int64), [], 0

    def place(lengths: list[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for length in lengths:
            plan.append((length, int(placed[length]), sequence, offset))
            placed[length] += times
            left[length] -= times
            offset += length
        sequence += times

    if left[window]:
        place([window], int(left[window]))
    shapes = combinations_of(window)
    # Pairs first: a long piece has no other partner than the one that completes it.
    for shapes in (shapes[shapes[:, 0] == 0], shapes[shapes[:, 0] > 0]):
        shapes = shapes[np.where(shapes > 0, left[shapes] > 0, True).all(axis=1)]
        repeats = fitted_repeats(shapes, left)
        for k in np.argsort(-repeats, kind="stable"):
            lengths = [int(x) for x in shapes[k] if x]
            times = min(round(repeats[k]), *(int(left[x]) // lengths.count(x) for x in lengths))
            if times:
                place(lengths, times)
    while left.any():
        room, lengths, free = window, [], left.copy()
        while (fits := np.flatnonzero(free[:room + 1])).size:
            lengths.append(int(fits[-1]))
            free[lengths[-1]] -= 1
            room -= lengths[-1]
        place(lengths, min(int(left[x]) // lengths.count(x) for x in set(lengths)))
    return pd.DataFrame(plan, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"], ignore_index=True)


def packed(documents: DataFrame, ranks: str, end: int = 1, window: int = WINDOW, special: dict[str, int] | None = None) -> DataFrame:
    """Pieces of all documents with their places in sequences of ``window`` tokens.

    ``ranks`` is the path of a byte-level BPE vocabulary in tiktoken's format,
    readable on every executor. A document is its tokens and the id ``end``;
    a null text is an empty one. Returns a row per piece: ``doc_id, start``
    (tokens of the document before it), ``length, ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens, sequence_id, offset``. Each
    row of ``documents`` is packed, repeated ones too; other columns are
    ignored. ``special`` names tokens that have one id wherever their name
    occurs in a text.
    """
    last, names = np.array([end], "<u4").tobytes(), tuple((special or {}).items())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            found = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = encoder(ranks, names).packed(text) + last
                found += [(doc_id, start // 4, len(piece) // 4, crc32(piece), len(ids) // 4)
                          for start in range(0, len(ids), 4 * window) if (piece := ids[start:start + 4 * window])]
            yield pd.DataFrame(found, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pieces = numbered(texts.mapInPandas(cut, schema), ["length"], ["doc_id", "start"], "rank")
    # One row per length, at most ``window`` of them.
    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    plan = packing_plan(histogram, window)
    keys = plan["length"].to_numpy() * 2**48 + plan["first"].to_numpy()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            at = np.searchsorted(keys, frame["length"].to_numpy() * 2**48 + frame["rank"].to_numpy(), "right") - 1
            row = plan.iloc[at]
            yield frame.assign(sequence_id=row["sequence"].to_numpy() + frame["rank"].to_numpy() - row["first"].to_numpy(),
                               offset=row["offset"].to_numpy()).drop(columns="rank")

    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank").mapInPandas(
        place, f"{schema}, sequence_id long, offset long")

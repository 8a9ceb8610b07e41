"""Byte-level BPE: texts to token ids and back.

The pairs of neighbouring tokens of a word stand in a segment tree by rank.
Its root names the leftmost pair of the lowest rank; merging that pair changes
three leaves and the nodes above them, so a word of n bytes takes n log n
steps, however long it is. Short words take those steps side by side, many
trees in one array. Words that come again are looked up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = regex.compile(r" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ASCII_WORD = re.compile(r" ?[A-Za-z]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
# Pieces with the white space before them: no token runs from a word into what is behind it.
UNIT = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[^\S \n]")
CACHED_UNITS = 100_000
UNITS_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 1000
SHORT = 7  # as a power of two
CELLS = 1 << 16
NONE = 1 << 62


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


def added_tokens(path: str) -> dict[str, int]:
    """Names and ids of the tokens that a vocabulary file has beside those of its model."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class PairTree:
    """Ranks of the pairs at each place of a word, as a tree whose root is the lowest rank's leftmost place."""

    def __init__(self, ranks: list[int]) -> None:
        self.width = 1 << max(0, len(ranks) - 1).bit_length()
        self.nodes = [NONE] * (2 * self.width)
        for place, rank in enumerate(ranks):
            self.nodes[self.width + place] = rank * self.width + place if rank < NONE else NONE
        for node in range(self.width - 1, 0, -1):
            self.nodes[node] = min(self.nodes[2 * node], self.nodes[2 * node + 1])

    def put(self, place: int, rank: int) -> None:
        nodes, node = self.nodes, self.width + place
        nodes[node] = rank * self.width + place if rank < NONE else NONE
        while node > 1:
            node >>= 1
            nodes[node] = min(nodes[2 * node], nodes[2 * node + 1])


class BytePairs:
    """Encoder and decoder for a vocabulary file of the ``tokenizers`` library with a byte-level BPE model.

    Added tokens of the file, such as ``<|endoftext|>``, are one id wherever
    their text occurs.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            known = json.load(file)
        bytes_of = byte_characters()
        ids = known["model"]["vocab"]
        self.texts = {number: bytes(map(bytes_of.__getitem__, token)) for token, number in ids.items()}
        self.single = np.array([ids[character] for character, _ in sorted(bytes_of.items(), key=lambda item: item[1])])
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in known["model"]["merges"]]
        self.made = np.array([ids[left + right] for left, right in pairs])
        keys = np.array([ids[left] << 32 | ids[right] for left, right in pairs])
        self.ranks = np.append(np.argsort(keys), NONE)
        self.pairs = np.append(keys[self.ranks[:-1]], NONE)
        self.rank_of = dict(zip(keys.tolist(), range(len(keys))))
        self.added = {token["content"]: token["id"] for token in known["added_tokens"]}
        self.texts |= {number: content.encode() for content, number in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.parts = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.added else None
        self.units: dict[str, bytes] = {}

    def merged(self, word: bytes) -> bytes:
        """Ids of one word: its bytes, with the leftmost pair of the lowest rank merged until none is left."""
        tokens = self.single[np.frombuffer(word, np.uint8)].tolist()
        last = len(tokens)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))

        def rank(place: int) -> int:
            return self.rank_of.get(tokens[place] << 32 | tokens[after[place]], NONE) if after[place] < last else NONE

        tree = PairTree([rank(place) for place in range(last)])
        while tree.nodes[1] < NONE:
            merge, place = divmod(tree.nodes[1], tree.width)
            gone = after[place]
            tokens[place], tokens[gone], after[place] = int(self.made[merge]), -1, after[gone]
            if after[gone] < last:
                before[after[gone]] = place
            tree.put(gone, NONE)
            tree.put(place, rank(place))
            if before[place] >= 0:
                tree.put(before[place], rank(before[place]))
        return np.array([token for token in tokens if token >= 0], "<u4").tobytes()

    def merged_together(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of up to ``width`` bytes (a power of two), a tree for each and a merge in all of them at a time."""
        count, lengths = len(words), np.array([len(word) for word in words])
        inside = np.arange(width) < lengths[:, None]
        # One more place on either side stands for the ends of a word; no pair holds its token.
        tokens = np.full((count, width + 2), -1)
        tokens[:, 1:-1][inside] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.arange(1, width + 3), (count, 1))
        before = np.tile(np.arange(-1, width + 1), (count, 1))
        nodes = np.full((count, 2 * width), NONE)

        def leaves(row: np.ndarray, place: np.ndarray) -> np.ndarray:
            left, right = tokens[row, place], tokens[row, after[row, place]]
            key = np.where((left < 0) | (right < 0), NONE - 1, left << 32 | right)
            at = np.searchsorted(self.pairs, key)
            return np.where(self.pairs[at] == key, self.ranks[at] * width + place - 1, NONE)

        rows, places = np.nonzero(inside)
        nodes[rows, width + places] = leaves(rows, places + 1)
        for level in range(width.bit_length() - 2, -1, -1):
            start = 1 << level
            nodes[:, start:2 * start] = np.minimum(nodes[:, 2 * start:4 * start:2], nodes[:, 2 * start + 1:4 * start:2])
        active = np.arange(count)
        while len(active := active[nodes[active, 1] < NONE]):
            merge, place = np.divmod(nodes[active, 1], width)
            place += 1
            gone = after[active, place]
            follows = after[active, gone]
            tokens[active, place], tokens[active, gone] = self.made[merge], -1
            after[active, place], before[active, follows] = follows, place
            front = before[active, place]
            has_front = front > 0
            row = np.concatenate([active, active, active[has_front]])
            changed = np.concatenate([gone, place, front[has_front]])
            node = width + changed - 1
            nodes[row, node] = leaves(row, changed)
            while node[0] > 1:
                node >>= 1
                nodes[row, node] = np.minimum(nodes[row, 2 * node], nodes[row, 2 * node + 1])
        ends = 4 * np.cumsum((tokens >= 0).sum(axis=1))
        packed = tokens[tokens >= 0].astype("<u4").tobytes()
        return [packed[start:end] for start, end in zip([0, *ends.tolist()], ends.tolist())]

    def _learn(self, units: Iterable[str]) -> None:
        """Encode units that aren't known yet and remember them, and the words in them."""
        known, compound, words = self.units, {}, set()
        for unit in units:
            if unit.isalpha() or unit[0] == " " and unit[1:].isalpha():
                words.add(unit)
            else:
                parts = (ASCII_WORD if unit.isascii() else WORD).findall(unit)
                words.update(parts)
                if len(parts) > 1:
                    compound[unit] = parts
        texts = [word for word in words if word not in known]
        words = [text.encode("utf-8", "replace") for text in texts]
        bits = np.frexp(np.fromiter(map(len, words), float, len(words)) - 0.5)[1]
        for width in np.unique(bits).tolist():
            same = np.flatnonzero(bits == width).tolist()
            for start in range(0, len(same), step := max(1, CELLS >> max(width, 0))):
                part = same[start:start + step]
                plain = [words[k] for k in part]
                found = self.merged_together(plain, 1 << max(width, 0)) if width <= SHORT else map(self.merged, plain)
                known.update(zip([texts[k] for k in part], found))
        for unit, parts in compound.items():
            known[unit] = b"".join([known[part] for part in parts])

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of whole texts, each packed as little-endian 32-bit numbers."""
        waiting, size = [], 0
        for text in texts:
            units: list[str] = []
            for part in self.parts.split(text) if self.parts else [text]:
                units += [part] if part in self.added else (WORD if OTHER_SPACE.search(part) else UNIT).findall(part)
            waiting.append(units)
            size += len(units)
            if size >= UNITS_AT_ONCE:
                yield from self._looked_up(waiting)
                waiting, size = [], 0
        yield from self._looked_up(waiting)

    def _looked_up(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.units) >= CACHED_UNITS or not self.units:
            self.units = {content: np.array([number], "<u4").tobytes() for content, number in self.added.items()}
        self._learn({unit for units in texts for unit in units if unit not in self.units})
        for units in texts:
            yield b"".join(map(self.units.__getitem__, units))

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(1)
def coder(path: str) -> BytePairs:
    """One coder for each Python worker, kept from task to task."""
    return BytePairs(path)


def _smaller(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Parts of the batches, so that a task holds the results of few texts at once."""
    for batch in batches:
        for start in range(0, max(len(batch), 1), ROWS_AT_ONCE):
            yield batch.iloc[start:start + ROWS_AT_ONCE]


def encoded(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``documents`` with ``token_ids``: the ids of ``text``, packed as little-endian unsigned 32-bit numbers.

    ``vocabulary`` is the path of the vocabulary file, readable on every
    executor. Null and empty texts have no ids. All rows and columns stay; a
    column ``token_ids`` is replaced.
    """

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in _smaller(texts):
            yield pd.Series(list(coder(vocabulary).encode(part)), dtype=object)

    return documents.withColumn("token_ids", encode(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def decoded(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` with ``text``, the text of the packed ``token_ids``; null counts as no ids.

    All rows and columns stay; a column ``text`` is replaced.
    """

    @F.pandas_udf("string")
    def decode(rows: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in _smaller(rows):
            yield part.map(coder(vocabulary).decode)

    return tokens.withColumn("text", decode(F.coalesce(F.col("token_ids"), F.lit(b""))))

"""Repeated paragraphs across documents: MinHash bands, exact Jaccard, components.

Passages that repeat inside longer paragraphs are found by excerpts: stretches
of a fixed number of words whose places depend on the words there alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .near import SIMILARITY, WIDTH, candidates, jaccard_at_least, linked, minhashes, sizes_allow
from .shared import components, stored

EXCERPT = 20
PIECE = ["doc_id", "paragraph", "words_before", "words", "whole", "id"]
# Whether a character parts words, by code point; the last entry stands for all higher ones.
SPACES = np.array([chr(code).isspace() for code in range(0x3002)])
FACTORS = np.random.default_rng(17).integers(0, 2**64, 2**16, np.uint64) | np.uint64(1)
SENTENCE_END = re.compile(r"""[.!?\u2026\u3002\uff01\uff1f]["'\u2019\u201d\u00bb)\]]*$""")


def tuned_bands(similarity: float = SIMILARITY, recall: float = 0.99, most: int = 20) -> tuple[int, int]:
    """Bands and rows per band: the most selective split of ``most`` values whose recall at ``similarity`` is high enough."""
    rows = 1
    while (bands := int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** (rows + 1))))) * (rows + 1) <= most:
        rows += 1
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows))), rows


def paragraphs_of(text: str, min_words: int) -> Iterator[tuple[int, int, str]]:
    """Paragraphs of a text with ``min_words`` words or more: line number, words of that line before it, text.

    A line with so many words is a paragraph. Shorter lines are read on as
    running text, as where a passage is wrapped, up to an empty or a longer
    line; it is cut behind the first sentence that makes it long enough. So
    the same passage gives the same paragraphs however its lines are broken.
    """
    waiting: list[str] = []
    at = (0, 0)
    for number, line in enumerate(text.split("\n")):
        words = line.split()
        if not words or len(words) >= min_words:
            if len(waiting) >= min_words:
                yield *at, " ".join(waiting)
            waiting = []
            if words:
                yield number, 0, line
            continue
        for place, word in enumerate(words):
            if not waiting:
                at = (number, place)
            waiting.append(word)
            if len(waiting) >= min_words and SENTENCE_END.search(word):
                yield *at, " ".join(waiting)
                waiting = []
    if len(waiting) >= min_words:
        yield *at, " ".join(waiting)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


class Words:
    """Words of a text, lower-cased: where its lines begin and hashes of every five neighbouring words."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        space = SPACES[np.minimum(codes, len(SPACES) - 1)]
        starts = np.flatnonzero(~space & np.r_[True, space[:-1]]) if len(codes) else np.empty(0, np.int64)
        self.count = len(starts)
        self.line_starts = np.r_[0, np.searchsorted(starts, np.flatnonzero(codes == 10))]
        self.hashes = np.empty(0, np.uint64)
        if self.count:
            # Each character counts by its place in the word.
            place = np.arange(starts[0], len(codes)) - np.repeat(starts, np.diff(np.r_[starts, len(codes)]))
            values = _mixed(codes[starts[0]:].astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) * FACTORS[place % len(FACTORS)]
            values[space[starts[0]:]] = 0
            self.hashes = _mixed(np.add.reduceat(values, starts - starts[0]))
        self.runs = self._runs(self.hashes, WIDTH)

    @staticmethod
    def _runs(hashes: np.ndarray, width: int) -> np.ndarray:
        mixed = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for start in range(width):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[start:start + len(mixed)]
        return _mixed(mixed)

    def shingles(self, start: int, count: int) -> np.ndarray:
        """Sorted distinct hashes of five neighbouring words (of all, if fewer) among ``count`` words."""
        if count < WIDTH:
            return self._runs(self.hashes[start:start + count], count)
        return np.unique(self.runs[start:start + count - WIDTH + 1])

    def excerpts(self, passage: int, length: int = EXCERPT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Excerpts of ``length`` words: line number, words of that line before it, hash of its words.

        An excerpt starts where the next words have the smallest hash among
        neighbouring places. Of every ``passage`` words at least one excerpt is
        taken, and it is the same one wherever these words stand and however
        their lines are broken. Of overlapping excerpts that start alike, as in a
        word repeated over and over, the first is taken.
        """
        places = self.count - length + 1
        if places < 1:
            return (np.empty(0, np.int64),) * 3
        starts = self.runs[:places]
        near = np.lib.stride_tricks.sliding_window_view(starts, min(passage - length + 1, places))
        at = np.unique(near.argmin(axis=1) + np.arange(len(near)))
        at = at[np.r_[True, (np.diff(at) >= length) | (starts[at[1:]] != starts[at[:-1]])]]
        names = np.zeros(len(at), np.uint64)
        for start in {*range(0, length - WIDTH, WIDTH), length - WIDTH}:
            names += self.runs[at + start] * FACTORS[start]
        line = np.searchsorted(self.line_starts, at, side="right") - 1
        return line, at - self.line_starts[line], _mixed(names).view(np.int64)


def _paragraph_sets(text: str, words: Words, min_words: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Line number, words before, number of words and shingles of each paragraph."""
    for number, before, paragraph in paragraphs_of(text, min_words):
        count = len(paragraph.split())
        yield number, before, count, words.shingles(words.line_starts[number] + before, count)


def repeated_paragraphs(documents: DataFrame, min_words: int = 15, similarity: float = SIMILARITY,
                        recall: float = 0.995, passage: int = 50) -> DataFrame:
    """Paragraphs that repeat an earlier one, word for word or nearly, and repeated passages inside others.

    A paragraph is a line of ``documents.text`` with ``min_words`` words or
    more, or as much text from neighbouring shorter lines (see
    :func:`paragraphs_of`). Paragraphs are alike when the Jaccard similarity of their five-word
    shingles reaches ``similarity``; alike paragraphs form a group through
    each other, and all but the first of a group (smallest ``doc_id``, then
    place in the text) are to be removed. So are all but the first of equal
    excerpts (see :meth:`Words.excerpts`), of which every passage of ``passage``
    words has one or more, also in the middle of a line.

    Returns one row for each stretch to remove: ``doc_id, paragraph`` (number
    of its first line, from 0), ``words, keep_doc_id, keep_paragraph,
    group_size, words_before`` (in its first line) and ``whole`` (a paragraph;
    else an excerpt, which may lie in a paragraph that has a row too). Null
    and empty texts have no paragraphs, rows without ``doc_id`` are left out,
    rows that share a ``doc_id`` count as texts of their own, other columns are ignored.
    """
    bands, rows = tuned_bands(similarity, recall)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .where("doc_id IS NOT NULL AND text IS NOT NULL")

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        salt = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        for frame in batches:
            found, lows, excerpts = [], [np.empty((0, bands * rows), np.uint32)], []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                words = Words(text)
                for number, before, count, values in _paragraph_sets(text, words, min_words):
                    lows.append(minhashes(values, bands * rows)[None])
                    found.append((doc_id, number, before, count, True, _name(values)))
                lines, before, runs = words.excerpts(passage)
                excerpts.append((np.full(len(runs), doc_id), lines, before, runs))
            low = np.concatenate(lows).reshape(-1, bands, rows)
            keys = np.tile(salt, (len(low), 1))
            for row in range(rows):
                keys = (keys ^ low[:, :, row]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(31)
            yield pd.DataFrame(found, columns=PIECE).assign(keys=list(keys.view(np.int64)))
            if excerpts:
                doc_ids, lines, before, runs = map(np.concatenate, zip(*excerpts))
                yield pd.DataFrame({"doc_id": doc_ids, "paragraph": lines, "words_before": before, "words": EXCERPT,
                                    "whole": False, "id": runs, "keys": None})

    pieces = stored(texts.mapInPandas(sketch, "doc_id long, paragraph int, words_before int, words int, whole boolean, "
                                              "id long, keys array<long>"))
    links = _links(texts, pieces, min_words, similarity)
    grouped = components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))) \
        .select(F.col("vertex").alias("id"), "component", F.lit(True).alias("whole"))
    # Most pieces occur once and resemble no other: only counts of names are dealt out for those.
    repeated = pieces.groupBy("whole", "id").count().where("count > 1")
    named = stored(repeated.join(grouped, ["whole", "id"], "full")
                   .select("whole", "id", F.coalesce("component", "id").alias("component")))
    placed = stored(pieces.drop("keys").join(named, ["whole", "id"]))
    groups = stored(placed.groupBy("whole", "component").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.struct("doc_id", "paragraph", "words_before")).alias("keep")))
    return (placed.join(groups, ["whole", "component"]).where("struct(doc_id, paragraph, words_before) <> keep")
            .select("doc_id", "paragraph", "words", F.col("keep.doc_id").alias("keep_doc_id"),
                    F.col("keep.paragraph").alias("keep_paragraph"), "group_size", "words_before", "whole"))


def _name(values: np.ndarray) -> int:
    """64-bit name of a set of shingles."""
    return int.from_bytes(hashlib.md5(values.tobytes()).digest()[:8], "little", signed=True)


def _links(texts: DataFrame, pieces: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """Links ``id, root`` between different paragraphs that share a band and are similar."""
    members = pieces.where("whole").select("id", F.explode("keys").alias("bucket"))
    busy = stored(members.groupBy("bucket").count().where("count > 1").select("bucket"))
    # Equal paragraphs share every bucket: they count once from here on.
    members = stored(members.join(busy, "bucket").distinct())
    # Buckets with the same members would compare the same pairs: one of them is enough.
    mixed = F.xxhash64("id")
    needed = (members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("id").alias("x"), F.bit_xor(mixed).alias("y"))
              .where("n > 1").groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket"))
    members = stored(members.join(stored(needed), "bucket").select("id", "bucket"))
    wanted = (pieces.where("whole").join(members.select("id").distinct(), "id")
              .groupBy("id").agg(F.min(F.struct("doc_id", "paragraph", "words_before")).alias("first"))
              .groupBy("first.doc_id").agg(F.collect_set("id").alias("wanted")))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            found = {}
            for text, wanted in zip(frame["text"], frame["wanted"]):
                wanted = set(wanted)
                for _, _, _, values in _paragraph_sets(text, Words(text), min_words):
                    if (name := _name(values)) in wanted:
                        found[name] = values.tobytes()
            yield pd.DataFrame({"id": list(found), "shingles": list(found.values())})

    records = texts.join(wanted, "doc_id").select("text", "wanted").mapInPandas(sets, "id long, shingles binary")
    return stored(linked(candidates(members, records.withColumn("weight", F.lit(1))),
                         sizes_allow(similarity), jaccard_at_least(similarity)))

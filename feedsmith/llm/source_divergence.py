"""How much the sources of a corpus differ in their words.

Every pair of sources of a language is compared over all terms. The work is a
cube of two axes of sources and one of terms, cut into blocks: a task owns a
cell, gets the slices of its sources for its terms, and adds up the
divergence of its pairs over those terms. The sums are then added along the
term axis. Smoothed shares are integers, so all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import stored

# Letters in lower case, all other ASCII as space. Bytes of other characters stay.
TERM_BYTES = bytes(byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)).lower()
WAITING_TERMS = 300_000
SOURCES_IN_CELL = 32
TERMS_IN_CELL = 4096
SHARE = 1_000_000_000


def term_counts(documents: DataFrame, least: int = 3) -> tuple[DataFrame, DataFrame]:
    """Counts of the terms of each ``lang, source``, and all such groups.

    A term is a run of letters and non-ASCII characters, ASCII letters in
    lower case. Returns ``lang, source, term, count, lang_count`` (in the
    whole language) for the terms that at least ``least`` documents of the
    language hold, and ``lang, source`` of every group, those without terms
    too. Null texts, languages and sources count as empty.
    """
    texts = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))

    def rows(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> pd.DataFrame:
        return pd.concat([pd.DataFrame({"lang": lang, "source": source, "term": [term.decode("utf-8", "replace") for term in counts],
                                        "count": list(counts.values()), "documents": [holding[term] for term in counts]})
                          for (lang, source), (counts, holding) in found.items()], ignore_index=True)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = {}, 0
        for frame in batches:
            for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
                counts, holding = found.setdefault((lang, source), (Counter(), Counter()))
                terms = text.encode("utf-8", "replace").translate(TERM_BYTES).split()
                size -= len(counts)
                counts.update(terms)
                holding.update(set(terms))
                size += len(counts)
                if size > WAITING_TERMS:
                    yield rows(found)
                    found, size = {}, 0
        if found:
            yield rows(found)

    same = Window.partitionBy("lang", "term")
    counted = (texts.mapInPandas(count, "lang string, source string, term string, count long, documents long")
               .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
               .withColumn("lang_count", F.sum("count").over(same)).withColumn("documents", F.sum("documents").over(same)))
    return stored(counted.where(F.col("documents") >= least).drop("documents")), texts.select("lang", "source").distinct()


def smoothed(count: str, size: str) -> F.Column:
    """``1 + floor(SHARE * (count + 1) / (size + terms))``, exact for counts of any length; 1 without terms."""
    return F.expr(f"1 + CASE WHEN terms > 0 THEN cast({SHARE} AS decimal(10)) * cast({count} + 1 AS decimal(20)) "
                  f"DIV ({size} + terms) ELSE 0 END")


def with_shares(counts: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Smoothed shares of the terms, and what is known of their groups.

    Returns ``lang, source, term, share, lang_share, term_blocks``, and
    ``groups`` with the share ``none`` of terms that the group lacks and the
    numbers of blocks that the sources and terms of its language are cut into.
    """
    kept = counts.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("count").alias("lang_size"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    sources = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SOURCES_IN_CELL).alias("source_blocks"))
    groups = stored(groups.join(sizes, ["lang", "source"], "left").join(sources, "lang").join(kept, "lang", "left")
                    .na.fill(0, ["size", "terms", "lang_size"]).withColumn("none", smoothed("0", "size"))
                    .withColumn("term_blocks", F.greatest(F.ceil(F.col("terms") / TERMS_IN_CELL), F.lit(1).cast("long"))))
    shares = stored(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", smoothed("count", "size").alias("share"), smoothed("lang_count", "lang_size").alias("lang_share"),
        "term_blocks"))
    return shares, groups.select("lang", "source", "none", "source_blocks", "term_blocks")


def pair_divergences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, other, value``: how far each source's shares are from each other source of its language.

    ``value`` sums ``floor((p - q) ** 2 / q)`` over all kept terms, ``p``
    being the source's share and ``q`` the other's.
    """
    # Blocks by hash: a slice holds about TERMS_IN_CELL terms, a cell about SOURCES_IN_CELL sources a side.
    placed = shares.withColumn("block", F.pmod(F.xxhash64("term"), F.col("term_blocks")))
    in_block = placed.groupBy("lang", "block").agg(F.countDistinct("term").alias("terms"))
    slices = placed.groupBy("lang", "source", "block").agg(
        F.collect_list(F.struct(F.xxhash64("term", F.lit(1)).alias("term"), "share")).alias("slice"))
    every = (groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)))
             .join(slices, ["lang", "source", "block"], "left").join(in_block, ["lang", "block"], "left"))
    own = F.pmod(F.xxhash64("source"), F.col("source_blocks"))
    cells = (every.withColumn("own", own)
             .withColumn("facing", F.explode(F.sequence(F.lit(0).cast("long"), F.col("source_blocks") - 1)))
             .select("lang", "block", F.least("own", "facing").alias("low"), F.greatest("own", "facing").alias("high"), "own",
                     "source", "none", F.coalesce("terms", F.lit(0)).alias("terms"), F.col("slice.term").alias("term"),
                     F.col("slice.share").alias("share")))
    partial = cells.groupBy("lang", "block", "low", "high").applyInPandas(
        cell_divergences, "lang string, source string, other string, value long")
    return partial.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def cell_divergences(cell: pd.DataFrame) -> pd.DataFrame:
    """Divergences of the pairs of one cell over its terms; in a cell off the diagonal only pairs of both blocks."""
    sizes = cell["term"].map(lambda terms: 0 if terms is None else len(terms)).to_numpy()
    owner = np.repeat(np.arange(len(cell)), sizes)
    names, columns = np.unique(np.concatenate([np.empty(0, np.int64), *cell["term"].dropna()]), return_inverse=True)
    none = cell["none"].to_numpy()
    table = np.repeat(none[:, None], len(names) + 1, axis=1)
    table[owner, columns] = np.concatenate([np.empty(0, np.int64), *cell["share"].dropna()])
    # The last column stands for all terms that no source of the cell has.
    times = np.r_[np.ones(len(names), np.int64), cell["terms"].iloc[0] - len(names)]
    own, across, found = cell["own"].to_numpy(), cell["low"].iloc[0] != cell["high"].iloc[0], []
    for row in range(len(cell)):
        others = np.flatnonzero(own != own[row] if across else np.arange(len(cell)) != row)
        apart = table[row] - table[others]
        found.append(pd.DataFrame({"source": cell["source"].iloc[row], "other": cell["source"].to_numpy()[others],
                                   "value": (apart * apart // table[others]) @ times}))
    return pd.concat(found, ignore_index=True).assign(lang=cell["lang"].iloc[0])[["lang", "source", "other", "value"]]


def telling_terms(shares: DataFrame, most: int = 200) -> DataFrame:
    """``lang, source, term, value, rank``: the terms that a source uses more than its language, at most ``most``.

    ``value`` is the term's part of the divergence from the whole language.
    """
    valued = shares.where("share > lang_share").select(
        "lang", "source", "term", F.expr("(share - lang_share) * (share - lang_share) DIV lang_share").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    return valued.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def source_divergences(documents: DataFrame, least: int = 3, most: int = 200) -> DataFrame:
    """What tells the sources of each language apart.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` the
    items are all other sources of the language (:func:`pair_divergences`), in
    part ``term`` its most telling terms (:func:`telling_terms`); ranks start
    at 1, the highest value first, equal ones by item. Repeated rows count as
    often as they occur, other columns are ignored.
    """
    shares, groups = with_shares(*term_counts(documents, least))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "other")
    pairs = pair_divergences(shares, groups).withColumn("rank", F.row_number().over(order)) \
        .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", "rank")
    terms = telling_terms(shares, most) \
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    return pairs.union(terms)

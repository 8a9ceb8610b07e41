"""Mixing sources to target weights by balanced sampling with the cube method.

A source that is to give 1.3 times its words gives each document once and
a second time with chance 0.3. The cube method draws those second times so
that both the number of documents and the number of words stay at their
targets: chances move through the null space of the two sums until each is
0 or 1, and only a last few documents of each source are settled by trial.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import numbered, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 20_000
LANDING = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, n, source_size, target`` from ``source, size``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``share`` times all words by weight. No target exceeds ``most``
    times its source's words; what is above goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("source_size"))
    parts = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("source").asc_nulls_last()
    ranked = numbered(sources.repartitionByRange(parts, order), [], [order], "place")
    turn = F.element_at(F.array(*(F.lit(float(x)) for x in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.withColumn("weight", turn).withColumn("cap", F.col("source_size") * most))
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:
        before = level
        full = F.col("cap") <= F.col("weight") * level
        caps, open_ = ranked.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        level = max(level, (total - (caps or 0.0)) / open_) if open_ else level
    return ranked.select("source", "n", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def cube(sizes: np.ndarray, chance: float | np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Chances moved to 0 or 1 while their sum and their sum weighted by ``sizes`` stay as they are.

    Takes three undecided documents at a time: the direction that changes
    neither sum is the cross product of the two constraints. Up to two stay
    undecided; ``land`` settles those together with ``LANDING`` others of all
    sizes, so that the words come as close to their sum as they can.
    """
    random = np.random.default_rng(seed)
    draws, active, following, used = random.random(len(sizes) + 3), [], 0, 0
    values, chances = sizes.tolist(), np.broadcast_to(np.asarray(chance, float), len(sizes)).tolist()
    while True:
        while len(active) < 3 and following < len(values):
            if 0 < chances[following] < 1:
                active.append(following)
            following += 1
        if len(active) < 2:
            break
        if len(active) == 3:
            a, b, c = active
            move = [values[c] - values[b], values[a] - values[c], values[b] - values[a]]
            if not any(move):
                move = [1, -1, 0]
        elif values[active[0]] == values[active[1]]:
            move = [1, -1]
        else:
            break
        up = min((1 - chances[k]) / m if m > 0 else -chances[k] / m for k, m in zip(active, move) if m)
        down = min(chances[k] / m if m > 0 else (chances[k] - 1) / m for k, m in zip(active, move) if m)
        step = up if draws[used] * (up + down) < down else -down
        used += 1
        for k, m in zip(active, move):
            chances[k] += step * m
            if chances[k] < 1e-9 or chances[k] > 1 - 1e-9:
                chances[k] = float(round(chances[k]))
        active = [k for k in active if 0 < chances[k] < 1]
    result = np.array(chances)
    if land and active:
        others = np.setdiff1d(np.flatnonzero(np.broadcast_to(chance, len(sizes)) % 1), active)
        free = np.r_[active, others[np.linspace(0, len(others) - 1, min(len(others), LANDING)).astype(int)]].astype(int)
        choices = np.arange(1 << len(free))[:, None] >> np.arange(len(free)) & 1
        words = np.abs((choices - result[free]) @ sizes[free])
        count = np.abs((choices - result[free]).sum(axis=1))
        result[free] = choices[np.lexsort((count, words))[0]]
    return result


def mixed(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
          block: int = BLOCK) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Returns ``doc_id, source, size`` (words), ``source_size, target`` (of its
    source, see :func:`source_targets`), ``times`` (how often the document is
    taken) and ``taken`` (its words times that), one row per input row. Null
    texts have no words; a null source is a source. The draw depends on ids
    and sizes only, so that a rerun agrees. Blocks of up to about ``block``
    documents are drawn in parallel, and what they leave undecided meets in
    further rounds.
    """
    sizes = stored(documents.select("doc_id", F.col("source").cast("string").alias("source"), F.coalesce(F.regexp_count(
        F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "_source")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = stored(sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                  .withColumn("whole", F.floor(wanted + 1e-12)).withColumn("chance", F.greatest(wanted - F.col("whole"), F.lit(0.0))))

    def draw(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        seed = crc32(repr((frame["source"].iloc[0], int(frame["block"].iloc[0]), len(frame))).encode("utf-8", "replace"))
        frame["chance"] = cube(frame["size"].to_numpy(), frame["chance"].to_numpy(), seed, bool(frame["n"].iloc[0] <= block))
        return frame.drop(columns="block")

    open_, done = rows, []
    while True:
        blocks = F.ceil(F.col("n") / block)
        drawn = stored(open_.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks)).groupBy("source", "block")
                       .applyInPandas(draw, rows.schema))
        done.append(drawn.where("chance IN (0, 1)"))
        open_ = drawn.where("chance NOT IN (0, 1)")
        if open_.isEmpty():
            break
        left = open_.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("n"))
        open_ = open_.drop("n").join(left, F.col("source").eqNullSafe(F.col("_source"))).select(*rows.columns)
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    times = (F.col("whole") + F.col("chance")).cast("long")
    return result.select("doc_id", "source", "size", "source_size", "target", times.alias("times"),
                         (times * F.col("size")).alias("taken"))

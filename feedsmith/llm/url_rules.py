"""URL allow and block rules, all matched at once by a bit-parallel automaton.

Every rule becomes glob patterns, and the patterns' characters take one bit
each in a row of 64-bit words. One pass over a URL shifts those bits along
(Shift-And), for all patterns and all URLs of a batch together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class GlobAutomaton:
    """Glob patterns over bytes: ``*`` stands for any characters but ``/``, ``**`` for any at all."""

    def __init__(self, patterns: Sequence[str]) -> None:
        places, self.accepting, starts = [], [], []
        for pattern in patterns:
            starts.append(len(places))
            places.append([None, ""])
            for piece in pattern.replace("**", "\0").encode():
                if piece in (0, ord("*")):
                    places[-1][1] = "any" if piece == 0 else "name"
                else:
                    places.append([piece, ""])
            self.accepting.append(len(places) - 1)
        self.words = len(places) // 64 + 1
        self.start = self._mask(starts)
        # For each byte: the bits it may move into, and those it may stay in.
        self.enter = np.stack([self._mask([k for k, (byte, _) in enumerate(places) if byte == c]) for c in range(256)])
        self.stay = np.stack([self._mask([k for k, (_, star) in enumerate(places) if star == "any" or star == "name" and c != ord("/")])
                              for c in range(256)])

    def _mask(self, places: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for place in places:
            mask[place // 64] |= np.uint64(1 << place % 64)
        return mask

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """Which patterns fit each whole text, as a table of booleans."""
        encoded = [text.encode("utf-8", "replace") for text in texts]
        lengths = np.array([len(text) for text in encoded], np.int64)
        order = np.argsort(-lengths, kind="stable")
        begins = (np.cumsum(lengths) - lengths)[order]
        buffer = np.frombuffer(b"".join(encoded), np.uint8)
        states = np.tile(self.start, (len(encoded), 1))
        longer = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        for place, active in enumerate(longer):
            state = states[:active]
            byte = buffer[begins[:active] + place]
            moved = state << np.uint64(1)
            moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
            states[:active] = (moved & self.enter[byte]) | (state & self.stay[byte])
        result = np.empty((len(encoded), len(self.accepting)), bool)
        for column, place in enumerate(self.accepting):
            result[order, column] = (states[:, place // 64] >> np.uint64(place % 64)) & np.uint64(1) != 0
        return result


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` of its ``url``.

    ``rules`` holds ``(verdict, host, path)``. A rule fits its host and all
    subdomains when the URL's path starts with the rule's; of several the
    longest wins, of equally long ones the first. ``rule`` is then its host
    and path, and null where none fits; such URLs get ``otherwise``. The host
    is what follows the first ``://`` (ASCII letters in lower case), the path
    ends before ``?`` or ``#``. Null URLs and those without ``://`` have an
    empty host and path. Columns of these names in ``pages`` are replaced.
    """
    names = [host + path for _, host, path in rules]
    best_first = sorted(range(len(rules)), key=lambda k: -len(names[k]))
    automaton = GlobAutomaton([start + names[k] + "**" for k in best_first for start in ("", "*.")]) if rules else None
    verdicts, picked = [rules[k][0] for k in best_first], [names[k] for k in best_first]

    @F.pandas_udf("rule string, verdict string")
    def judge(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in urls:
            fits = automaton.match(batch.tolist()).reshape(len(batch), -1, 2).any(axis=2)
            first = np.where(fits.any(axis=1), fits.argmax(axis=1), -1)
            yield pd.DataFrame({"rule": [picked[k] if k >= 0 else None for k in first],
                                "verdict": [verdicts[k] if k >= 0 else otherwise for k in first]})

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    cut = pages.withColumns({"host": F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()),
                             "path": F.regexp_extract(url, parts, 2)})
    if not rules:
        return cut.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    return (cut.withColumn("_judged", judge(F.concat("host", "path")))
            .withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged"))

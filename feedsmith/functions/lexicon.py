"""Lexicon matching and Chinese word segmentation.

Lexicons (place names, release phrases, segmentation vocabulary) are small,
fixed lists. They are brought to the driver once and shipped to executors as a broadcast: inside Spark expressions
for substring tests, and to a vectorised (Arrow) ``pandas_udf`` for
segmentation, which is sequential per text and has no built-in equivalent.
"""

import sys
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import ColumnOrName, col

HAN_RANGE = "一-龥"
# Segmented texts leave a task in runs of about this many characters, so that it never holds the tokens of a whole batch.
RUN_CHARACTERS = 200_000

# Python tasks receive these helpers by value, so executors need no copy of
# this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def collect_terms(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null terms of a lexicon column; lexicons are fixed lists that don't grow with the data.

    An empty line is kept as the empty term (which every text contains).
    """
    terms = df.select(F.col(column).alias("term")).where(F.col("term").isNotNull()).distinct()
    return sorted(r["term"] for r in terms.collect())


def contains_any_term(c: ColumnOrName, terms: list[str]) -> Column:
    """True when the text holds any lexicon term as a literal substring."""
    if not terms:
        return F.lit(False)
    if "" in terms:
        return col(c).isNotNull()
    arr = F.array(*[F.lit(t) for t in terms])
    return F.coalesce(F.exists(arr, lambda t: F.instr(col(c), t) > 0), F.lit(False))


def han_only(c: ColumnOrName) -> Column:
    """Delete every character outside U+4E00..U+9FA5 (text across the gap fuses)."""
    return F.regexp_replace(F.coalesce(col(c), F.lit("")), f"[^{HAN_RANGE}]", "")


def _segment_text(text: str, lexicon: frozenset, max_len: int) -> list[str]:
    """Forward maximum matching: longest lexicon term at each start, else one character."""
    out = []
    i = 0
    n = len(text)
    while i < n:
        step = 1
        upper = min(max_len, n - i)
        for length in range(upper, 1, -1):
            if text[i:i + length] in lexicon:
                step = length
                break
        out.append(text[i:i + step])
        i += step
    return out


def _segment_runs(texts: Iterable[str | None], lexicon: frozenset, max_len: int, known: dict[str, str],
                  characters: int = RUN_CHARACTERS) -> Iterator[list[list[str]]]:
    """The tokens of each text, in lists of texts that reach ``characters`` together.

    ``known`` keeps one object for equal tokens: it grows no larger than the
    lexicon and the single characters.
    """
    run, size = [], 0
    for text in texts:
        run.append([known.setdefault(token, token) for token in _segment_text(text or "", lexicon, max_len)])
        size += len(text or "")
        if size >= characters:
            yield run
            run, size = [], 0
    if run:
        yield run


def segmenter(terms: list[str]):
    """Build a ``Column -> Column`` segmenter over a lexicon.

    The returned function deletes non-Han characters with a Spark expression
    and cuts the rest with forward maximum matching in an Arrow-batched
    ``pandas_udf``. The lexicon travels once per executor as a broadcast.
    """
    import pandas as pd
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    lexicon = frozenset(t for t in terms if t)
    max_len = max((len(t) for t in lexicon), default=1)
    shared = spark.sparkContext.broadcast((lexicon, max_len))

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def segment(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lex, longest = shared.value
        known = {}
        for texts in batches:
            for run in _segment_runs(texts, lex, longest, known):
                yield pd.Series(run)

    def apply(c: ColumnOrName) -> Column:
        return segment(han_only(c))

    return apply


def lexicon_segmenter(vocabulary_lines: DataFrame, line_col: str = "line"):
    """Segmenter whose lexicon is the part of each line before U+0001."""
    terms_df = vocabulary_lines.select(
        F.substring_index(F.col(line_col), "\u0001", 1).alias("term"))
    return segmenter(collect_terms(terms_df, "term"))

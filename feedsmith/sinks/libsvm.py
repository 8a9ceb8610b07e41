"""LIBSVM text export of sparse vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import decimal_text


def libsvm_lines(vectors: DataFrame, places: int = 3) -> DataFrame:
    """``doc_id, line``: ``label idx:w ...`` in ascending idx, ``w`` with at most ``places`` decimals.

    Weights are rounded half-even and written without trailing zeros (``0``
    for zero); zero weights are kept; a document without features gives its
    label alone. Documents without a label are left out.
    """
    feats = F.transform(F.sort_array("features"), lambda f: F.concat(
        f["idx"].cast("string"), F.lit(":"), decimal_text(f["weight"], places)))
    line = F.concat_ws(" ", F.col("label").cast("string"), F.array_join(feats, " "))
    return (vectors.where(F.col("label").isNotNull())
            .select("doc_id", F.when(F.size("features") > 0, line)
                    .otherwise(F.col("label").cast("string")).alias("line")))


def write_libsvm(vectors: DataFrame, path: str, places: int = 3, files: int | None = None) -> None:
    """Write LIBSVM lines as text files under ``path`` (which must not exist yet)."""
    lines = libsvm_lines(vectors, places).select(F.col("line").alias("value"))
    if files:
        lines = lines.repartition(files)
    lines.write.mode("errorifexists").text(path)

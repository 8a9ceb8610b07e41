"""Exact copies of documents by deterministic block naming.

Texts are cut into blocks of a fixed size. Sorting the distinct blocks gives
each an integer name; then neighbouring names are paired, the distinct pairs
sorted and named again, until every document has one name. Two documents end
with the same name exactly if their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import ordered_names, stored

BLOCK = 4096
# Characters that don't count when texts are compared: space, tab, line feed,
# vertical tab, form feed, carriage return.
IGNORED = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without ignored characters; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for character in IGNORED:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def exact_copies(documents: DataFrame) -> DataFrame:
    """Group of equal texts for each document.

    Texts are equal when they agree after removal of white space
    (``IGNORED``); null counts as an empty text. Of each group the row with
    the longest original text stays, then the smallest ``doc_id``. Returns
    ``doc_id, keep_id`` (the row that stays), ``group_size, kept`` and
    ``text_sha256`` (of the compared text), one row per input row. Other
    columns are ignored.

    Blocks are sorted and looked up by their SHA-256 digest, so that only the
    sort of distinct blocks moves text, and its ranges are found from digests
    alone. The sorted blocks prove on the way that no two of them share a
    digest; the job stops if they ever do.
    """
    texts = documents.select("doc_id", F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("n_chars"),
                             normalised(F.col("text")).alias("text"))
    blocks = texts.select("doc_id", "n_chars", F.sha2("text", 256).alias("text_sha256"),
                          F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)).alias("blocks"))
    distinct = blocks.select(F.explode("blocks").alias("block")).distinct()
    names = stored(
        distinct.withColumn("digest", F.unhex(F.sha2("block", 256)))
        .repartitionByRange("digest").sortWithinPartitions("digest", "block")
        .select("digest", F.monotonically_increasing_id().alias("name"))
        .groupBy("digest").agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("n"))
        .select("digest", F.when(F.col("n") == 1, F.col("name"))
                .otherwise(F.raise_error(F.lit("two blocks share a digest")).cast("long")).alias("name")))

    rows = stored(blocks.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars", "text_sha256",
                                F.transform("blocks", lambda block: F.unhex(F.sha2(block, 256))).alias("digests")))
    parts = (rows.select("row", F.posexplode("digests").alias("place", "digest")).join(names, "digest")
             .select("row", "place", "name"))
    whole = _one_name(stored(parts))
    # Both sides of the last join are stored: Spark can then split a text that makes up much of the table.
    named = stored(rows.drop("digests").join(whole, "row", "left").select(
        "doc_id", "n_chars", "text_sha256", F.coalesce("name", F.lit(-1)).alias("name")))
    groups = stored(named.groupBy("name").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct(-F.col("n_chars"), F.col("doc_id"))).alias("first"))
        .select("name", "group_size", F.col("first.doc_id").alias("keep_id")))
    return named.join(groups, "name").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _one_name(parts: DataFrame) -> DataFrame:
    """``row, name`` from ``row, place, name``: pairs of neighbours get new names until one is left.

    A name of a round stands for texts of one shape only, since a missing
    right neighbour is null. Rows that are down to one name early wait as
    pairs with null, so that names of different lengths stay apart.
    """
    while not parts.where("place > 0").isEmpty():
        pairs = (parts.groupBy("row", F.floor(F.col("place") / 2).alias("place"))
                 .agg(F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("a"),
                      F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("b"))
                 .withColumn("b", F.coalesce("b", F.lit(-1))))
        names = ordered_names(pairs.select("a", "b").distinct(), ["a", "b"], "name")
        parts = stored(pairs.join(names, ["a", "b"]).select("row", "place", "name"))
    return parts.select("row", "name")

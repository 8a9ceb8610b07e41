"""Text features: document frequency, TF-IDF, top terms, vocabulary, sparse vectors.

Documents are ``doc_id, label, tokens``; ``""`` tokens are ignored and a
document with no tokens still counts in the corpus size. IDF is
``ln(n_docs / df)`` with no smoothing, so a term in every document weighs 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if, within
from ..session import cut_lineage


def doc_terms(docs: DataFrame) -> DataFrame:
    """``doc_id, term, tf``: occurrences of each term in each document."""
    return (docs.select("doc_id", F.explode("tokens").alias("term"))
            .where(F.col("term") != "")
            .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))


def corpus_size(docs: DataFrame) -> int:
    """Number of documents (one small action)."""
    return docs.count()


def document_frequency(docs: DataFrame, n_docs: int | None = None) -> DataFrame:
    """``term, df, n_docs``: documents holding each term, and the corpus size."""
    n = corpus_size(docs) if n_docs is None else n_docs
    terms = docs.select("doc_id", F.explode(F.array_distinct("tokens")).alias("term"))
    return (terms.where(F.col("term") != "")
            .groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .withColumn("n_docs", F.lit(n).cast("long")))


def weights(tf: DataFrame, frequencies: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """``doc_id, term, tf, weight`` with ``weight = tf * ln(n_docs / df)``.

    ``frequencies`` holds ``term, df, n_docs``. Terms without a frequency
    drop out. The frequency table has one row per distinct term; when its
    row count is within the broadcast limit (checked unless ``broadcast`` is
    given) it is broadcast, so the (doc, term) rows, the largest
    intermediate, are not reshuffled by term and a term present in most
    documents never becomes one hot partition. Beyond the limit the join is
    a shuffle join split by adaptive execution.
    """
    small = within(frequencies) if broadcast is None else broadcast
    joined = tf.join(broadcast_if(frequencies, small), "term", "inner")
    weight = F.col("tf") * F.log(F.col("n_docs") / F.col("df"))
    return joined.select("doc_id", "term", "tf", weight.alias("weight"))


def tfidf(docs: DataFrame) -> DataFrame:
    """TF-IDF weights of every term of every document."""
    return weights(doc_terms(docs), document_frequency(docs))


def reused_tfidf(docs: DataFrame) -> DataFrame:
    """The weights of :func:`tfidf` for more than one use: terms are counted and stored once, for documents with unique ids.

    Document frequencies come from the stored counts, so the tokens are read once.
    """
    counts = cut_lineage(doc_terms(docs))
    frequencies = cut_lineage(counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
                              .withColumn("n_docs", F.lit(corpus_size(docs)).cast("long")))
    return weights(counts, frequencies)


def tfidf_heldout(test_docs: DataFrame, n_train: int) -> DataFrame:
    """Held-out weights: the test document frequencies with the training corpus size.

    Weights are negative for terms whose test document frequency exceeds the
    training corpus size.
    """
    return weights(doc_terms(test_docs), document_frequency(test_docs, n_train))


def top_terms_per_document(weighted: DataFrame, k: int = 15) -> DataFrame:
    """``doc_id, term, weight, rank``: each document's ``k`` highest weights (ties by term).

    ``rank <= k`` over a per-document window is planned as a group limit
    before the shuffle.
    """
    order = Window.partitionBy("doc_id").orderBy(F.desc("weight"), F.asc("term"))
    ranked = weighted.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("doc_id", "term", "weight", "rank")


def dense_index(values: DataFrame, column: str, start: int = 1, name: str = "idx") -> DataFrame:
    """Number the distinct values of ``column`` in ascending order, from ``start``.

    Distributed dense numbering: the values are range-partitioned and
    checkpointed (so partition membership is fixed), each partition ranks its
    own values, and partition offsets come from a table with one row per
    partition. No step gathers the values in one task.
    """
    spark = values.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (values.select(column).where(F.col(column).isNotNull()).distinct()
              .repartitionByRange(parts, column)
              .withColumn("_part", F.spark_partition_id()))
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    local = ranked_within(ranged, column)
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .select(column, (F.col("_offset") + F.col("_local") + F.lit(start - 1))
                    .cast("int").alias(name)))


def ranked_within(ranged: DataFrame, column: str) -> DataFrame:
    return ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_part").orderBy(column)))


def build_vocabulary(top: DataFrame, min_length: int = 2, start: int = 1) -> DataFrame:
    """``term, idx``: the distinct top terms of at least ``min_length`` characters, numbered."""
    terms = top.select("term").where(F.char_length("term") >= min_length)
    return dense_index(terms, "term", start)


def vectorize(docs: DataFrame, weighted: DataFrame, vocabulary: DataFrame,
              broadcast_vocabulary: bool = False) -> DataFrame:
    """``doc_id, label, features``: (idx, weight) per vocabulary term in ascending idx.

    Every document is kept; one without vocabulary terms gets ``[]``. With
    ``broadcast_vocabulary`` (its row count checked by the caller) the
    vocabulary is broadcast, so the weighted terms are not shuffled by term
    (a term present in every document would otherwise make one hot key).
    """
    vocab = F.broadcast(vocabulary) if broadcast_vocabulary else vocabulary
    feature = "struct<idx:int,weight:double>"
    pairs = weighted.join(vocab, "term", "inner").select(
        "doc_id", F.lit(None).cast("struct<label:int>").alias("doc"),
        F.struct(F.col("idx").cast("int").alias("idx"), F.col("weight")).alias("f"))
    # Documents and their features meet in one grouping (no join): each
    # document contributes its label once, each feature its (idx, weight).
    rows = docs.select("doc_id", F.struct(F.col("label").cast("int").alias("label")).alias("doc"),
                       F.lit(None).cast(feature).alias("f"))
    grouped = rows.unionByName(pairs).groupBy("doc_id").agg(
        F.max("doc").alias("doc"), F.sort_array(F.collect_list("f")).alias("features"))
    return grouped.where(F.col("doc").isNotNull()).select("doc_id", F.col("doc.label").alias("label"),
                                                          "features")


def top_terms(docs: DataFrame, n: int = 1500) -> DataFrame:
    """``term, n``: the ``n`` most frequent tokens by occurrence, ties by term."""
    counts = (docs.select(F.explode("tokens").alias("term")).where(F.col("term") != "")
              .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    return counts.orderBy(F.desc("n"), F.asc("term")).limit(n)


def zip_by_position(words: DataFrame, clusters: DataFrame) -> DataFrame:
    """``line_no, word, cluster``: pairs the two files line by line; the shorter one decides."""
    return words.join(clusters, "line_no", "inner").select("line_no", "word", "cluster")


def cluster_terms(zipped: DataFrame, top: DataFrame) -> DataFrame:
    """``cluster, terms``: each cluster's words that are top terms, in line order, each once.

    Clusters with no top term keep an empty list.
    """
    hits = zipped.join(top.select(F.col("term").alias("word")), "word", "left_semi")
    firsts = hits.groupBy("cluster", "word").agg(F.min("line_no").alias("line_no"))
    lists = firsts.groupBy("cluster").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "word"))).alias("hits"))
    clusters = zipped.select("cluster").distinct()
    return (clusters.join(lists, "cluster", "left")
            .select("cluster", F.coalesce(F.col("hits.word"), F.array().cast("array<string>"))
                    .alias("terms")))

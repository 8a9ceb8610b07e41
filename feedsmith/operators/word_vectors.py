"""Word vectors learned from segmented documents, and clusters of similar words."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import ranked
from .features import top_terms


def clustered_words(docs: DataFrame, clusters: int = 30, words: int = 50_000, size: int = 50, seed: int = 1) -> DataFrame:
    """``line_no, word, vector, cluster`` for the most frequent ``words`` of ``docs.tokens``.

    Vectors of ``size`` numbers are learned from the words' neighbours and
    clustered by direction. Training keeps all vectors in memory, hence the
    limit on words; every document takes part. Clusters are numbered from 0,
    lines from 1 in the order of words. With fewer words there may be fewer clusters.
    """
    known = top_terms(docs, words)
    frequent = known.where("n > 1") if not known.where("n > 1").isEmpty() else known
    if known.isEmpty():
        return known.select(F.lit(0).cast("long").alias("line_no"), F.col("term").alias("word"),
                            F.array().cast("array<double>").alias("vector"), F.lit(0).alias("cluster"))
    # A word's neighbours are the frequent words around it.
    placed = (docs.select("doc_id", F.posexplode("tokens").alias("place", "term"))
              .join(F.broadcast(frequent.select("term")), "term")
              .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias("tokens")))
    parts = max(1, min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 64))
    model = Word2Vec(inputCol="tokens", outputCol="vector", vectorSize=size, minCount=1, seed=seed, maxIter=parts.bit_length(),
                     numPartitions=parts).fit(placed)
    vectors = Normalizer(inputCol="vector", outputCol="direction").transform(model.getVectors())
    grouped = KMeans(k=clusters, featuresCol="direction", predictionCol="cluster", seed=seed).fit(vectors).transform(vectors)
    return (ranked(grouped.select("word", vector_to_array("vector").alias("vector"), "cluster"), ["word"], "line_no")
            .select(F.col("line_no").cast("long").alias("line_no"), "word", "vector", "cluster"))


def word_lines(words: DataFrame) -> DataFrame:
    """``line_no, line`` of the word file: the word, a tab, and its vector separated by spaces."""
    return words.select("line_no", F.concat_ws("\t", "word", F.array_join(F.col("vector").cast("array<string>"), " ")).alias("line"))


def cluster_lines(words: DataFrame) -> DataFrame:
    """``line_no, line`` of the cluster file: the cluster of the word on the same line of the word file."""
    return words.select("line_no", F.col("cluster").cast("string").alias("line"))

"""Text-feature jobs: TF-IDF, vocabulary, vectors, splits and LIBSVM files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sizing import within
from ..operators import features as FT
from ..operators import sampling as SM
from ..sinks.libsvm import write_libsvm
from ..sources.tables import table, text_list


def _docs(spark, root):
    return table(spark, root, "token_docs")


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Documents holding each term, with the corpus size."""
    return FT.document_frequency(_docs(spark, root))


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight of each term of each document."""
    return FT.tfidf(_docs(spark, root))


def top_terms_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Each document's 15 highest-weighted terms."""
    return FT.top_terms_per_document(FT.tfidf(_docs(spark, root)))


def vocabulary_of(docs: DataFrame) -> DataFrame:
    """Numbered union of every document's top terms (one-character terms left out)."""
    return FT.build_vocabulary(FT.top_terms_per_document(FT.tfidf(docs)))


def build_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Feature index over all token documents."""
    return vocabulary_of(_docs(spark, root))


def vectorize(spark: SparkSession, root: str) -> DataFrame:
    """Sparse TF-IDF vectors over the derived vocabulary, one per document."""
    docs = _docs(spark, root)
    weighted = FT.reused_tfidf(docs)
    vocab = FT.build_vocabulary(FT.top_terms_per_document(weighted))
    return FT.vectorize(docs, weighted, vocab, within(vocab))


def supplied_vocabulary(lines: DataFrame) -> DataFrame:
    """``term, idx`` from ``term`` U+0001 ``index`` lines."""
    parts = F.split(F.col("line"), "\u0001", -1)
    return lines.select(F.get(parts, 0).alias("term"),
                        F.get(parts, 1).try_cast("int").alias("idx")).where(F.col("idx").isNotNull())


def tfidf_libsvm_export(spark: SparkSession, root: str) -> DataFrame:
    """Sparse TF-IDF vectors over the supplied term index."""
    docs = _docs(spark, root)
    vocab = supplied_vocabulary(text_list(spark, root, "vocabulary"))
    return FT.vectorize(docs, FT.tfidf(docs), vocab, within(vocab))


def write_libsvm_lines(spark: SparkSession, root: str) -> DataFrame:
    """LIBSVM lines of the supplied-index vectors."""
    from ..sinks.libsvm import libsvm_lines
    return libsvm_lines(tfidf_libsvm_export(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Positive and negative documents with a reproducible 20/80 split."""
    docs = SM.labelled_documents(_docs(spark, root))
    return SM.train_test_split(docs).select("doc_id", "label", "split")


def tfidf_heldout(spark: SparkSession, root: str) -> DataFrame:
    """Held-out weights of test documents (training corpus size, test frequencies)."""
    split = SM.train_test_split(SM.labelled_documents(_docs(spark, root)))
    n_train = split.where(F.col("split") == "train").count()
    return FT.tfidf_heldout(split.where(F.col("split") == "test"), n_train)


def training_files_from_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of every labelled document with its split."""
    docs = _docs(spark, root)
    vectors = vectorize(spark, root)
    split = SM.train_test_split(SM.labelled_documents(docs)).select("doc_id", "split")
    return vectors.join(split, "doc_id", "inner").select("doc_id", "split", "label", "features")


def heldout_vectors(split: DataFrame, train_weights: DataFrame, vocab: DataFrame) -> DataFrame:
    """Train vectors with train weights and test vectors with held-out weights, over ``vocab``."""
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    n_train = train.count()
    small = within(vocab)
    train_vecs = FT.vectorize(train, train_weights, vocab, small).withColumn("split", F.lit("train"))
    test_vecs = (FT.vectorize(test.withColumn("label", F.lit(-1)),
                              FT.tfidf_heldout(test, n_train), vocab, small)
                 .withColumn("split", F.lit("test")))
    return train_vecs.unionByName(test_vecs).select("doc_id", "split", "label", "features")


def heldout_tfidf_libsvm(spark: SparkSession, root: str) -> DataFrame:
    """Train vectors over a train-only vocabulary, test vectors with held-out weights."""
    split = SM.train_test_split(SM.labelled_documents(_docs(spark, root)))
    train_weights = FT.reused_tfidf(split.where(F.col("split") == "train"))
    vocab = FT.build_vocabulary(FT.top_terms_per_document(train_weights))
    return heldout_vectors(split, train_weights, vocab)


def top_terms(spark: SparkSession, root: str) -> DataFrame:
    """The 1,500 most frequent tokens."""
    return FT.top_terms(_docs(spark, root))


def take_first(spark: SparkSession, root: str) -> DataFrame:
    """The first 30,967 negative documents by id."""
    neg = _docs(spark, root).where(F.col("label") == -1).select("doc_id", "tokens")
    return SM.take_first(neg, "doc_id")


def sample_fraction(spark: SparkSession, root: str) -> DataFrame:
    """About 15% of documents by id hash."""
    from ..operators.corpus import sample_fraction as sample
    return sample(_docs(spark, root), "doc_id").select("doc_id", "label")


def zipped_files(words: DataFrame, clusters: DataFrame) -> DataFrame:
    """``line_no, word, cluster`` from the lines of a word-vector file and of its cluster file."""
    return FT.zip_by_position(words.select("line_no", F.substring_index("line", "\t", 1).alias("word")),
                              clusters.select("line_no", F.trim("line").try_cast("int").alias("cluster")))


def _zipped(spark, root):
    return zipped_files(text_list(spark, root, "vector_words"), text_list(spark, root, "cluster_ids"))


def zip_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Word and cluster of each line number present in both files."""
    return _zipped(spark, root)


def cluster_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster, its words that are among the corpus's top terms."""
    return FT.cluster_terms(_zipped(spark, root), FT.top_terms(_docs(spark, root)))


def run_training_files(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write train and test LIBSVM files and the vocabulary under ``out``."""
    docs = _docs(spark, root)
    weighted = FT.reused_tfidf(docs)
    vocab = FT.build_vocabulary(FT.top_terms_per_document(weighted))
    paths = {n: f"{out}/{n}" for n in ("vocabulary", "train", "test")}
    vocab.write.mode("errorifexists").parquet(paths["vocabulary"])
    vocab = spark.read.parquet(paths["vocabulary"])
    split = SM.train_test_split(SM.labelled_documents(docs)).select("doc_id", "split")
    vectors = FT.vectorize(docs, weighted, vocab, within(vocab)).join(split, "doc_id", "inner")
    for part in ("train", "test"):
        write_libsvm(vectors.where(F.col("split") == part), paths[part])
    return paths

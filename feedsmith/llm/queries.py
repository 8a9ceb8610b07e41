"""The operators over a folder of tables: ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each function takes ``(spark, folder)`` and applies one operator to its whole
table with the parameters used in production.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table
from .byte_pairs import added_tokens, decoded, encoded
from .exact_copies import exact_copies
from .mixing import mixed
from .packing import packed
from .page_text import page_text
from .repeated_lines import without_repeated_lines
from .repeated_paragraphs import repeated_paragraphs
from .similar_documents import similar_documents
from .similar_vectors import similar_vectors
from .source_divergence import source_divergences
from .toxicity import telling_weights, toxicity
from .url_rules import judged_urls
from .vector_codes import codebook_digest, compressed, learned_codebooks, with_label_error

TOXIC_FROM = 0.3
# Verdict, host and beginning of the path.
URL_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a hash of the id, whose labels never teach."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def vocabulary(kind: str = "tiktoken") -> str:
    """Path of the tokenizer vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}")


def in_sequences(documents: DataFrame) -> DataFrame:
    """Places of the documents' tokens in training sequences of 2048."""
    return packed(documents, vocabulary(), special=added_tokens(vocabulary("json")))


def scored(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """``documents`` with ``toxicity``, learned from the labelled documents that aren't held out."""
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return toxicity(documents, telling_weights(table(spark, folder, "documents"), labels.select("doc_id", "toxic")))


def repeated_paragraph_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs of 15 words or more that repeat an earlier one, with the one to keep."""
    return repeated_paragraphs(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page: ``page_id, url, text``."""
    return table(spark, folder, "pages").select("page_id", "url", page_text(F.col("html")).alias("text"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with later copies of repeated lines deleted: ``doc_id, text, removed_lines``."""
    return without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return similar_documents(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted`` (1 from a score of 0.3)."""
    documents = scored(spark, table(spark, folder, "documents").select("doc_id", "text"), folder)
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                            (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes of every document, sources weighing 5, 2 and 1 in turn."""
    return mixed(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return in_sequences(table(spark, folder, "documents"))


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, with the one that stays."""
    return exact_copies(table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector, from a cosine of 0.9."""
    return similar_vectors(table(spark, folder, "embeddings"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    return judged_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES) \
        .select("page_id", "host", "path", "rule", "verdict")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of 8 entry numbers for every vector, as hex digits, and how far it is from the vector."""
    vectors = table(spark, folder, "embeddings")
    books = learned_codebooks(vectors)
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return with_label_error(compressed(vectors, books)).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def source_divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other, and the 200 terms that tell each apart."""
    return source_divergences(table(spark, folder, "documents"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids and back: ``doc_id, n_tokens`` and digests of the ids and of the decoded text."""
    ids = encoded(table(spark, folder, "documents").select("doc_id", "text"), vocabulary("json"))
    return decoded(ids, vocabulary("json")).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))

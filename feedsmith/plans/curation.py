"""Article-store and corpus curation jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.lexicon import collect_terms, lexicon_segmenter
from ..functions.sizing import within
from ..operators import articles as A
from ..operators import corpus as C
from ..operators import labels as L
from ..operators import text as X
from ..sinks.text import join_fields, write_text
from ..sources import delimited as D
from ..sources import dump as DU
from ..sources import logs as LG
from ..sources import store as ST
from ..sources.tables import table, text_list

NEGATIVE_CAP = 30_967


def _articles(spark, root):
    return table(spark, root, "articles")


def _dictionary(spark, root):
    return table(spark, root, "tag_dictionary")


def _list_terms(spark, root, name) -> list[str]:
    return collect_terms(text_list(spark, root, name), "line")


def segmenter_for(spark: SparkSession, root: str):
    """Segmenter over the ``vocabulary`` line file (term before U+0001)."""
    return lexicon_segmenter(text_list(spark, root, "vocabulary"))


def _corpus(spark, root, keep_value=False):
    return D.read_corpus(table(spark, root, "corpus_lines"), keep_value=keep_value)


# --------------------------------------------------------------- sources

def read_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Corpus lines with at least four fields as typed columns."""
    return _corpus(spark, root)


def rejected_corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """Corpus lines with fewer than four fields."""
    return D.rejected_lines(table(spark, root, "corpus_lines"))


def read_daily_logs(spark: SparkSession, root: str, last_day: str = "2026-11-20",
                    days: int = 7) -> DataFrame:
    """Envelopes of ``days`` days counting back from ``last_day``."""
    return LG.read_daily_logs(table(spark, root, "log_envelopes"), last_day, days)


def decode_log_events(spark: SparkSession, root: str) -> DataFrame:
    """Every message of every envelope body."""
    return LG.decode_log_events(table(spark, root, "log_envelopes"))


def scan_articles(spark: SparkSession, root: str) -> DataFrame:
    """Typed article rows from the long cell export."""
    return ST.scan_articles(table(spark, root, "article_cells"))


def load_tag_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """One full and one suffix-free name per tag id."""
    return ST.load_tag_dictionary(_dictionary(spark, root))


def parse_article_dump(spark: SparkSession, root: str) -> DataFrame:
    """Backup lines that are whole JSON objects, as id, title, content."""
    return DU.parse_article_dump(table(spark, root, "article_dump"))


def scrape_article_dump(spark: SparkSession, root: str) -> DataFrame:
    """Title and content values scraped from non-video backup lines."""
    return DU.scrape_article_dump(table(spark, root, "article_dump"))


# --------------------------------------------------------------- articles

def export_tagged_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles with text tags and content, for labelling."""
    return A.tagged_articles(_articles(spark, root))


def title_keyword_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles with content whose title holds an announcement verb."""
    return A.title_keyword_articles(_articles(spark, root))


def resolve_tag_names(spark: SparkSession, root: str) -> DataFrame:
    """Text tag ids replaced with dictionary names."""
    return A.resolve_tag_names(_articles(spark, root), _dictionary(spark, root))


def institution_articles(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows of institution publishers."""
    return A.institution_articles(_articles(spark, root), _dictionary(spark, root))


def local_media_articles(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows whose publisher names a listed place."""
    return A.local_media_articles(_articles(spark, root), _dictionary(spark, root),
                                  _list_terms(spark, root, "places"))


def local_release_articles(spark: SparkSession, root: str) -> DataFrame:
    """Local-media rows whose title holds a release phrase."""
    return A.local_release_articles(local_media_articles(spark, root),
                                    _list_terms(spark, root, "release_phrases"))


def low_quality_articles(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows with the not-indexed status bit, metric = status."""
    return A.low_quality_articles(_articles(spark, root), _dictionary(spark, root))


def keywords_for_titles(spark: SparkSession, root: str) -> DataFrame:
    """Keywords of articles for each wanted title line."""
    return A.keywords_for_titles(_articles(spark, root), text_list(spark, root, "wanted_titles"))


def articles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (category, title, content) of tagged articles."""
    return A.articles_by_category(_articles(spark, root), _dictionary(spark, root))


def distinct_articles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (title, content) pairs of articles."""
    return A.distinct_articles(_articles(spark, root))


def sample_exact(spark: SparkSession, root: str, n: int = 100_000) -> DataFrame:
    """Fixed-size reproducible sample of tagged articles."""
    return A.sample_exact(A.tagged_articles(_articles(spark, root)), "item_id", n).select(
        "item_id", "title")


def curate_institution_news(spark: SparkSession, root: str) -> DataFrame:
    """Institution rows passing the word rules, first per title."""
    return A.curate_institution_news(institution_articles(spark, root))


def vulgar_content_index(spark: SparkSession, root: str) -> DataFrame:
    """Sensitive-content flags, eligibility and engagement per article."""
    return A.content_flags(_articles(spark, root), table(spark, root, "tag_parents"))


# ----------------------------------------------------------------- corpus

def weak_label_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Weak positive announcement lines of the corpus."""
    return C.weak_positives(_corpus(spark, root))


def weak_negatives(spark: SparkSession, root: str) -> DataFrame:
    """About 15% of the non-announcement lines with content and extra fields."""
    return C.weak_negatives(_corpus(spark, root, keep_value=True))


def project_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Title and content of every qualifying line."""
    return C.project_corpus(_corpus(spark, root))


def clean_release_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Whole release-candidate lines."""
    return C.clean_release_candidates(_corpus(spark, root, keep_value=True))


# ---------------------------------------------------------------- labels

def _pair_matches(spark, root):
    docs = table(spark, root, "label_docs")
    pairs = L.label_pairs(text_list(spark, root, "label_pairs"))
    return L.label_pair_support(L.label_pair_documents(docs, pairs), within(pairs))


def label_pair_examples(spark: SparkSession, root: str) -> DataFrame:
    """Documents holding both labels of each listed pair, with the pair's support."""
    return _pair_matches(spark, root)


def cap_pair_examples(spark: SparkSession, root: str) -> DataFrame:
    """Pair examples capped at 100 rows for pairs with more than 101."""
    return L.cap_pair_examples(_pair_matches(spark, root))


# --------------------------------------------------------------- segments

def segment_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Labelled raw documents segmented into Chinese words."""
    return X.segment_corpus(table(spark, root, "labelled_docs"), segmenter_for(spark, root))


def header_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Header term counts of institution articles."""
    return X.header_term_counts(institution_articles(spark, root), segmenter_for(spark, root))


def positive_examples(spark: SparkSession, root: str) -> DataFrame:
    """Positive training documents from curated institution news."""
    return X.positive_examples(curate_institution_news(spark, root), _articles(spark, root),
                               segmenter_for(spark, root))


def negative_examples(spark: SparkSession, root: str) -> DataFrame:
    """Negative training documents from corpus lines, capped."""
    return X.negative_examples(_corpus(spark, root), segmenter_for(spark, root), NEGATIVE_CAP)


def labelled_corpus_from_store(spark: SparkSession, root: str) -> DataFrame:
    """Positive and negative token documents from the store and the corpus (one shared segmenter)."""
    segment = segmenter_for(spark, root)
    pos = X.positive_examples(curate_institution_news(spark, root), _articles(spark, root), segment)
    neg = X.negative_examples(_corpus(spark, root), segment, NEGATIVE_CAP)
    return pos.select("label", "tokens").unionByName(neg)


# --------------------------------------------------------------- full jobs

def run_curation(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write institution, curated, positive and negative outputs under ``out``.

    Curated rows are written as U+0001 lines; positive and negative
    documents as ``label tokens`` lines.
    """
    paths = {n: f"{out}/{n}" for n in ("institution", "curated", "positive", "negative")}
    inst = institution_articles(spark, root)
    inst.write.mode("errorifexists").parquet(paths["institution"] + "_table")
    inst = spark.read.parquet(paths["institution"] + "_table")
    write_text(inst.select(join_fields("title", "publisher", "keywords", "labels", "content",
                                       "metric").alias("value")), paths["institution"])
    curated = A.curate_institution_news(inst)
    write_text(curated.select(join_fields("title", "publisher", "keywords", "labels")
                              .alias("value")), paths["curated"], files=1)
    segment = segmenter_for(spark, root)
    pos = X.positive_examples(curated, _articles(spark, root), segment)
    write_text(X.token_lines(pos), paths["positive"])
    neg = X.negative_examples(_corpus(spark, root), segment, NEGATIVE_CAP)
    write_text(X.token_lines(neg), paths["negative"])
    return paths


def run_weak_labels(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write weak positives, title-content dump, weak negatives and release candidates."""
    corpus = _corpus(spark, root, keep_value=True)
    outputs = {
        "positive": C.weak_positives(corpus).select(join_fields("category", "title", "content")),
        "title_content": C.project_corpus(corpus).select(join_fields("title", "content")),
        "negative": C.weak_negatives(corpus).select(join_fields("category", "title", "content")),
        "release_candidates": C.clean_release_candidates(corpus),
    }
    paths = {}
    for name, df in outputs.items():
        paths[name] = f"{out}/{name}"
        write_text(df, paths[name])
    return paths

"""Write steps of the jobs: the text and table outputs each job delivers.

Every function takes ``(spark, root, out)``, writes under ``out`` and
returns the paths it wrote. Text outputs use the line formats the
downstream tools read (U+0001 or TAB separated fields).
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..functions.columns import decimal_text
from ..operators import articles as A
from ..operators import features as FT
from ..operators import labels as L
from ..operators import sampling as SM
from ..operators import stats as S
from ..operators import text as X
from ..sinks.libsvm import write_libsvm
from ..sinks.text import join_fields, write_text
from ..sources import delimited as D
from ..sources import dump as DU
from ..sources.tables import table
from . import curation as C
from . import feedback as P
from . import features as FE

SEP = "\u0001"


def _paths(out: str, *names: str) -> dict[str, str]:
    return {n: f"{out}/{n}" for n in names}


def run_user_click_statistics(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Item, tag-item, user-tag and tag statistics, tag reach and tag means as tables.

    The user-tag table is written first and every later table reads it back.
    """
    paths = _paths(out, "item_stats", "tag_item_stats", "user_tag_stats", "tag_stats",
                   "tag_reach", "tag_means")
    imps = P.impressions(spark, root)
    items = S.item_stats(imps)
    items.write.mode("errorifexists").parquet(paths["item_stats"])
    items = spark.read.parquet(paths["item_stats"])
    S.tag_item_stats(items, P.item_tags(spark, root)).write.mode("errorifexists").parquet(
        paths["tag_item_stats"])
    S.user_tag_stats(imps, P.item_tags(spark, root)).write.mode("errorifexists").parquet(
        paths["user_tag_stats"])
    user_tags = spark.read.parquet(paths["user_tag_stats"])
    tags = S.tag_stats(user_tags)
    tags.write.mode("errorifexists").parquet(paths["tag_stats"])
    tags = spark.read.parquet(paths["tag_stats"])
    tags.select("tag", "users").write.mode("errorifexists").parquet(paths["tag_reach"])
    S.tag_means(tags).write.mode("errorifexists").parquet(paths["tag_means"])
    return paths


def run_user_tag_click_report(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """User-tag and tag CTR tables (ratios with at most 4 decimals, half-even) and the summary."""
    paths = _paths(out, "user_tag_ctr", "tag_ctr", "summary")
    user_tags = P.user_tag_stats(spark, root)
    write_text(S.ctr_report_lines(user_tags), paths["user_tag_ctr"])
    tags = S.tag_stats(user_tags)
    write_text(tags.select(F.concat_ws("\t", "tag", F.col("pv").cast("string"),
                                       decimal_text("ctr", 4)).alias("value")), paths["tag_ctr"])
    P.user_tag_click_report(spark, root).write.mode("errorifexists").parquet(paths["summary"])
    return paths


def run_tag_event_counts(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Click counts and view counts per tag, separately, each most frequent first."""
    paths = _paths(out, "clicks", "views")
    counts = P.tag_event_counts(spark, root)
    for name, flag in (("clicks", 1), ("views", 0)):
        part = counts.where(F.col("clicked") == flag).select(
            F.concat_ws("\t", "tag", F.col("n").cast("string")).alias("value"), "n", "tag")
        write_text(part, paths[name], sort_by=[F.desc("n"), F.asc("tag")])
    return paths


def run_clicks_by_page_source(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """One small file of ``page_source TAB clicks``."""
    paths = _paths(out, "clicks_by_page_source")
    lines = P.clicks_by_page_source(spark, root).select(
        F.concat_ws("\t", F.coalesce(F.col("page_source").cast("string"), F.lit("")),
                    F.col("clicks").cast("string")).alias("value"))
    write_text(lines, paths["clicks_by_page_source"], files=1)
    return paths


def run_tagged_impressions(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Tagged impressions as ``clicked TAB item_id TAB tag,tag`` lines."""
    paths = _paths(out, "tagged_impressions")
    rows = P.attach_item_tags(spark, root)
    write_text(rows.select(F.concat_ws("\t", F.col("clicked").cast("string"), "item_id",
                                       F.array_join("tags", ",")).alias("value")),
               paths["tagged_impressions"])
    return paths


def run_smoothed(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """The smoothed user-tag table."""
    paths = _paths(out, "smoothed")
    P.smooth_user_tag_ctr(spark, root).write.mode("errorifexists").parquet(paths["smoothed"])
    return paths


def run_label_pair_examples(spark: SparkSession, root: str, out: str, capped: bool = False) -> dict[str, str]:
    """One file of ``a,b-support`` U+0001 document lines."""
    paths = _paths(out, "label_pairs")
    rows = C.cap_pair_examples(spark, root) if capped else C.label_pair_examples(spark, root)
    write_text(L.pair_lines(rows), paths["label_pairs"], files=1)
    return paths


def run_article_exports(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Tagged, title-keyword, category and curated-row exports as U+0001 lines."""
    paths = _paths(out, "tagged", "title_keyword", "by_category", "institution", "local_media",
                   "local_release", "low_quality", "index")
    write_text(A.tagged_lines(C.export_tagged_articles(spark, root)), paths["tagged"])
    write_text(A.tagged_lines(C.title_keyword_articles(spark, root)), paths["title_keyword"])
    write_text(C.articles_by_category(spark, root).select(
        join_fields("category", "title", "content").alias("value")), paths["by_category"], files=1)
    six = ("title", "publisher", "keywords", "labels", "content", "metric")
    for name, rows in (("institution", C.institution_articles(spark, root)),
                       ("local_media", C.local_media_articles(spark, root)),
                       ("local_release", C.local_release_articles(spark, root)),
                       ("low_quality", C.low_quality_articles(spark, root))):
        write_text(rows.select(join_fields(*six).alias("value")), paths[name])
    C.vulgar_content_index(spark, root).write.mode("errorifexists").parquet(paths["index"])
    return paths


def run_dump_exports(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Parsed dump lines ``title@id`` U+0001 content and scraped ``title`` U+0001 ``content``."""
    paths = _paths(out, "parsed", "scraped")
    write_text(DU.dump_lines(C.parse_article_dump(spark, root)), paths["parsed"])
    write_text(C.scrape_article_dump(spark, root).select(
        join_fields("title", "content").alias("value")), paths["scraped"])
    return paths


def run_read_delimited(spark: SparkSession, root: str, out: str) -> tuple[dict[str, str], int]:
    """Typed corpus table; returns the paths and the number of rejected lines."""
    paths = _paths(out, "corpus")
    lines = table(spark, root, "corpus_lines")
    parsed = D.with_fields(lines)
    parsed.write.mode("errorifexists").parquet(paths["corpus"] + "_fields")
    parsed = spark.read.parquet(paths["corpus"] + "_fields")
    kept = parsed.where(F.col("n_fields") >= 4).select(
        *[F.get("fields", i).alias(n) for i, n in enumerate(D.CORPUS_FIELDS)])
    kept.write.mode("errorifexists").parquet(paths["corpus"])
    rejected = parsed.where(F.col("n_fields") < 4).count()
    return paths, rejected


def run_segment_corpus(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """One table of ``label`` and space-joined tokens."""
    paths = _paths(out, "segmented")
    write_text(X.token_lines(C.segment_corpus(spark, root)), paths["segmented"])
    return paths


def run_header_term_counts(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Header terms most frequent first, ``term TAB n``."""
    paths = _paths(out, "header_terms")
    counts = C.header_term_counts(spark, root)
    write_text(counts.select(F.concat_ws("\t", "term", F.col("n").cast("string")).alias("value"),
                             "n", "term"), paths["header_terms"], sort_by=[F.desc("n"), F.asc("term")])
    return paths


def run_cluster_top_terms(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Clusters in numeric order, ``cluster TAB terms``."""
    paths = _paths(out, "clusters")
    rows = FE.cluster_top_terms(spark, root)
    write_text(rows.select(F.concat_ws("\t", F.col("cluster").cast("string"),
                                       F.array_join("terms", " ")).alias("value"), "cluster"),
               paths["clusters"], sort_by=["cluster"])
    return paths


def run_train_test_split(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Train and test document tables."""
    paths = _paths(out, "train", "test")
    split = FE.train_test_split(spark, root)
    for part in ("train", "test"):
        split.where(F.col("split") == part).write.mode("errorifexists").parquet(paths[part])
    return paths


def run_heldout_libsvm(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Train-only vocabulary, train and held-out LIBSVM files."""
    paths = _paths(out, "vocabulary", "train", "test")
    docs = SM.labelled_documents(table(spark, root, "token_docs"))
    split = SM.train_test_split(docs)
    train = split.where(F.col("split") == "train")
    train_weights = FT.tfidf(train)
    FT.build_vocabulary(FT.top_terms_per_document(train_weights)).write.mode("errorifexists").parquet(
        paths["vocabulary"])
    vocab = spark.read.parquet(paths["vocabulary"])
    vectors = FE.heldout_vectors(split, train_weights, vocab)
    for part in ("train", "test"):
        write_libsvm(vectors.where(F.col("split") == part), paths[part])
    return paths


def run_supplied_index_libsvm(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """LIBSVM lines over the supplied term index."""
    paths = _paths(out, "libsvm")
    write_libsvm(FE.tfidf_libsvm_export(spark, root), paths["libsvm"])
    return paths

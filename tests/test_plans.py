"""Physical plan checks: no Cartesian products, no row-at-a-time Python, filters at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from feedsmith.plans import curation, features, feedback, logs

ALL = {
    **{n: getattr(feedback, n) for n in (
        "select_behavior", "explode_impressions", "write_delimited", "attach_item_tags", "extract_tags",
        "tag_events", "tag_click_view_ratio", "tag_event_counts", "clicks_by_page_source",
        "page_source_ctr", "item_stats", "tag_item_stats", "user_tag_stats", "tag_stats", "tag_reach",
        "user_click_statistics", "low_ctr_items", "user_tag_click_report", "tag_priors",
        "smooth_user_tag_ctr", "publish_graylist", "user_graylist", "graylist_payloads",
        "publish_profiles", "publish_entries", "read_back_entries", "merge_daily_counts")},
    **{n: getattr(curation, n) for n in (
        "read_delimited", "read_daily_logs", "decode_log_events", "scan_articles", "load_tag_dictionary",
        "parse_article_dump", "scrape_article_dump", "export_tagged_articles", "title_keyword_articles",
        "resolve_tag_names", "institution_articles", "local_media_articles", "local_release_articles",
        "low_quality_articles", "keywords_for_titles", "articles_by_category", "distinct_articles",
        "sample_exact", "curate_institution_news", "vulgar_content_index", "weak_label_corpus",
        "weak_negatives", "project_corpus", "clean_release_candidates", "label_pair_examples",
        "cap_pair_examples", "segment_corpus", "header_term_counts", "positive_examples",
        "negative_examples", "labelled_corpus_from_store")},
    **{n: getattr(features, n) for n in (
        "document_frequency", "tfidf", "tfidf_heldout", "top_terms_per_document", "build_vocabulary",
        "vectorize", "tfidf_libsvm_export", "write_libsvm_lines", "train_test_split",
        "training_files_from_tokens", "heldout_tfidf_libsvm", "top_terms", "take_first",
        "sample_fraction", "zip_by_position", "cluster_top_terms")},
    "extract_user_behavior": logs.extract_user_behavior,
    "graylist_from_logs": logs.graylist_from_logs,
}

# Queries whose work needs Python inside tasks: binary frame decoding and segmentation.
PYTHON_ALLOWED = {"decode_log_events", "extract_user_behavior", "graylist_from_logs", "segment_corpus",
                  "header_term_counts", "positive_examples", "negative_examples",
                  "labelled_corpus_from_store"}


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", sorted(ALL))
def test_plan_shape(spark, sf0001, name):
    plan = _plan(ALL[name](spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "MapInArrow" not in plan


def test_event_filters_reach_the_scan(spark, sf0001):
    plan = _plan(feedback.publish_graylist(spark, sf0001))
    assert "PushedFilters: [IsNotNull(os), In(event_code, [3,4]), EqualTo(os,1)" in plan
    assert "ReadSchema: struct<user_id:string,event_code:int,item_ids:array<string>,os:int>" in plan


def test_gray_lists_total_each_tag_once(spark, sf0001):
    plan = _plan(feedback.publish_graylist(spark, sf0001))
    assert plan.count("Keys [1]: [tag#") == 2  # within tasks, then over all

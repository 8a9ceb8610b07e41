"""Command-line entry for the write jobs.

    python -m feedsmith graylist --tables /data/tables --out /shared/out/gray

On a cluster, submit a one-line script that calls ``feedsmith.jobs.main()``
with the package shipped through ``--py-files``.

Each job reads the folder of tables and writes its outputs under ``--out``
(which must not already hold them, except for ``daily-counts``,
``extract-behavior`` and ``hot-articles``, which go on from there). The session comes from the submitting
environment; ``--master`` is only for local runs.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from .plans import curation, exports, features, feedback, hot_articles, logs, models, profiles


def _graylist(spark, tables, out):
    return feedback.run_graylist(spark, feedback.user_tag_stats(spark, tables), out)


def _corpus_lines(spark, tables, out):
    paths, rejected = exports.run_read_delimited(spark, tables, out)
    return {**paths, "rejected lines": rejected}


JOBS = {
    "graylist": _graylist,
    "graylist-from-logs": logs.run_graylist_from_logs,
    "extract-behavior": logs.run_extract_user_behavior,
    "click-statistics": exports.run_user_click_statistics,
    "tagged-impressions": exports.run_tagged_impressions,
    "click-report": exports.run_user_tag_click_report,
    "tag-event-counts": exports.run_tag_event_counts,
    "page-source-clicks": exports.run_clicks_by_page_source,
    "smoothed": exports.run_smoothed,
    "label-pairs": exports.run_label_pair_examples,
    "article-exports": exports.run_article_exports,
    "dump-exports": exports.run_dump_exports,
    "curation": curation.run_curation,
    "weak-labels": curation.run_weak_labels,
    "segment": exports.run_segment_corpus,
    "header-terms": exports.run_header_term_counts,
    "clusters": exports.run_cluster_top_terms,
    "split": exports.run_train_test_split,
    "training-files": features.run_training_files,
    "heldout-files": exports.run_heldout_libsvm,
    "daily-counts": feedback.run_daily_counts,
    "hot-articles": hot_articles.run_hot_articles,
    "profile-audit": profiles.run_profile_audit,
    "release-classifier": models.run_release_classifier,
    "article-categories": models.run_article_categories,
    "word-clusters": models.run_word_clusters,
    "corpus-lines": _corpus_lines,
    "libsvm": exports.run_supplied_index_libsvm,
}


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="feedsmith", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder of <name>.parquet tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", default=None, help="Spark master for local runs")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"feedsmith-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    from .session import apply_recommended_conf
    apply_recommended_conf(spark)
    paths = JOBS[args.job](spark, args.tables, args.out)
    print(json.dumps(paths, sort_keys=True))
    return paths


if __name__ == "__main__":
    main()

"""Write steps produce the promised files and line counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedsmith.plans import curation as C
from feedsmith.plans import exports as X
from feedsmith.plans import features as FE
from feedsmith.plans import feedback as P
from feedsmith.sinks import serving


def _lines(spark, path):
    return spark.read.text(path)


def test_statistics_tables(spark, sf001, tmp_path):
    paths = X.run_user_click_statistics(spark, sf001, str(tmp_path / "stats"))
    means = spark.read.parquet(paths["tag_means"])
    assert means.count() == P.user_click_statistics(spark, sf001).count()
    assert spark.read.parquet(paths["tag_reach"]).count() == means.count()


def test_ctr_report_has_four_decimals(spark, sf001, tmp_path):
    paths = X.run_user_tag_click_report(spark, sf001, str(tmp_path / "report"))
    ratios = [r.value.split("\t")[2] for r in _lines(spark, paths["user_tag_ctr"]).collect()]
    assert ratios and all(len(x.split(".")[1]) <= 4 for x in ratios if "." in x)


def test_tag_event_counts_sorted(spark, sf001, tmp_path):
    paths = X.run_tag_event_counts(spark, sf001, str(tmp_path / "tec"))
    for name in ("clicks", "views"):
        files = sorted(f for f in os.listdir(paths[name]) if f.startswith("part-"))
        counts = []
        for f in files:
            with open(os.path.join(paths[name], f), encoding="utf-8") as handle:
                counts += [int(line.rstrip("\n").split("\t")[1]) for line in handle]
        assert counts == sorted(counts, reverse=True)


def test_small_files_and_pairs(spark, sf001, tmp_path):
    paths = X.run_clicks_by_page_source(spark, sf001, str(tmp_path / "a"))
    assert len([f for f in os.listdir(paths["clicks_by_page_source"]) if f.startswith("part-")]) == 1
    paths = X.run_label_pair_examples(spark, sf001, str(tmp_path / "b"))
    lines = _lines(spark, paths["label_pairs"])
    assert lines.count() == C.label_pair_examples(spark, sf001).count()
    assert lines.where(~F.col("value").rlike("^[^,]*,[^\\u0001]*-[0-9]+\\u0001")).count() == 0


def test_article_and_dump_exports(spark, sf001, tmp_path):
    paths = X.run_article_exports(spark, sf001, str(tmp_path / "articles"))
    assert _lines(spark, paths["institution"]).count() == C.institution_articles(spark, sf001).count()
    assert _lines(spark, paths["tagged"]).count() == C.export_tagged_articles(spark, sf001).count()
    paths = X.run_dump_exports(spark, sf001, str(tmp_path / "dump"))
    assert _lines(spark, paths["parsed"]).count() == C.parse_article_dump(spark, sf001).count()


def test_read_delimited_reports_rejects(spark, odd, tmp_path):
    paths, rejected = X.run_read_delimited(spark, odd, str(tmp_path / "corpus"))
    assert rejected == C.rejected_corpus_lines(spark, odd).count()
    assert spark.read.parquet(paths["corpus"]).count() == C.read_delimited(spark, odd).count()


def test_text_feature_exports(spark, sf001, tmp_path):
    paths = X.run_heldout_libsvm(spark, sf001, str(tmp_path / "heldout"))
    total = sum(spark.read.text(paths[p]).count() for p in ("train", "test"))
    assert total == FE.heldout_tfidf_libsvm(spark, sf001).count()
    paths = X.run_cluster_top_terms(spark, sf001, str(tmp_path / "clusters"))
    assert _lines(spark, paths["clusters"]).count() == FE.cluster_top_terms(spark, sf001).count()
    paths = X.run_header_term_counts(spark, sf001, str(tmp_path / "header"))
    assert _lines(spark, paths["header_terms"]).count() == C.header_term_counts(spark, sf001).count()


def test_push_entries_reaches_every_key(spark, sf001, tmp_path):
    sink = str(tmp_path / "kv")
    os.makedirs(sink)

    class FileStore:
        """A stand-in store that appends each set to a file per partition (made up for the test)."""

        def __init__(self):
            import uuid
            self.path = os.path.join(sink, uuid.uuid4().hex)
            self.handle = open(self.path, "w", encoding="utf-8")

        def set(self, key, value, ttl):
            self.handle.write(f"{key}\t{ttl}\n")

        def close(self):
            self.handle.close()

    entries = P.publish_entries(spark, sf001)
    serving.push_entries(entries, FileStore)
    keys = []
    for name in os.listdir(sink):
        with open(os.path.join(sink, name), encoding="utf-8") as handle:
            keys += [line.split("\t")[0] for line in handle]
    assert sorted(keys) == sorted(r["key"] for r in entries.collect())


def test_weak_label_outputs(spark, sf001, tmp_path):
    paths = C.run_weak_labels(spark, sf001, str(tmp_path / "weak"))
    assert _lines(spark, paths["positive"]).count() == C.weak_label_corpus(spark, sf001).count()
    assert _lines(spark, paths["title_content"]).count() == C.project_corpus(spark, sf001).count()
    assert _lines(spark, paths["negative"]).count() == C.weak_negatives(spark, sf001).count()
    assert _lines(spark, paths["release_candidates"]).count() == \
        C.clean_release_candidates(spark, sf001).count()


def test_tagged_impressions_and_day_file_count(spark, sf001, tmp_path):
    paths = X.run_tagged_impressions(spark, sf001, str(tmp_path / "ti"))
    assert _lines(spark, paths["tagged_impressions"]).count() == P.attach_item_tags(spark, sf001).count()
    from feedsmith.sinks.text import write_by_day
    out = str(tmp_path / "days")
    write_by_day(P.write_delimited(spark, sf001), out, files=3)
    for day in os.listdir(out):
        if day.startswith("day="):
            assert len([f for f in os.listdir(os.path.join(out, day)) if f.startswith("part-")]) <= 3

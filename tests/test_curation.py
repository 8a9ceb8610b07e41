"""Article and corpus curation queries against reference SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_rows, normalise
from pyspark.sql import functions as F

from feedsmith.operators.articles import content_flags
from feedsmith.plans import curation as P
from feedsmith.plans import curation_sql as Q
from feedsmith.sources.tables import table

CASES = [
    (P.read_delimited, Q.READ_DELIMITED_SQL),
    (P.project_corpus, Q.PROJECT_CORPUS_SQL),
    (P.clean_release_candidates, Q.CLEAN_RELEASE_CANDIDATES_SQL),
    (P.weak_label_corpus, Q.WEAK_POSITIVES_SQL),
    (P.weak_negatives, Q.WEAK_NEGATIVES_SQL),
    (P.export_tagged_articles, Q.TAGGED_ARTICLES_SQL),
    (P.title_keyword_articles, Q.TITLE_KEYWORD_ARTICLES_SQL),
    (P.distinct_articles, Q.DISTINCT_ARTICLES_SQL),
    (P.sample_exact, Q.SAMPLE_EXACT_SQL),
    (P.keywords_for_titles, Q.KEYWORDS_FOR_TITLES_SQL),
    (P.load_tag_dictionary, Q.LOAD_TAG_DICTIONARY_SQL),
    (P.resolve_tag_names, Q.RESOLVE_TAG_NAMES_SQL),
    (P.institution_articles, Q.INSTITUTION_ARTICLES_SQL),
    (P.local_media_articles, Q.LOCAL_MEDIA_ARTICLES_SQL),
    (P.local_release_articles, Q.LOCAL_RELEASE_ARTICLES_SQL),
    (P.low_quality_articles, Q.LOW_QUALITY_ARTICLES_SQL),
    (P.curate_institution_news, Q.CURATED_INSTITUTION_NEWS_SQL),
    (P.articles_by_category, Q.ARTICLES_BY_CATEGORY_SQL),
    (P.vulgar_content_index, Q.VULGAR_CONTENT_INDEX_SQL),
    (P.label_pair_examples, Q.LABEL_PAIR_EXAMPLES_SQL),
    (P.cap_pair_examples, Q.CAP_PAIR_EXAMPLES_SQL),
    (P.parse_article_dump, Q.PARSE_ARTICLE_DUMP_SQL),
    (P.scrape_article_dump, Q.SCRAPE_ARTICLE_DUMP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(query(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scan_articles_scalars(spark, request, folder):
    root = request.getfixturevalue(folder)
    df = P.scan_articles(spark, root).drop("label_map")
    assert_same_rows(df, root, Q.SCAN_ARTICLE_SCALARS_SQL)


def test_scan_articles_labels_parse(spark, sf001):
    rows = P.scan_articles(spark, sf001).select("item_id", "label_map").collect()
    parsed = [r for r in rows if r["label_map"] is not None]
    assert parsed, "some label cells parse"
    for r in parsed:
        for tags in r["label_map"].values():
            assert tags is None or all(t is None or isinstance(t["tag"], (str, type(None))) for t in tags)


def test_rejected_lines_complement(spark, odd):
    total = duck_rows(odd, "SELECT count(*) FROM corpus_lines")[0][0]
    kept = P.read_delimited(spark, odd).count()
    rejected = P.rejected_corpus_lines(spark, odd).count()
    assert kept + rejected == total


def test_local_release_is_subset(spark, sf001):
    local = set(r["item_id"] for r in P.local_media_articles(spark, sf001).collect())
    release = set(r["item_id"] for r in P.local_release_articles(spark, sf001).collect())
    assert release <= local


def test_cap_keeps_support(spark, sf001):
    capped = normalise(P.cap_pair_examples(spark, sf001).collect())
    full = P.label_pair_examples(spark, sf001).collect()
    support = {(r["label_a"], r["label_b"]): r["support"] for r in full}
    for row in capped:
        assert row[2] == support[(row[0], row[1])]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scan_articles_labels_match_json(spark, request, folder):
    import json
    root = request.getfixturevalue(folder)
    cells = duck_rows(root, "SELECT row_key, value, ts FROM article_cells "
                            "WHERE family = 'a' AND qualifier = 'mmLabel'")
    latest = {}
    for key, value, ts in cells:
        if key not in latest or ts > latest[key][0]:
            latest[key] = (ts, value)
    want = {}
    for key, (_, value) in latest.items():
        try:
            parsed = json.loads(value)
        except ValueError:
            parsed = None
        want[key] = None if parsed is None else {
            k: [(e["tag"], e["score"]) for e in v] for k, v in parsed.items()}
    got = {}
    for r in P.scan_articles(spark, root).select("item_id", "label_map").collect():
        if r["item_id"] in want:
            got[r["item_id"]] = None if r["label_map"] is None else {
                k: [(e["tag"], e["score"]) for e in v] for k, v in r["label_map"].items()}
    assert got == want


def test_one_huge_count_does_not_end_the_job(spark, odd):
    articles = table(spark, odd, "articles").withColumn("read_count", F.lit(str(2**63 - 1))).withColumn("comment_count", F.lit("9"))
    scores = content_flags(articles, table(spark, odd, "tag_parents")).select("engagement").distinct().collect()
    assert [row[0] for row in scores] == [2**63 - 1]

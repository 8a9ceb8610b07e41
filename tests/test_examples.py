"""Worked examples and edge cases on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feedsmith.operators import articles as A
from feedsmith.operators import behavior as B
from feedsmith.operators import features as FT
from feedsmith.operators import feedback as FB
from feedsmith.operators import labels as L
from feedsmith.operators import stats as S
from feedsmith.sinks import serving
from feedsmith.sinks.libsvm import libsvm_lines
from feedsmith.sources.delimited import read_impression_lines

LABELS = "map<string,array<struct<tag:string,score:double>>>"


def _articles(spark, rows):
    """Articles with the store's text cells; unspecified cells are null."""
    cols = ["item_id", "title", "publisher", "keywords", "label_map", "content", "status", "read_count",
            "type", "created_ms", "comment_count", "site", "duplicate_status", "template", "flags"]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    schema = ", ".join(f"{c} {LABELS if c == 'label_map' else 'string'}" for c in cols)
    return spark.createDataFrame(full, schema)


def _labels(*tags):
    return {"v1.1_text": [{"tag": t, "score": 0.5} for t in tags]}


@pytest.fixture()
def graylist_inputs(spark):
    item_tags = spark.createDataFrame(
        [("n1", "a"), ("n1", "b"), ("n2", "a"), ("n3", "c")], "item_id string, tag string")
    imps = spark.createDataFrame(
        [("u1", "n1", 0), ("u1", "n1", 0), ("u1", "n2", 0), ("u1", "n2", 1),
         ("u2", "n1", 1), ("u2", "n1", 0), ("u2", "n2", 1), ("u2", "n9", 1)],
        "user_id string, item_id string, clicked int")
    return imps, item_tags


def test_graylist_worked_example(graylist_inputs):
    imps, item_tags = graylist_inputs
    user_tags = S.user_tag_stats(imps, item_tags)
    tags = S.tag_stats(user_tags)
    assert {(r.tag, r.clicks, r.pv, r.users) for r in tags.collect()} == {("a", 3, 7, 2), ("b", 1, 4, 2)}
    priors = FB.tag_priors(S.tag_means(tags), min_mean_pv=1, min_pv=3, divisor=30)
    smoothed = FB.smooth_ctr(user_tags, priors)
    got = {(r.user_id, r.tag): round(r.smooth_ctr, 6) for r in smoothed.collect()}
    assert got == {("u1", "a"): 0.255061, ("u1", "b"): 0.008065,
                   ("u2", "a"): 0.657754, ("u2", "b"): 0.491935}
    scores = FB.negative_feedback(smoothed, tags)
    assert {(r.user_id, r.tag, round(r.score, 6)) for r in scores.collect()} == {
        ("u1", "a", 0.595142), ("u1", "b", 0.032258)}
    payload = FB.graylist_payloads(scores).collect()
    assert [(r.user_id, r.payload) for r in payload] == [
        ("u1", "a:0.59514@clk:1,pv:4.0#b:0.03225@clk:0,pv:2.0")]
    strict = FB.tag_priors(S.tag_means(tags), min_mean_pv=1, min_pv=4, divisor=30)
    assert [r.tag for r in strict.collect()] == ["a"]


def test_smoothed_ctr_lies_between_user_and_tag_ctr(graylist_inputs):
    imps, item_tags = graylist_inputs
    user_tags = S.user_tag_stats(imps, item_tags)
    tags = S.tag_stats(user_tags)
    priors = FB.tag_priors(S.tag_means(tags), 1, 3, 30)
    for r in FB.smooth_ctr(user_tags, priors).join(priors, "tag").collect():
        low, high = sorted([r.clicks / r.pv, r.alpha / r.beta])
        assert low - 1e-12 <= r.smooth_ctr <= high + 1e-12


def test_tfidf_to_libsvm_worked_example(spark):
    docs = spark.createDataFrame(
        [(1, 1, ["aa", "aa", "bb", "x"]), (2, -1, ["aa", "cc"]), (3, -1, ["aa", "cc", "dd", "dd"])],
        "doc_id bigint, label int, tokens array<string>")
    vocab = spark.createDataFrame([("aa", 1), ("bb", 2), ("cc", 3), ("dd", 4)], "term string, idx int")
    lines = libsvm_lines(FT.vectorize(docs, FT.tfidf(docs), vocab))
    assert {r.doc_id: r.line for r in lines.collect()} == {
        1: "1 1:0 2:1.099", 2: "-1 1:0 3:0.405", 3: "-1 1:0 3:0.405 4:2.197"}


def test_heldout_weights_can_be_negative(spark):
    test_docs = spark.createDataFrame([(10, -1, ["t"]), (11, -1, ["t"])],
                                      "doc_id bigint, label int, tokens array<string>")
    rows = FT.tfidf_heldout(test_docs, n_train=1).collect()
    assert all(math.isclose(r.weight, math.log(1 / 2)) for r in rows) and len(rows) == 2


def test_vocabulary_numbering_is_dense_and_sorted(spark):
    terms = spark.createDataFrame([(t,) for t in ["zz", "ab", "x", "ab", "中文", "b2"]], "term string")
    got = [(r.term, r.idx) for r in FT.build_vocabulary(terms).orderBy("idx").collect()]
    assert got == [("ab", 1), ("b2", 2), ("zz", 3), ("中文", 4)]


def test_three_field_lines_require_three_fields(spark):
    # Made-up impression lines: one complete, one with an empty last field.
    lines = spark.createDataFrame([("u1@n1\t1\t5",), ("1\tn1\t",)], "value string")
    rows = read_impression_lines(lines).collect()
    assert [(r.user_id, r.item_id, r.clicked, r.page_source) for r in rows] == [("u1", "n1", 1, 5)]


def test_curation_edge_cases(spark):
    dictionary = spark.createDataFrame(
        [("社会-民生", "1"), ("政策_组图", "2"), ("汽车", "3")], "name string, tag_id string")
    arts = _articles(spark, [
        dict(item_id="1", title="t1", publisher="某市法院", keywords="k", content="c", read_count="7",
             label_map=_labels("v1.1_text_1", "v1.1_text_2"), status="32"),
        dict(item_id="2", title="t2", publisher="法院观察", keywords="k", content="c", read_count="7",
             label_map=_labels("v1.1_text_1"), status="31"),
        dict(item_id="3", title="t3", publisher="某医院", keywords="k", content="annulled", read_count="7",
             label_map=_labels("v1.1_text_1", "v1.1_text_9"), status="96"),
        dict(item_id="4", title="t4", publisher="某医院", keywords="k", content="null text", read_count="7",
             label_map=None, status=None),
    ])
    inst = {r.item_id: r for r in A.institution_articles(arts, dictionary).collect()}
    assert set(inst) == {"1", "4"}
    assert inst["1"].labels == "社会-民生_政策" and inst["4"].labels == "" and inst["4"].content == "null text"
    low = {r.item_id: r.metric for r in A.low_quality_articles(arts, dictionary).collect()}
    assert low == {"1": 32}
    curated = spark.createDataFrame(
        [("10", "a", "p", "k", "社会_政策"), ("11", "b", "p", "k", "社会"), ("12", "c", "p", "k", "社会_政策_汽车")],
        "item_id string, title string, publisher string, keywords string, labels string")
    assert [r.item_id for r in A.curate_by_rules(curated).collect()] == ["10"]
    cats = A.articles_by_category(arts, dictionary).collect()
    assert {(r.category, r.title) for r in cats} == {("社会", "t1"), ("政策_组图", "t1"), ("社会", "t2"), ("社会", "t3")}


def test_first_per_title_uses_numeric_order(spark):
    rows = spark.createDataFrame([("100", "same"), ("99", "same"), ("5", "other")],
                                 "item_id string, title string")
    got = {r.title: r.item_id for r in A.first_per_title(rows, ["item_id", "title"]).collect()}
    assert got == {"same": "99", "other": "5"}


def test_keywords_join_multiplies(spark):
    arts = _articles(spark, [dict(item_id="1", title="T", keywords="k1"), dict(item_id="2", title="T", keywords="k2")])
    wanted = spark.createDataFrame([(1, "T"), (2, "T"), (3, "absent")], "line_no bigint, line string")
    assert A.keywords_for_titles(arts, wanted).count() == 4


def test_content_flags_examples(spark):
    parents = spark.createDataFrame([("v1.1_video_9", ["138", "1"])], "tag string, parents array<string>")
    arts = _articles(spark, [
        dict(item_id=str(i), type="2", created_ms="1", flags=f, site=s, template=t)
        for i, (f, s, t) in enumerate([("4", "1", "1"), ("2", "1", "1"), ("2", "0", "1"), ("4", "0", "4")])
    ] + [dict(item_id="v", type="2", created_ms="1", flags="8", site="0", template="1",
              label_map={"v1.1_video": [{"tag": "v1.1_video_9", "score": 1.0}]}),
         dict(item_id="bad", type="x", created_ms="1")])
    got = {r.item_id: r.eligible for r in A.content_flags(arts, parents).collect()}
    assert got == {"0": True, "1": False, "2": True, "3": False, "v": True}


def test_label_pairs_examples(spark):
    docs = spark.createDataFrame([("a-x&b_y&a-z", "p1"), ("a", "p2")], "labels string, payload string")
    pairs = L.label_pairs(spark.createDataFrame([(1, "a,b"), (2, "a,c"), (3, "a,a")], "line_no bigint, line string"))
    got = sorted((r.label_a, r.label_b, r.payload) for r in L.label_pair_documents(docs, pairs).collect())
    assert got == [("a", "a", "p1"), ("a", "a", "p2"), ("a", "b", "p1")]


@pytest.mark.parametrize("size,kept", [(101, 101), (102, 100)])
def test_cap_pair_examples(spark, size, kept):
    matches = spark.createDataFrame([("a", "b", f"l{i:03d}", "p") for i in range(size)],
                                    "label_a string, label_b string, labels string, payload string")
    capped = L.cap_pair_examples(L.label_pair_support(matches)).collect()
    assert len(capped) == kept and {r.support for r in capped} == {size}
    assert sorted(r.labels for r in capped) == [f"l{i:03d}" for i in range(kept)]


def test_tag_events_keep_repeats_and_skip_nulls(spark):
    arts = _articles(spark, [dict(item_id="n1", label_map={
        "v1.1_text": [{"tag": "a", "score": 1.0}, None, {"tag": None, "score": 1.0}, {"tag": "a", "score": 1.0}],
        "v1.1_video": [{"tag": "v", "score": 1.0}]})])
    imps = spark.createDataFrame([("u", "n1", 1, 0), ("u", "zz", 0, 0)],
                                 "user_id string, item_id string, clicked int, page_source int")
    assert sorted(r.tag for r in B.tag_events(imps, arts).collect()) == ["a", "a", "v"]
    assert [r.tag for r in B.item_tag_pairs(arts).orderBy("tag").collect()] == ["a", "v"]


def test_entry_read_after_ninety_one_days(spark):
    payloads = spark.createDataFrame([("u1", "x")], "user_id string, payload string")
    entries = serving.publish_entries(payloads, "gray:", "2026-12-01 00:00:00", 90)
    keys = entries.select("key")
    assert serving.read_back(keys, entries, "2027-03-02 00:00:00").first().found is False
    assert serving.read_back(keys, entries, "2027-02-28 00:00:00").first().found is True


def test_truncation_of_profile_scores(spark):
    scores = spark.createDataFrame([("u", "t", 1, 2, 0.29)],
                                   "user_id string, tag string, clicks bigint, pv bigint, score double")
    row = FB.profile_rows(scores).first()
    assert row.negative["v1.0.0"][0].score == 0.28999
    text = FB.graylist_payloads(scores.withColumn("score", F.lit(0.5))).first().payload
    assert text == "t:0.5@clk:1,pv:2.0"

"""Behaviour, statistics and gray-list queries against reference SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from feedsmith.plans import feedback as P
from feedsmith.plans import feedback_sql as Q

CASES = [
    (P.select_behavior, Q.SELECTED_BEHAVIOR_SQL),
    (P.explode_impressions, Q.IMPRESSIONS_SQL),
    (P.item_stats, Q.ITEM_STATS_SQL),
    (P.low_ctr_items, Q.LOW_CTR_ITEMS_SQL),
    (P.tag_item_stats, Q.TAG_ITEM_STATS_SQL),
    (P.user_tag_stats, Q.USER_TAG_STATS_SQL),
    (P.tag_stats, Q.TAG_STATS_SQL),
    (P.tag_reach, Q.TAG_REACH_SQL),
    (P.user_click_statistics, Q.TAG_MEANS_SQL),
    (P.tag_priors, Q.TAG_PRIORS_SQL),
    (P.smooth_user_tag_ctr, Q.SMOOTHED_CTR_SQL),
    (P.publish_graylist, Q.GRAYLIST_SQL),
    (P.graylist_payloads, Q.GRAYLIST_PAYLOADS_SQL),
    (P.publish_entries, Q.GRAY_ENTRIES_SQL),
    (P.read_back_entries, Q.READ_BACK_SQL),
    (P.clicks_by_page_source, Q.CLICKS_BY_PAGE_SOURCE_SQL),
    (P.extract_tags, Q.EXTRACT_TAGS_SQL),
    (P.attach_item_tags, Q.ATTACH_ITEM_TAGS_SQL),
    (P.tag_events, Q.TAG_EVENTS_SQL),
    (P.tag_event_counts, Q.TAG_EVENT_COUNTS_SQL),
    (P.tag_click_view_ratio, Q.TAG_CLICK_VIEW_RATIO_SQL),
    (P.merge_daily_counts, Q.MERGED_DAILY_COUNTS_SQL),
    (P.write_delimited, Q.BEHAVIOR_LINES_SQL),
    (P.page_source_ctr, Q.PAGE_SOURCE_CTR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(query(spark, root), root, sql)


def _flat_report(df):
    from pyspark.sql import functions as F
    items = F.transform("tags", lambda t: F.concat(t["tag"], F.lit("="), t["tag_ctr"].cast("string")))
    return df.select("user_id", "first_tag", "pv", "ctr", F.array_join(items, "|").alias("tags"))


def test_user_tag_report(spark, sf001):
    df = _flat_report(P.user_tag_click_report(spark, sf001))
    rows = {r["user_id"]: r for r in df.collect()}
    from conftest import duck_rows
    want = duck_rows(sf001, Q.USER_TAG_REPORT_FLAT_SQL)
    assert len(rows) == len(want)
    for user_id, first_tag, pv, ctr, tags in want:
        got = rows[user_id]
        assert (got["first_tag"], got["pv"]) == (first_tag, pv)
        assert got["ctr"] == pytest.approx(ctr)
        assert [t.split("=")[0] for t in got["tags"].split("|")] == \
            [t.split("=")[0] for t in tags.split("|")]


def test_user_graylist_sorted_and_complete(spark, sf001):
    lists = P.user_graylist(spark, sf001).collect()
    scores = P.publish_graylist(spark, sf001).collect()
    assert sum(len(r["tags"]) for r in lists) == len(scores)
    for r in lists:
        keys = [(t["tag"], t["score"]) for t in r["tags"]]
        assert keys == sorted(keys)


def _reference_scores(root):
    from conftest import duck_rows
    return duck_rows(root, Q.GRAYLIST_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_user_graylist_matches_reference_rows(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = {}
    for user_id, tag, _, _, score in _reference_scores(root):
        want.setdefault(user_id, []).append((tag, round(score, 9)))
    want = {u: sorted(v) for u, v in want.items()}
    got = {r.user_id: [(t.tag, round(t.score, 9)) for t in r.tags]
           for r in P.user_graylist(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profiles_match_reference_rows(spark, request, folder):
    import math
    root = request.getfixturevalue(folder)
    want = {}
    for user_id, tag, _, _, score in _reference_scores(root):
        want.setdefault(user_id, []).append((tag, math.trunc(score * 100000) / 100000))
    want = {u: {"v1.0.0": sorted(v)} for u, v in want.items()}
    got = {r.user_id: {k: [(t.tag, t.score) for t in v] for k, v in r.negative.items()}
           for r in P.publish_profiles(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_user_tag_report_exact(spark, request, folder):
    from conftest import duck_rows
    root = request.getfixturevalue(folder)
    tag_ctr = {t: ctr for t, _, _, ctr in duck_rows(root, Q.TAG_STATS_SQL)}
    per_user = {}
    for user_id, tag, _, pv, ctr in duck_rows(root, Q.USER_TAG_STATS_SQL):
        per_user.setdefault(user_id, []).append((tag, pv, ctr))
    want = {}
    for user_id, rows in per_user.items():
        rows.sort()
        first_tag, pv, ctr = rows[0]
        want[user_id] = (first_tag, pv, round(ctr, 9), [(t, round(tag_ctr[t], 9)) for t, _, _ in rows])
    got = {r.user_id: (r.first_tag, r.pv, round(r.ctr, 9), [(t.tag, round(t.tag_ctr, 9)) for t in r.tags])
           for r in P.user_tag_click_report(spark, root).collect()}
    assert got == want

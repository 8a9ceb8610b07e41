"""Hot articles, recommendations, back-test, profile audit and changes."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from conftest import assert_same_rows, duck_rows, normalise

from feedsmith.functions.ranking import first_rows, ranked
from feedsmith.operators.recommend import recommended
from feedsmith.plans import feedback_sql, hot_articles, profiles
from feedsmith.plans import profiles_sql as SQL
from feedsmith.sinks import serving
from feedsmith.streaming import hot_articles as stream
from pyspark.sql import functions as F

QUERIES = {
    "hot": (hot_articles.hourly_hot_articles, SQL.HOURLY_HOT_ARTICLES_SQL),
    "recommended": (profiles.recommend_unseen_articles, SQL.RECOMMENDED_ARTICLES_SQL),
    "backtest": (profiles.graylist_backtest, SQL.GRAYLIST_BACKTEST_SQL),
    "diff": (profiles.graylist_profile_diff, SQL.PROFILE_DIFF_SQL),
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(spark, request, name, tables):
    query, sql = QUERIES[name]
    root = request.getfixturevalue(tables)
    assert_same_rows(query(spark, root), root, sql)


def event(hour, item, user="u", code=3):
    """A made-up event of the first of November."""
    return (dt.date(2026, 11, 2), user, code, [item], 1, 1, dt.datetime(2026, 11, 1, hour, 30))


def test_stopped_stream_neither_loses_nor_repeats_events(spark, tmp_path, monkeypatch):
    schema = "day date, user_id string, event_code int, item_ids array<string>, page_source int, os int, logged_at timestamp_ntz"
    source, out = str(tmp_path / "events"), str(tmp_path / "out")
    pick, wanted = random.Random(1), Counter()

    def arrive(count):
        rows = [event(pick.randrange(24), f"n{pick.randrange(6)}") for _ in range(count)]
        wanted.update((row[6].hour, row[3][0]) for row in rows)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)

    def follow():
        stream.follow_hot_articles(spark, source, schema, out, top=3, files_per_batch=1)

    def check():
        best = {hour: sorted(((-n, item) for (h, item), n in wanted.items() if h == hour))[:3] for hour in range(24)}
        found = {(row["hour"].hour, row["rank"]): (-row["clicks"], row["item_id"]) for row in stream.read_hot_articles(spark, out).collect()}
        assert found == {(hour, rank): value for hour, values in best.items() for rank, value in enumerate(values, 1)}

    for count in (200, 150):
        arrive(count)
    follow()
    check()
    arrive(120)
    arrive(90)
    ranking = stream.hottest_per_hour
    calls = []

    def stops_once(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped between writing counts and ranking them")
        return ranking(*args)

    monkeypatch.setattr(stream, "hottest_per_hour", stops_once)
    with pytest.raises(Exception, match="stopped between"):
        follow()
    follow()
    check()
    follow()
    check()


def test_recommendations_go_on_behind_full_blocks(spark):
    pick = random.Random(2)
    items = {f"n{k:03}": pick.randint(1, 30) for k in range(200)}
    tags = {item: pick.sample("abcdef", pick.randint(0, 2)) for item in items}
    order = sorted(items, key=lambda item: (-items[item], item))
    seen = {"all": order, "most": order[:185], "none": [], "some": order[::2]}
    unwanted = {"some": "ab", "none": "abcdef", "most": "c"}
    frame = spark.createDataFrame
    found = recommended(
        frame([(user,) for user in seen], "user_id string"),
        frame([(user, item) for user, own in seen.items() for item in own * 2], "user_id string, item_id string"),
        frame([(user, tag) for user, own in unwanted.items() for tag in own], "user_id string, tag string"),
        frame(list(items.items()), "item_id string, clicks long"),
        frame([(item, tag) for item, own in tags.items() for tag in own], "item_id string, tag string"), block=8)
    wanted = {(user, rank, item, items[item]) for user, own in seen.items() for rank, item in enumerate(
        [item for item in order if item not in own and not set(tags[item]) & set(unwanted.get(user, ""))][:10], 1)}
    assert {tuple(row) for row in found.collect()} == wanted and found.count() == len(wanted)


def test_users_served_at_once_are_left_out_of_further_blocks(spark):
    """One of 50 users has seen everything: all others' rows are read for the first block and to find that user's, not for every step."""
    frame, items = spark.createDataFrame, [f"n{k:03}" for k in range(300)]
    read = {name: spark.sparkContext.accumulator(0) for name in ("seen", "unwanted")}

    def counted(rows, name):
        total = read[name]

        def count(batches):
            for batch in batches:
                total.add(len(batch))
                yield batch

        return rows.mapInPandas(count, rows.schema)

    seen = [("u00", item) for item in items] + [(f"u{k:02}", items[k]) for k in range(1, 50)]
    unwanted = [(f"u{k:02}", tag) for k in range(50) for tag in "ab"]
    found = recommended(
        frame([(f"u{k:02}",) for k in range(50)], "user_id string"), counted(frame(seen, "user_id string, item_id string"), "seen"),
        counted(frame(unwanted, "user_id string, tag string"), "unwanted"), frame([(item, 1) for item in items], "item_id string, clicks long"),
        frame([(item, "abcdefgh"[k % 8]) for k, item in enumerate(items)], "item_id string, tag string"), top=2, block=8)
    assert {row["user_id"] for row in found.collect()} == {f"u{k:02}" for k in range(1, 50)} and found.count() == 98
    assert read["seen"].value <= 2 * len(seen) and read["unwanted"].value <= 2 * len(unwanted)


def test_recommendations_need_no_cross_join(spark, sf0001):
    plan = profiles.recommend_unseen_articles(spark, sf0001)._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_published_profile_is_found(spark, request, tmp_path, tables):
    root = request.getfixturevalue(tables)
    audit = {row["user_id"]: row for row in profiles.read_back_profiles(spark, root).collect()}
    gray = {}
    for user, tag, _, _, score in duck_rows(root, feedback_sql.GRAYLIST_SQL):
        gray.setdefault(user, []).append((tag, int(score * 100000) / 100000))
    stored = {user: lists for user, lists in duck_rows(root, """SELECT user_id, negative['v1.0.0'] FROM profile_snapshots
                                                               WHERE snapshot_day = DATE '2026-11-30'""")}
    known = {user for user, in duck_rows(root, "SELECT DISTINCT user_id FROM profile_snapshots")}
    assert set(audit) == known | set(gray)
    for user, row in audit.items():
        tags = sorted(gray[user]) if user in gray else stored.get(user)
        assert row["found"] == (tags is not None)
        plain = [tuple(pair.values()) if isinstance(pair, dict) else pair for pair in tags or ()]
        assert [pair and tuple(pair) for pair in row["tags"] or ()] == plain


def test_missing_profiles_show_up_and_publishing_twice_changes_nothing(spark):
    profile = lambda user, version, *tags: (user, {version: [(tag, 0.5) for tag in tags]})
    stored = spark.createDataFrame([profile("old", "v1.0.0", "a"), profile("both", "v1.0.0", "b"), profile("other", "v0.9.0", "c"),
                                    ("null", None), profile("empty", "v1.0.0")], serving.PROFILE_SCHEMA)
    fresh = spark.createDataFrame([profile("both", "v1.0.0", "new"), profile("first", "v1.0.0", "d")], serving.PROFILE_SCHEMA)
    once = serving.publish_profiles(fresh, stored)
    users = spark.createDataFrame([(user,) for user in ("old", "both", "first", "other", "null", "empty", "gone", "gone")], "user_id string")
    found = {row["user_id"]: [pair["tag"] for pair in row["tags"]] if row["found"] else None
             for row in serving.audit_profiles(users, once).collect()}
    assert found == {"old": ["a"], "both": ["new"], "first": ["d"], "other": None, "null": None, "empty": [], "gone": None}
    twice = serving.publish_profiles(fresh, once)
    assert normalise(twice.collect()) == normalise(once.collect())


def test_ranks_and_first_rows_are_exact(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("x"), (F.col("id") % 3).alias("y")).repartition(40)
    numbers = sorted(row["x"] for row in rows.collect())
    assert [(row["x"], row["rank"]) for row in ranked(rows, ["x"]).orderBy("rank").collect()] == list(zip(numbers, range(1, 5001)))
    for n in (0, 1, 700, 4999, 6000):
        assert sorted(row["x"] for row in first_rows(rows, F.col("x"), n).collect()) == numbers[:n]
    plan = first_rows(rows, F.col("x"), 700)._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan

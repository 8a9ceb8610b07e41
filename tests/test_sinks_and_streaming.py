"""Sinks round-trip, serving snapshots behave as upserts, daily slices merge to the direct totals."""

from __future__ import annotations

import datetime as dt
import os

from conftest import normalise
from pyspark.sql import functions as F

from feedsmith.operators import behavior as B
from feedsmith.operators import feedback as FB
from feedsmith.plans import curation as C
from feedsmith.plans import feedback as P
from feedsmith.plans import features as FT
from feedsmith.plans import logs as LG
from feedsmith.sinks import serving, versions
from feedsmith.sinks.libsvm import write_libsvm
from feedsmith.sinks.text import write_by_day
from feedsmith.sources.tables import table
from feedsmith.streaming import daily_counts as DC


def test_behavior_lines_round_trip_per_day(spark, sf001, tmp_path):
    lines = P.write_delimited(spark, sf001)
    out = str(tmp_path / "behavior")
    write_by_day(lines, out)
    back = spark.read.text(out).select(F.col("day").cast("date"), F.col("value").alias("line"))
    assert normalise(back.collect()) == normalise(lines.collect())
    days = sorted(d for d in os.listdir(out) if d.startswith("day="))
    assert len(days) == lines.select("day").distinct().count()


def test_rerunning_a_day_replaces_only_that_day(spark, sf001, tmp_path):
    lines = P.write_delimited(spark, sf001)
    out = str(tmp_path / "behavior")
    write_by_day(lines, out)
    one_day = lines.where(F.col("day") == F.lit(dt.date(2026, 11, 5)))
    write_by_day(one_day.limit(3), out)
    back = spark.read.text(out)
    assert back.where("day = '2026-11-05'").count() == 3
    assert back.where("day <> '2026-11-05'").count() == lines.where(
        F.col("day") != F.lit(dt.date(2026, 11, 5))).count()


def test_libsvm_files_load_in_spark(spark, sf001, tmp_path):
    out = str(tmp_path / "libsvm")
    write_libsvm(FT.tfidf_libsvm_export(spark, sf001), out)
    loaded = spark.read.format("libsvm").load(out)
    assert loaded.count() == FT.tfidf_libsvm_export(spark, sf001).where("label is not null").count()


def test_libsvm_line_format(spark):
    from feedsmith.sinks.libsvm import libsvm_lines
    vectors = spark.createDataFrame(
        [(1, 1, [(1, 0.0), (2, 1.0986122886681098)]), (2, -1, [(3, 2.1972245773362196)]), (3, -1, []),
         (4, None, [(1, 1.0)])],
        "doc_id bigint, label int, features array<struct<idx:int,weight:double>>")
    got = {r["doc_id"]: r["line"] for r in libsvm_lines(vectors).collect()}
    assert got == {1: "1 1:0 2:1.099", 2: "-1 3:2.197", 3: "-1"}


def test_profiles_upsert_and_idempotence(spark, sf001):
    profiles = FB.profile_rows(P.publish_graylist(spark, sf001))
    # Made-up previous snapshot: one user absent from this run, one present.
    present = profiles.select("user_id").first()["user_id"]
    previous = spark.createDataFrame(
        [("someone-else", {"v1.0.0": [("t", 0.5)]}), (present, {"v1.0.0": [("old", 0.1)]})],
        serving.PROFILE_SCHEMA)
    once = serving.publish_profiles(profiles, previous)
    twice = serving.publish_profiles(profiles, once)
    assert normalise(once.collect()) == normalise(twice.collect())
    by_user = {r["user_id"]: r["negative"] for r in once.collect()}
    assert by_user["someone-else"] == {"v1.0.0": [("t", 0.5)]}
    assert [t["tag"] for t in by_user[present]["v1.0.0"]] != ["old"]


def test_truncated_scores(spark):
    from feedsmith.functions.columns import truncate_decimals
    df = spark.createDataFrame([(0.29,), (0.595142,), (0.0322580645,)], "x double")
    got = [r[0] for r in df.select(truncate_decimals("x", 5)).collect()]
    assert got == [0.28999, 0.59514, 0.03225]


def test_entries_expire(spark, sf001):
    entries = P.publish_entries(spark, sf001)
    keys = entries.select("key")
    assert serving.read_back(keys, entries, "2026-12-15 00:00:00").where("found").count() == keys.count()
    late = dt.datetime(2026, 12, 1) + dt.timedelta(days=91)
    assert serving.read_back(keys, entries, late).where("found").count() == 0


def test_run_graylist_writes_snapshots(spark, sf001, tmp_path):
    out = str(tmp_path / "gray")
    user_tags = P.user_tag_stats(spark, sf001)
    paths = P.run_graylist(spark, user_tags, out)
    assert spark.read.parquet(paths["profiles"]).count() == P.user_graylist(spark, sf001).count()
    assert len([f for f in os.listdir(paths["graylist_text"]) if f.startswith("part-")]) == 10
    assert spark.read.parquet(paths["audit"]).where("not found").count() == 0


def test_daily_slices_resume_and_replace(spark, sf001, tmp_path):
    events = table(spark, sf001, "feed_events")
    articles = table(spark, sf001, "articles")
    path = str(tmp_path / "slices")
    first = DC.update_daily_slices(spark, events, articles, path,
                                   days=[dt.date(2026, 11, d) for d in range(1, 11)])
    assert len(first) == 10
    rest = DC.update_daily_slices(spark, events, articles, path)
    assert dt.date(2026, 11, 1) not in rest and len(rest) > 0
    DC.update_daily_slices(spark, events, articles, path, days=[dt.date(2026, 11, 3)])
    merged = DC.read_merged(spark, path)
    direct = P.merge_daily_counts(spark, sf001)
    assert normalise(merged.collect()) == normalise(direct.collect())
    totals = merged.select("user_id", "tag", "clicks", "pv")
    assert normalise(totals.collect()) == normalise(
        P.user_tag_stats(spark, sf001).select("user_id", "tag", "clicks", "pv").collect())


def test_emptied_day_loses_its_slice(spark, sf001, tmp_path):
    events, articles = table(spark, sf001, "feed_events"), table(spark, sf001, "articles")
    path, day = str(tmp_path / "slices"), dt.date(2026, 11, 3)
    DC.update_daily_slices(spark, events, articles, path)
    left = events.where(events["day"] != day)
    DC.update_daily_slices(spark, left, articles, path, days=[day])
    assert normalise(DC.read_merged(spark, path).collect()) == normalise(DC.merged_counts(left, articles).collect())
    assert day in DC.finished_days(spark, path)
    assert DC.update_daily_slices(spark, events, articles, path) == []


def test_uncommitted_rows_do_not_count(spark, tmp_path):
    path, schema = str(tmp_path / "parts"), "x int, day int"
    read = lambda: sorted(tuple(row) for row in versions.read_parts(spark, path, "x int", "day", "int").select("day", "x").collect())
    versions.replace_parts(spark.createDataFrame([(1, 1), (2, 2)], schema), path, "day", [1, 2])
    # Made-up remains of a writer that stopped before its commit.
    spark.createDataFrame([(9, 1, "000000007-x")], schema + ", version string").write.partitionBy("day", "version").mode("append").parquet(f"{path}/rows")
    assert read() == [(1, 1), (2, 2)]
    versions.replace_parts(spark.createDataFrame([(3, 1), (4, 2)], schema), path, "day", [1])
    assert read() == [(1, 3), (2, 2)]


def test_streamed_slices_equal_batch(spark, sf001, tmp_path):
    events = table(spark, sf001, "feed_events")
    src = str(tmp_path / "events")
    events.repartition(4, "day").write.parquet(src)
    slices = str(tmp_path / "stream_slices")
    DC.stream_daily_slices(spark, src, events.schema, table(spark, sf001, "articles"), slices,
                           str(tmp_path / "ckpt"), max_files_per_trigger=2)
    merged = DC.merge_slices(spark.read.parquet(slices).drop("batch"))
    assert normalise(merged.collect()) == normalise(P.merge_daily_counts(spark, sf001).collect())


def test_graylist_from_logs_matches_stepwise(spark, sf001, tmp_path):
    imps = LG.impressions_from_envelopes(table(spark, sf001, "log_envelopes"))
    user_tags = __import__("feedsmith.operators.stats", fromlist=["x"]).user_tag_stats(
        imps, B.item_tag_pairs(table(spark, sf001, "articles")))
    want = FB.graylist_payloads(P.graylist_scores(user_tags))
    assert normalise(LG.graylist_from_logs(spark, sf001).collect()) == normalise(want.collect())
    paths = LG.run_graylist_from_logs(spark, sf001, str(tmp_path / "logs"))
    assert spark.read.parquet(paths["entries"]).count() == want.count()


def test_curation_job_writes_outputs(spark, sf001, tmp_path):
    paths = C.run_curation(spark, sf001, str(tmp_path / "cur"))
    for name in ("institution", "curated", "positive", "negative"):
        assert os.path.isdir(paths[name])
    assert spark.read.text(paths["negative"]).count() == C.negative_examples(spark, sf001).count()


def test_extract_user_behavior_job(spark, sf001, tmp_path):
    out, source = str(tmp_path / "extract"), str(tmp_path / "tables")
    envelopes = table(spark, sf001, "log_envelopes")
    envelopes.write.parquet(f"{source}/log_envelopes.parquet")
    paths = LG.run_extract_user_behavior(spark, source, out, "2026-11-30", 3)
    lines = lambda name: sorted(tuple(row) for row in LG.extracted_lines(spark, paths[name]).select("day", "line").collect())
    before = {name: lines(name) for name in paths}
    assert len(before["impressions"]) == LG.extract_user_behavior(spark, sf001, "2026-11-30", 3).count() > 0
    LG.run_extract_user_behavior(spark, source, out, "2026-11-30", 1)
    assert {name: lines(name) for name in paths} == before
    # The middle day is delivered again without envelopes.
    gone = dt.date(2026, 11, 29)
    envelopes.where(envelopes["day"] != gone).write.parquet(f"{tmp_path}/again/log_envelopes.parquet")
    LG.run_extract_user_behavior(spark, f"{tmp_path}/again", out, "2026-11-29", 1)
    assert {name: lines(name) for name in paths} == {name: [row for row in rows if row[0] != gone] for name, rows in before.items()}


"""Serving snapshots: per-user profiles and expiring key-value entries.

A snapshot is a table. Publishing is an upsert that produces a **new**
snapshot (previous rows of absent keys kept, present keys replaced), written
to a new folder because Spark cannot safely overwrite a path it is reading.
Publishing the same input twice yields the same snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE_SCHEMA = "user_id string, negative map<string,array<struct<tag:string,score:double>>>"
ENTRY_SCHEMA = "key string, value string, expires_at timestamp"


def _ts(value: str | dt.datetime) -> F.Column:
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def upsert(previous: DataFrame | None, fresh: DataFrame, key: str) -> DataFrame:
    """Rows of ``fresh`` plus rows of ``previous`` whose key ``fresh`` does not hold."""
    if previous is None:
        return fresh
    kept = previous.join(fresh.select(key), key, "left_anti")
    return kept.unionByName(fresh)


def publish_profiles(profiles: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """New profile snapshot ``user_id, negative`` after upserting ``profiles``."""
    return upsert(previous, profiles.select("user_id", "negative"), "user_id")


def entry_rows(payloads: DataFrame, prefix: str, now: str | dt.datetime,
               ttl_days: int = 90) -> DataFrame:
    """``key, value, expires_at`` for payload rows ``user_id, payload``."""
    expires = _ts(now) + F.make_interval(days=F.lit(ttl_days))
    return payloads.select(F.concat(F.lit(prefix), F.col("user_id")).alias("key"),
                           F.col("payload").alias("value"), expires.alias("expires_at"))


def publish_entries(payloads: DataFrame, prefix: str, now: str | dt.datetime, ttl_days: int = 90,
                    previous: DataFrame | None = None) -> DataFrame:
    """New entry snapshot: written keys get a fresh expiry, others stay as they were."""
    return upsert(previous, entry_rows(payloads, prefix, now, ttl_days), "key")


def read_back(keys: DataFrame, snapshot: DataFrame, at: str | dt.datetime) -> DataFrame:
    """Audit: ``key, value, found`` for each key, found only when unexpired at ``at``."""
    live = snapshot.where(F.col("expires_at") > _ts(at)).select("key", "value")
    joined = keys.select("key").join(live, "key", "left")
    return joined.select("key", "value", F.col("value").isNotNull().alias("found"))


def audit_profiles(users: DataFrame, snapshot: DataFrame, version: str = "v1.0.0") -> DataFrame:
    """Audit: ``user_id, found, tags`` for each user of ``users``.

    ``tags`` is the list that the user's profile holds under ``version``. A
    user without a profile, or without that list, is not found; an empty list
    is one.
    """
    lists = snapshot.select("user_id", F.try_element_at("negative", F.lit(version)).alias("tags"))
    return (users.select("user_id").distinct().join(lists, "user_id", "left")
            .select("user_id", F.col("tags").isNotNull().alias("found"), "tags"))


def push_entries(entries: DataFrame, make_client, ttl_seconds: int = 90 * 24 * 3600) -> None:
    """Send ``key, value`` rows to an external key-value store, one connection per partition.

    ``make_client()`` runs on the executors and returns an object with
    ``set(key, value, ttl_seconds)`` and ``close()``. A retried task sends
    its rows again, which is safe because setting a key is idempotent.
    """
    def send(rows):
        client = make_client()
        try:
            for row in rows:
                client.set(row["key"], row["value"], ttl_seconds)
        finally:
            client.close()

    entries.select("key", "value").foreachPartition(send)


def write_snapshot(snapshot: DataFrame, folder: str) -> str:
    """Write a snapshot to a new folder (fails if it exists) and return the folder."""
    snapshot.write.mode("errorifexists").parquet(folder)
    return folder


def read_snapshot(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder)

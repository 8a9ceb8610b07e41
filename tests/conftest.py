"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from feedsmith.session import build_session, ensure_checkpoint_dir


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "feedsmith-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="feedsmith-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small tables with nulls, repeated rows and repeated keys (beside the sf folders)."""
    return os.path.join(data_dir(), "odd")


TABLES = ("feed_events", "log_envelopes", "articles", "article_cells", "article_dump", "corpus_lines",
          "labelled_docs", "token_docs", "label_docs", "tag_dictionary", "tag_parents", "text_lists",
          "profile_snapshots")


def duck_rows(root: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same_rows(df, root: str, sql: str) -> None:
    """The DataFrame and the SQL give the same multiset of rows."""
    got = normalise(df.collect())
    want = normalise(duck_rows(root, sql))
    assert len(got) == len(want), (len(got), len(want))
    assert got == want

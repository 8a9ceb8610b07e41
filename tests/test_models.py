"""The press-release classifier and the word clusters."""

from __future__ import annotations

import random

import numpy as np
import pytest
from conftest import duck_rows
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from feedsmith.operators import features as FT
from feedsmith.operators.classifier import scored, train_classifier
from feedsmith.operators.word_vectors import clustered_words
from feedsmith.plans import models
from feedsmith.plans.features import zipped_files
from feedsmith.plans.models_sql import HELD_OUT_LINES_SQL


def ranking_quality(rows):
    """Share of (positive, negative) pairs in which the positive row scores higher, ties counting half."""
    yes, no = (np.array([row["score"] for row in rows if row["label"] == label]) for label in (1, -1))
    return ((yes[:, None] > no).mean() + (yes[:, None] == no).mean() / 2) if len(yes) and len(no) else None


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_held_out_lines_are_scored(spark, request, tables):
    root = request.getfixturevalue(tables)
    found = models.train_release_classifier(spark, root).collect()
    assert sorted((row["value"], row["label"]) for row in found) == sorted(duck_rows(root, HELD_OUT_LINES_SQL))
    assert all(0 <= row["score"] <= 1 for row in found)
    assert ranking_quality(found) > 0.9


def test_saved_model_scores_new_rows_by_title_and_content_alone(spark, tmp_path):
    pick = random.Random(1)
    letters = "天地人和山水火风"
    text = lambda: "".join(pick.choices(letters, k=12))
    rows = [(text() + ("发布" if k % 3 == 0 else ""), text(), 1 if k % 3 == 0 else -1, k) for k in range(600)]
    frame = spark.createDataFrame(rows, "title string, content string, label int, score int")
    train_classifier(frame).write().save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    new = spark.createDataFrame([("公司发布", "x", 1), ("公司发布", "x", 2), ("公司", "x", 3), (None, None, 4), ("", "", 5)],
                                "title string, content string, other int")
    found = {row["other"]: row["score"] for row in scored(new, model).collect()}
    assert found[1] == found[2] > 0.5 > found[3] and found[4] == found[5]
    assert train_classifier(frame.where("label = 1")) is None and train_classifier(frame.where("false")) is None
    assert {row["score"] for row in scored(new, None).collect()} == {0.5}


def test_words_that_occur_alike_share_a_cluster(spark):
    pick = random.Random(2)
    subjects = [[f"{name}{k}" for k in range(8)] for name in ("sport", "market", "film")]
    docs = [(k, pick.choices(subjects[k % 3], k=30) + ["", "once" + str(k)]) for k in range(600)]
    words = clustered_words(spark.createDataFrame(docs, "doc_id long, tokens array<string>"), clusters=3, size=10).collect()
    cluster = {row["word"]: row["cluster"] for row in words}
    assert [len({cluster[word] for word in subject}) for subject in subjects] == [1, 1, 1]
    assert len({cluster[subject[0]] for subject in subjects}) == 3
    assert clustered_words(spark.createDataFrame([], "doc_id long, tokens array<string>")).count() == 0


def test_cluster_files_can_be_read_back(spark, sf001, tmp_path):
    paths = models.run_word_clusters(spark, sf001, str(tmp_path))
    words = spark.read.parquet(paths["words"])
    lines = {name: [row["value"] for part in sorted((tmp_path / name).glob("part-*")) for row in spark.read.text(str(part)).collect()]
             for name in ("vector_words", "cluster_ids")}
    assert len(lines["vector_words"]) == len(lines["cluster_ids"]) == words.count()
    files = [spark.createDataFrame(list(enumerate(own, 1)), "line_no long, line string") for own in lines.values()]
    zipped = zipped_files(*files)
    assert {(row["word"], row["cluster"]) for row in zipped.collect()} == {(row["word"], row["cluster"]) for row in words.collect()}
    top = spark.read.parquet(f"{sf001}/token_docs.parquet")
    terms = FT.cluster_terms(zipped, FT.top_terms(top))
    assert terms.count() == 30 and terms.where(F.size("terms") > 0).count() > 10

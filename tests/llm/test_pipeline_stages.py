"""Every stage of the corpus pipeline on rows made up for the test: nulls, empty tables, columns with clashing names."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, toxicity string, removed string, removed_lines string, "
          "_lines string, time string, times int")
LONG = "a line that is long enough to count as one that is repeated between documents"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    texts = [None, "", f"first words\n{LONG}", f"{LONG}\nother words", LONG, *(f"grumbold insult {k} " * 20 for k in range(6)),
             *(" ".join(f"word{k * j}" for j in range(40)) for k in range(1, 30))]
    rows = [(k, text, None if k == 3 else "en", None if k == 4 else "s", None if text is None else len(text), "own", "own", "own",
             "own", "own", k) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, int(5 <= k < 11)) for k in range(len(texts))], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_clean_documents(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert rows and all(row["toxicity"] == row["removed"] == row["removed_lines"] == row["_lines"] == row["time"] == "own" for row in rows)
    kept = {row["doc_id"] for row in rows}
    if stage is not corpus_pipeline.mix_sources:
        assert kept >= {0, 1, 2, *range(12, 40)}
    if stage is corpus_pipeline.drop_repeated_lines:
        assert {row["doc_id"]: row["text"] for row in rows}[3] == "other words" and 4 not in kept
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_last_stage_packs_every_document(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.pack(spark, docs, folder).select("doc_id").distinct().count() == docs.count()
    assert corpus_pipeline.pack(spark, docs.where("false"), folder).count() == 0

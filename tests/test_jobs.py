"""The command-line entry runs a job and reports its outputs."""

from __future__ import annotations

import os

from conftest import normalise

from feedsmith import jobs
from feedsmith.plans import curation, feedback


def test_job_entry_writes_outputs(spark, sf0001, tmp_path):
    out = str(tmp_path / "split")
    paths = jobs.main(["split", "--tables", sf0001, "--out", out])
    assert set(paths) == {"train", "test"}
    assert all(os.path.isdir(p) for p in paths.values())


def test_corpus_job_reports_rejected_lines(spark, sf0001, tmp_path):
    report = jobs.main(["corpus-lines", "--tables", sf0001, "--out", str(tmp_path / "corpus")])
    assert report["rejected lines"] == curation.rejected_corpus_lines(spark, sf0001).count() > 0


def test_daily_counts_job_goes_on_from_its_output(spark, sf0001, tmp_path):
    for _ in range(2):
        paths = jobs.main(["daily-counts", "--tables", sf0001, "--out", str(tmp_path / "counts")])
        totals = feedback.daily_totals(spark, paths["totals"])
        assert normalise(totals.collect()) == normalise(feedback.merge_daily_counts(spark, sf0001).collect())


def test_every_job_is_callable():
    assert all(callable(fn) for fn in jobs.JOBS.values())

"""Results do not depend on how the work is partitioned."""

from __future__ import annotations

import pytest
from conftest import normalise

from feedsmith.plans import curation, features, feedback


@pytest.mark.parametrize("query", [
    feedback.publish_graylist, feedback.graylist_payloads, feedback.user_tag_click_report,
    feedback.merge_daily_counts, curation.cap_pair_examples, curation.curate_institution_news,
    features.build_vocabulary, features.vectorize, features.train_test_split, features.top_terms,
], ids=lambda q: q.__name__)
def test_same_result_for_any_partition_count(spark, sf001, query):
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(normalise(query(spark, sf001).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]

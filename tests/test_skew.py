"""A hot article is split across tasks when the article side cannot be broadcast."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from feedsmith.operators import behavior as B
from feedsmith.operators import stats as S

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _final_plan(df) -> str:
    df.collect()
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_hot_article_join_is_split(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for key, value in SKEW_CONF.items():
            spark.conf.set(key, value)
        # Made-up impressions: article "hot" takes a third of all rows.
        n = 30000
        imps = spark.range(n).select(
            F.concat(F.lit("u"), (F.col("id") % 997).cast("string")).alias("user_id"),
            F.when(F.col("id") % 3 == 0, F.lit("hot"))
            .otherwise(F.concat(F.lit("i"), (F.col("id") % 5000).cast("string"))).alias("item_id"),
            (F.col("id") % 2).cast("int").alias("clicked"),
            F.lit(1).alias("page_source"))
        items = spark.range(5000).select(F.concat(F.lit("i"), F.col("id").cast("string")).alias("item_id"))
        items = items.unionByName(spark.createDataFrame([("hot",)], "item_id string"))
        articles = items.select("item_id", F.create_map(
            F.lit("v1.1_text"), F.array(F.struct(F.lit("t1").alias("tag"), F.lit(1.0).alias("score")))
        ).alias("label_map"))
        tagged = B.attach_item_tags(imps, articles)
        plan = _final_plan(tagged)
        assert "skew=true" in plan
        assert tagged.count() == n
        totals = S.user_tag_stats(imps, B.item_tag_pairs(articles))
        assert totals.agg(F.sum("pv")).first()[0] == n
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

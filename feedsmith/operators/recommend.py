"""Popular articles that a user hasn't seen and has nothing against.

Articles are ranked by clicks once. What a user must not get is a set of
ranks, so the best articles left are the smallest ranks outside that set:
no user is paired with the articles themselves. Nearly every user is served
from the first block of ranks; only those who have seen almost all of it go
on to further blocks, and only their impressions and unwanted tags with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import ranked
from ..functions.sizing import broadcast_if, within
from ..session import cut_lineage

BLOCK = 1000
# Up to so many users still short of articles are sent to the impressions instead of the other way round.
FEW_USERS = 200_000


def _places_of(rows: DataFrame, places: DataFrame, key: str) -> DataFrame:
    """``key, block, places``: the ranks that the articles of each ``key`` take, by block."""
    return rows.join(places, "item_id").groupBy(key, "block").agg(F.collect_set("place").alias("places"))


def recommended(users: DataFrame, seen: DataFrame, unwanted: DataFrame, articles: DataFrame, item_tags: DataFrame,
                top: int = 10, block: int = BLOCK) -> DataFrame:
    """``user_id, rank, item_id, clicks``: each user's ``top`` most clicked articles, ties by ``item_id``.

    ``users`` holds each ``user_id`` once, ``articles`` the candidates
    ``item_id, clicks``. Left out are the articles in ``seen`` (``user_id,
    item_id``) and those with a tag (``item_tags``: ``item_id, tag``) that
    the user doesn't want (``unwanted``: ``user_id, tag``). Users with fewer
    articles left get fewer rows.
    """
    places = cut_lineage(ranked(articles, [F.desc("clicks"), F.col("item_id")], "place")
                         .withColumn("block", F.floor((F.col("place") - 1) / block)))
    total = places.count()
    # The first block of ranks has a known size, so it goes to the users' rows instead of the other way round.
    first = F.broadcast(places.where(F.col("block") == 0))
    seen_places, tag_places = _places_of(seen, first, "user_id"), _places_of(item_tags, first, "tag")
    waiting, found, start, count = users.select("user_id", F.lit(0).alias("has")), None, 0, 1
    while True:
        here = F.col("block").between(start, start + count - 1)
        banned = (seen_places.where(here).union(unwanted.join(tag_places.where(here), "tag").select("user_id", "block", "places"))
                  .groupBy("user_id", "block").agg(F.flatten(F.collect_list("places")).alias("banned")))
        own = F.sequence(F.col("block") * block + 1, F.least((F.col("block") + 1) * block, F.lit(total)))
        ends = F.sequence(F.lit(start).cast("long"), F.least(F.lit(start + count), F.ceil(F.lit(total) / block)) - 1)
        free = (waiting.where(F.lit(total) > 0).withColumn("block", F.explode(ends)).join(banned, ["user_id", "block"], "left")
                .select("user_id", "has", F.explode(F.slice(F.array_except(
                    own, F.coalesce("banned", F.array().cast("array<long>"))), 1, top)).alias("place")))
        order = Window.partitionBy("user_id").orderBy("place")
        free = cut_lineage(free.withColumn("rank", F.row_number().over(order) + F.col("has")).where(F.col("rank") <= top)
                           .join(first if start == 0 else places.where(here), "place")
                           .select("user_id", "rank", "item_id", "clicks"))
        found = free if found is None else found.union(free)
        waiting = cut_lineage(waiting.join(free.groupBy("user_id").agg(F.max("rank").alias("now")), "user_id", "left")
                              .select("user_id", F.coalesce("now", "has").alias("has")).where(F.col("has") < top))
        start, count = start + count, 8 * count
        if start * block >= total or waiting.isEmpty():
            return found
        left = broadcast_if(waiting.select("user_id"), within(waiting, FEW_USERS))
        unwanted = cut_lineage(unwanted.join(left, "user_id", "left_semi"))
        if start == 1:
            rest = places.where(F.col("block") > 0)
            seen_places = cut_lineage(_places_of(seen.join(left, "user_id", "left_semi"), rest, "user_id"))
            tag_places = cut_lineage(_places_of(item_tags.join(unwanted.select("tag").distinct(), "tag", "left_semi"), rest, "tag"))

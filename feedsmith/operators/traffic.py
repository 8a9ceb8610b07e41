"""What readers did with the articles they were shown: clicks and their views, shared readers, traffic by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.lookup import literal_map
from .articles import tag_names, text_tag_ids


def attributed_clicks(imps: DataFrame) -> DataFrame:
    """``user_id, item_id, clicked_at, click_source, viewed_at, view_source``: every click with the view that led to it.

    ``imps`` are impressions with ``logged_at``. The view is the user's latest
    one of the article, not after the click; of several at that time, the one
    with the smallest page source, null last. Clicks without a view have nulls.

    Impressions are compared within a day. What was viewed last before a day
    comes along as one more row, so a device that sees one article all the
    time is spread over its days.
    """
    pair = ["user_id", "item_id"]
    # The greatest of these is the latest view with the smallest source.
    view = F.when(F.col("clicked") == 0, F.struct(
        F.col("logged_at").alias("at"), (-F.col("page_source").cast("long")).alias("source")))
    rows = imps.select(*pair, "clicked", "page_source", "logged_at", F.to_date("logged_at").alias("day"), view.alias("view"))
    before = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*pair, "day").agg(F.max("view").alias("view"))
               .withColumn("view", F.max("view").over(before)).where(F.col("view").isNotNull())
               .select(*pair, F.lit(0).alias("clicked"), F.lit(None).cast("int").alias("page_source"),
                       F.col("view.at").alias("logged_at"), "day", "view"))
    # Ordered by time alone, the window takes in all rows of the same time.
    so_far = Window.partitionBy(*pair, "day").orderBy("logged_at")
    return (rows.unionByName(carried).withColumn("view", F.max("view").over(so_far)).where(F.col("clicked") == 1)
            .select(*pair, F.col("logged_at").alias("clicked_at"), F.col("page_source").alias("click_source"),
                    F.col("view.at").alias("viewed_at"), (-F.col("view.source")).cast("int").alias("view_source")))


def related_articles(clicks: DataFrame, articles: DataFrame, excluded: DataFrame, top: int = 10,
                     block: int = 1000) -> DataFrame:
    """``item_id, rank, related_id, common, similarity``: the ``top`` articles whose readers overlap most.

    ``clicks`` and ``excluded`` hold ``user_id``, ``clicks`` and ``articles``
    ``item_id``. Similarity is the number of common readers divided by the
    readers of either; ties go by id. Articles without common readers are absent.

    A reader of many articles gives many pairs: their articles are dealt into
    blocks of about ``block``, each compared with all of them in a task of its own.
    """
    reads = (clicks.select("user_id", "item_id").distinct()
             .join(excluded.select("user_id"), "user_id", "left_anti").join(articles.select("item_id"), "item_id", "left_semi"))
    readers = reads.groupBy("item_id").agg(F.count(F.lit(1)).alias("readers"))
    blocks = reads.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    reads = reads.join(readers, "item_id").join(blocks, "user_id")
    one = reads.select("user_id", F.pmod(F.xxhash64("item_id"), "blocks").alias("block"),
                       F.struct("item_id", "readers").alias("a"))
    other = reads.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                         F.struct("item_id", "readers").alias("b"))
    pairs = (one.join(other, ["user_id", "block"]).where(F.col("a.item_id") < F.col("b.item_id"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common")))
    similarity = F.col("common") / (F.col("a.readers") + F.col("b.readers") - F.col("common"))
    sides = F.array(F.struct(F.col("a.item_id").alias("item_id"), F.col("b.item_id").alias("related_id")),
                    F.struct(F.col("b.item_id").alias("item_id"), F.col("a.item_id").alias("related_id")))
    order = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "related_id")
    return (pairs.select("common", similarity.alias("similarity"), F.explode(sides).alias("side"))
            .select("side.*", "common", "similarity")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "related_id", "common", "similarity"))


def category_traffic(imps: DataFrame, articles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``day, level, category, impressions, clicks, users, ctr``: daily traffic, all and by category.

    Level 0 is all traffic (category ``""``), level 1 the top categories (a
    tag's name before its first ``-``), level 2 whole names. An impression
    counts once in each category of its article.

    Impressions are first reduced to one row per reader and article. A reader's
    rows of a day then meet, each with the list of its places, and are sorted by
    place: the first row of a place counts the reader. The lists are taken apart
    only there, and no task keeps a table of readers and categories.
    """
    lookup = literal_map(tag_names(dictionary), "tag_id", "short_name")
    names = F.array_distinct(F.filter(F.transform(text_tag_ids(articles), lambda tag: F.try_element_at(lookup, tag)),
                                      lambda name: name.isNotNull()))
    tops = F.array_distinct(F.transform("names", lambda name: F.substring_index(name, "-", 1)))

    def at(level: int, categories):
        # One text, the level and then the category, is moved and compared faster than two columns.
        return F.transform(categories, lambda name: F.concat(F.lit(str(level)), name))

    everywhere = at(0, F.array(F.lit("")))
    places = (articles.select("item_id", names.alias("names")).where(F.size("names") > 0)
              .select("item_id", F.concat(everywhere, at(1, tops), at(2, F.col("names"))).alias("places")))
    by_item = imps.groupBy("day", "user_id", "item_id").agg(
        F.sum("clicked").alias("clicks"), F.count(F.lit(1)).alias("impressions"))
    by_place = (by_item.join(places, "item_id", "left")
                .select("user_id", "day", "clicks", "impressions", F.coalesce("places", everywhere).alias("places"))
                .repartition("user_id", "day")
                .select("user_id", "day", "clicks", "impressions", F.explode("places").alias("place")))
    reader = Window.partitionBy("user_id", "day", "place").orderBy("place")
    return (by_place.withColumn("first", F.row_number().over(reader) == 1)
            .groupBy("day", "place").agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"),
                                         F.count_if("first").alias("users"))
            .select("day", F.left("place", F.lit(1)).cast("int").alias("level"), F.expr("substring(place, 2)").alias("category"),
                    "impressions", "clicks", "users", (F.col("clicks") / F.col("impressions")).alias("ctr")))

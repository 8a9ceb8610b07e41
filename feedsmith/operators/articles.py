"""Article curation: tag extraction, rule filters, taxonomy lookups and flags.

Curated rows share one shape: ``item_id, title, publisher, keywords,
labels, content, metric``. ``labels`` is the article's text tag ids mapped
to dictionary names and joined by ``_``; an article with any unknown id is
dropped.

The tag dictionary and the tag-parent table are fixed lists. They become map
or set literals, so tag names are resolved inside the scan stage with no join
and no shuffle of the (wide) article rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import wordlists as W
from ..functions.columns import (contains_all, contains_any, contains_none, ends_with_any,
                                 non_empty, strict_int, tag_fields, unit_hash)
from ..functions.lexicon import contains_any_term
from ..functions.lookup import literal_map, literal_set
from ..functions.ranking import first_rows
from .behavior import TEXT_TAGS

TEXT_PREFIX = "v1.1_text_"
CURATED_COLUMNS = ("item_id", "title", "publisher", "keywords", "labels", "content", "metric")


def text_tags(articles: DataFrame) -> Column:
    return tag_fields("label_map", TEXT_TAGS)


def tagged_articles(articles: DataFrame) -> DataFrame:
    """``item_id, title, tags, content`` of articles with text tags and non-empty content."""
    rows = articles.select("item_id", "title", text_tags(articles).alias("tags"), "content")
    return rows.where((F.size("tags") > 0) & non_empty("content"))


def title_keyword_articles(articles: DataFrame,
                           terms: Iterable[str] = W.ANNOUNCEMENT_VERBS,
                           negate: bool = False) -> DataFrame:
    """``item_id, title, tags, content`` of articles with content whose title holds a term.

    With ``negate`` the title must hold none of the terms.
    """
    hit = contains_any("title", terms)
    rows = articles.where(non_empty("content") & (~hit if negate else hit))
    return rows.select("item_id", "title", text_tags(rows).alias("tags"), "content")


def tagged_lines(tagged: DataFrame) -> DataFrame:
    """Export form: id U+0001 title U+0001 tags joined by ``_`` U+0001 content."""
    return tagged.select(F.concat_ws("\u0001", F.col("item_id"), F.coalesce("title", F.lit("")),
                                     F.array_join("tags", "_"), F.col("content")).alias("value"))


def drop_incomplete(rows: DataFrame, required: Iterable[str], integers: Iterable[str] = ()) -> DataFrame:
    """Rows with every ``required`` cell present and every ``integers`` cell a strict 32-bit integer."""
    keep = F.lit(True)
    for c in required:
        keep = keep & F.col(c).isNotNull()
    for c in integers:
        keep = keep & strict_int(c, "int").isNotNull()
    return rows.where(keep)


def tag_names(dictionary: DataFrame) -> DataFrame:
    """``tag_id, short_name``: greatest name per non-empty id, each cut before its first ``_``."""
    return (dictionary.where(non_empty("tag_id"))
            .groupBy("tag_id")
            .agg(F.max(F.substring_index("name", "_", 1)).alias("short_name")))


def top_categories(dictionary: DataFrame) -> DataFrame:
    """``tag_id, category``: the part before the first ``-`` of the greatest full name."""
    return (dictionary.where(non_empty("tag_id"))
            .groupBy("tag_id")
            .agg(F.substring_index(F.max("name"), "-", 1).alias("category")))


def text_tag_ids(rows: DataFrame) -> Column:
    """Ids of an article's text tags, as the tag dictionary lists them."""
    return F.transform(text_tags(rows), lambda t: F.regexp_replace(t, "^v1\\.1_text_", ""))


def with_labels(rows: DataFrame, names: DataFrame, keep: Iterable[str]) -> DataFrame:
    """Add ``labels`` (text tag names in order, ``_``-joined) and drop rows with an unknown id.

    ``names`` holds ``tag_id, short_name``; as a map literal it resolves each
    row on its own, with no join and no shuffle.
    """
    keep = list(keep)
    lookup = literal_map(names, "tag_id", "short_name")
    resolved = rows.select(*keep, F.transform(text_tag_ids(rows), lambda i: F.try_element_at(lookup, i)).alias("_names"))
    return (resolved.where(F.forall("_names", lambda n: n.isNotNull()))
            .withColumn("labels", F.array_join("_names", "_")).drop("_names"))


def resolve_tag_names(articles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``item_id, labels`` for articles whose text tag ids all have a name."""
    return with_labels(articles.select("item_id", "label_map"), tag_names(dictionary),
                       ["item_id", "label_map"]).select("item_id", "labels")


def curated_rows(articles: DataFrame, dictionary: DataFrame, keep: Column,
                 metric: str = "read_count") -> DataFrame:
    """Curated rows of articles passing ``keep``; incomplete rows are dropped.

    A row needs non-null title, publisher, keywords and content and a
    strictly integral 32-bit ``metric`` cell. The literal text ``null``
    inside a value is ordinary text.
    """
    complete = drop_incomplete(articles.where(keep), ("title", "publisher", "keywords", "content"),
                               (metric,))
    picked = complete.withColumn("metric", strict_int(metric, "int").cast("bigint"))
    cols = ["item_id", "title", "publisher", "keywords", "content", "metric", "label_map"]
    labelled = with_labels(picked.select(*cols), tag_names(dictionary), cols)
    return labelled.select(*CURATED_COLUMNS)


def institution_articles(articles: DataFrame, dictionary: DataFrame,
                         suffixes: Iterable[str] = W.INSTITUTION_SUFFIXES) -> DataFrame:
    """Articles whose publisher ends with an institutional suffix."""
    return curated_rows(articles, dictionary, ends_with_any("publisher", suffixes))


def local_media_articles(articles: DataFrame, dictionary: DataFrame, places: list[str]) -> DataFrame:
    """Articles whose publisher names a place from the lexicon."""
    return curated_rows(articles, dictionary, contains_any_term("publisher", places))


def local_release_articles(local: DataFrame, phrases: list[str]) -> DataFrame:
    """Local-media rows whose title holds a release phrase."""
    return local.where(contains_any_term("title", phrases))


def low_quality_articles(articles: DataFrame, dictionary: DataFrame, bit: int = 5) -> DataFrame:
    """Articles with the "not indexed" status bit set; the metric is the status."""
    status = strict_int("status", "int")
    keep = status.isNotNull() & (status.bitwiseAND(F.lit(1 << bit)) != 0)
    return curated_rows(articles, dictionary, keep, metric="status")


def keywords_for_titles(articles: DataFrame, titles: DataFrame, title_col: str = "line") -> DataFrame:
    """``title, keywords`` for every pair of a wanted title line and an article with that title.

    An inner join: duplicates on either side multiply, as wanted.
    """
    wanted = titles.select(F.col(title_col).alias("title"))
    return wanted.join(articles.select("title", "keywords"), "title", "inner")


def articles_by_category(articles: DataFrame, dictionary: DataFrame,
                         exclude: Iterable[str] = W.EXCLUDED_CATEGORIES) -> DataFrame:
    """Distinct ``category, title, content`` of tagged articles per top category of their tags.

    Unknown ids (category ``""``) and excluded categories drop out by
    equality; an article keeps its other categories.
    """
    tagged = tagged_articles(articles)
    ids = F.transform("tags", lambda t: F.regexp_replace(t, "^v1\\.1_text_", ""))
    categories = top_categories(dictionary)
    lookup = literal_map(categories, "tag_id", "category")
    exploded = tagged.select("title", "content", F.explode(
        F.array_distinct(F.transform(ids, lambda i: F.try_element_at(lookup, i)))).alias("category"))
    category = F.coalesce(F.col("category"), F.lit(""))
    kept = exploded.where((category != "") & ~category.isin(*list(exclude)))
    return kept.select(category.alias("category"), "title", "content").distinct()


def with_top_categories(articles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``articles`` once for each distinct top ``category`` of their text tags; unknown ids and ``""`` don't count."""
    lookup = literal_map(top_categories(dictionary), "tag_id", "category")
    names = F.array_distinct(F.transform(text_tag_ids(articles), lambda tag: F.try_element_at(lookup, tag)))
    return articles.withColumn("category", F.explode(F.filter(names, non_empty)))


def distinct_articles(rows: DataFrame, columns: Iterable[str] = ("title", "content")) -> DataFrame:
    """Exact copies removed on the given columns (null equals null)."""
    return rows.select(*columns).distinct()


def curate_by_rules(curated: DataFrame,
                    banned_title: Iterable[str] = W.BANNED_TITLE_WORDS,
                    banned_publisher: Iterable[str] = W.BANNED_PUBLISHER_WORDS,
                    banned_labels: Iterable[str] = W.BANNED_LABEL_WORDS,
                    required_labels: Iterable[str] = W.REQUIRED_LABEL_WORDS) -> DataFrame:
    """Curated rows passing the title, publisher and label word rules."""
    return curated.where(contains_none("title", banned_title)
                         & contains_none("publisher", banned_publisher)
                         & contains_none("labels", banned_labels)
                         & contains_all("labels", required_labels))


def first_per_title(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per title: the one with the numerically smallest ``item_id``.

    A grouped ``min_by`` (partially aggregated map-side), not a window, so a
    title repeated across many articles never gathers in one task.
    """
    columns = list(columns)
    order = F.struct(F.col("item_id").try_cast("decimal(38,0)"), F.col("item_id"))
    best = rows.groupBy("title").agg(F.min_by(F.struct(*columns), order).alias("best"))
    return best.select("best.*")


def curate_institution_news(institutions: DataFrame) -> DataFrame:
    """``item_id, title, publisher, keywords, labels`` of rule-passing rows, first per title."""
    passed = curate_by_rules(institutions)
    return first_per_title(passed, ["item_id", "title", "publisher", "keywords", "labels"])


def sample_exact(rows: DataFrame, key: str, n: int = 100_000, seed: str = "10") -> DataFrame:
    """The ``n`` rows with the smallest ``(hash(seed, key), key)``; all when fewer.

    The order depends only on each row's key, so the sample is reproducible
    and independent of partitioning.
    """
    return first_rows(rows, unit_hash(seed, F.col(key)), n, key)


def content_flags(articles: DataFrame, tag_parents: DataFrame, parent: str = "138",
                  comment_weight: int = 5) -> DataFrame:
    """Sensitive-content index rows with an engagement score.

    Drops articles whose ``type`` or ``created_ms`` is not an integer.
    ``engagement = reads + comment_weight * comments`` (unparseable counts are
    0). Flags decode bit 2 (picture), 4 (violence), 8 (vulgar); ``hit`` is true
    when a tag's first parent is ``parent`` (text tags for type 1, else
    video tags). ``eligible = template != 4 AND (violence OR (site != 1 AND
    (picture OR (vulgar AND hit))))``.
    """
    typ = strict_int("type", "bigint")
    created = strict_int("created_ms", "bigint")
    rows = articles.select(
        "item_id", typ.alias("type"), created.alias("created_ms"),
        # A count near the limit of 64 bits gives the greatest score.
        F.coalesce(F.try_add(F.coalesce(strict_int("read_count", "bigint"), F.lit(0)), F.try_multiply(
            F.lit(comment_weight), F.coalesce(strict_int("comment_count", "bigint"), F.lit(0)))),
            F.lit(2**63 - 1)).alias("engagement"),
        F.coalesce(strict_int("flags", "int"), F.lit(1)).alias("flags"),
        F.coalesce(strict_int("site", "int"), F.lit(-1)).alias("site"),
        F.coalesce(strict_int("template", "int"), F.lit(-1)).alias("template"),
        F.coalesce(strict_int("duplicate_status", "int"), F.lit(-1)).alias("duplicate_status"),
        F.when(typ == 1, tag_fields("label_map", "v1.1_text"))
        .otherwise(tag_fields("label_map", "v1.1_video")).alias("tags"),
    ).where(F.col("type").isNotNull() & F.col("created_ms").isNotNull())

    marked = (tag_parents.where(F.try_element_at("parents", F.lit(1)) == parent)
              .select("tag").distinct())
    marked_set = literal_set(marked, "tag")
    flagged = rows.withColumn("hit", F.exists("tags", lambda t: F.array_contains(marked_set, t)))
    picture = F.col("flags").bitwiseAND(2) != 0
    violence = F.col("flags").bitwiseAND(4) != 0
    vulgar = F.col("flags").bitwiseAND(8) != 0
    eligible = (F.col("template") != 4) & (
        violence | ((F.col("site") != 1) & (picture | (vulgar & F.col("hit")))))
    return flagged.select("item_id", "engagement", picture.alias("picture"),
                          violence.alias("violence"), vulgar.alias("vulgar"),
                          eligible.alias("eligible"), "duplicate_status", "created_ms")

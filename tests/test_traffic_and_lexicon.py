"""Views behind clicks, related articles, traffic by category, lexicon coverage and missing terms."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pytest
from conftest import assert_same_rows, duck_rows, normalise

from feedsmith.functions import lexicon as L
from feedsmith.operators import traffic as TR
from feedsmith.operators.lexicon_terms import missing_terms, neighbours
from feedsmith.plans import lexicon, models, traffic
from feedsmith.plans import traffic_sql as SQL

QUERIES = {
    "attributed": (traffic.attribute_clicks, SQL.ATTRIBUTED_CLICKS_SQL),
    "related": (traffic.related_articles, SQL.RELATED_ARTICLES_SQL),
    "categories": (traffic.category_traffic_report, SQL.CATEGORY_TRAFFIC_SQL),
    "missing terms": (lexicon.discover_lexicon_terms, SQL.MISSING_TERMS_SQL),
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(spark, request, name, tables):
    query, sql = QUERIES[name]
    root = request.getfixturevalue(tables)
    assert_same_rows(query(spark, root), root, sql)


def test_readers_of_many_articles_are_split(spark):
    pick = random.Random(4)
    reads = {(f"u{pick.randint(0, 30)}", f"i{pick.randint(0, 25)}") for _ in range(300)}
    clicks = spark.createDataFrame(sorted(reads) * 2, "user_id string, item_id string")
    articles, nobody = clicks.select("item_id").distinct(), clicks.select("user_id").limit(0)
    whole, split = (TR.related_articles(clicks, articles, nobody, top=5, block=size).collect() for size in (1000, 2))
    assert normalise(whole) == normalise(split) and len(whole) == 5 * articles.count()


def test_readers_are_counted_without_a_table_of_readers_and_categories(spark):
    """Made-up impressions, some without a day, of articles with several, unknown or no tags."""
    pick = random.Random(5)
    names = {"t1": "a-x", "t2": "a-y", "t3": "b", "t4": "", "t5": "a-x"}
    tags = {"i1": ["t1", "t2"], "i2": ["t3", "t9", None], "i3": [], "i4": ["t4", "t5", "t1"], "i5": None}
    rows = [(pick.choice([None, 1, 2]), f"u{pick.randint(0, 9)}", f"i{pick.randint(0, 5)}", pick.randint(0, 1)) for _ in range(400)]
    articles = spark.createDataFrame(
        [(item, None if own is None else {"v1.1_text": [(f"v1.1_text_{tag}" if tag else None, 1.0) for tag in own]}) for item, own in tags.items()],
        "item_id string, label_map map<string,array<struct<tag:string,score:double>>>")
    report = TR.category_traffic(spark.createDataFrame(rows, "day int, user_id string, item_id string, clicked int"), articles,
                                 spark.createDataFrame(list(names.items()), "tag_id string, name string"))
    seen = defaultdict(list)
    for day, user, item, clicked in rows:
        own = {names[tag] for tag in tags.get(item) or [] if tag in names}
        for place in {(0, ""), *((1, name.split("-")[0]) for name in own), *((2, name) for name in own)}:
            seen[day, *place].append((user, clicked))
    expected = [(*place, len(of), sum(c for _, c in of), len({u for u, _ in of}), sum(c for _, c in of) / len(of)) for place, of in seen.items()]
    assert normalise(report.collect()) == normalise(expected)
    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\]", report._jdf.queryExecution().executedPlan().toString())
    assert keys and all("item_id" in key for key in keys if "user_id" in key)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_lexicon_coverage_matches_brute_force(spark, request, tables):
    root = request.getfixturevalue(tables)
    terms = {line.split("\x01")[0] for line, in duck_rows(root, "SELECT line FROM text_lists WHERE list = 'vocabulary'")}
    characters, covered = Counter(), Counter()
    for label, text in duck_rows(root, "SELECT label, text FROM labelled_docs WHERE label <> ''"):
        text = "".join(c for c in text if "一" <= c <= "龥")
        characters[label] += len(text)
        at = 0
        while at < len(text):
            size = next((k for k in range(12, 1, -1) if text[at:at + k] in terms and at + k <= len(text)), 1)
            covered[label] += size if size > 1 else 0
            at += size
    expected = [(label, n, covered[label], covered[label] / n) for label, n in characters.items() if n]
    assert max(map(len, terms)) <= 12
    assert normalise(lexicon.segmentation_lexicon_coverage(spark, root).collect()) == normalise(expected)


def test_no_texts_lack_no_terms(spark):
    texts = spark.createDataFrame([(None,), ("",), ("abc 123",)], "text string")
    assert missing_terms(texts, spark.createDataFrame([], "term string")).count() == 0


@pytest.mark.parametrize("buckets", [1, 1 << 20])
def test_neighbours_are_counted_for_the_wanted_terms_only(spark, buckets):
    """Made-up strings: their other terms are left out before grouping, unless they share a bucket."""
    pick = random.Random(6)
    strings = sorted({"".join(pick.choices("abcdefghijkl", k=pick.randint(3, 4))) for _ in range(3000)})
    terms = ["abc", "ab", "ba", "zz"]
    found = neighbours(spark.createDataFrame([(s,) for s in strings], "term string"),
                       spark.createDataFrame([(t,) for t in terms], "term string"), buckets).collect()
    expected = [(t, sum(s[1:] == t for s in strings), sum(s[:-1] == t for s in strings)) for t in terms]
    assert normalise(row for row in found if row["term"] in terms) == normalise(row for row in expected if any(row[1:]))
    assert len(found) > 1000 if buckets == 1 else len(found) < 10


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_untagged_articles_get_the_category_of_their_characters(spark, request, tables):
    root = request.getfixturevalue(tables)
    names = dict(duck_rows(root, "SELECT tag_id, split_part(max(name), '-', 1) FROM tag_dictionary WHERE tag_id <> '' GROUP BY tag_id"))
    rows = duck_rows(root, "SELECT item_id, coalesce(title, ''), content, label_map['v1.1_text'] FROM articles WHERE content <> ''")
    known, untagged = set(), {}
    for item, title, content, entries in rows:
        tags = [e["tag"] for e in entries or [] if e and e["tag"] is not None]
        known |= {names.get(tag.removeprefix("v1.1_text_")) for tag in tags}
        if not tags:
            untagged[item] = (title, content)
    found = {row["item_id"]: row["category"] for row in models.categorize_untagged_articles(spark, root).collect()}
    assert found.keys() == untagged.keys() and set(found.values()) <= known - {None, ""}
    by_text = {}
    assert all(by_text.setdefault(untagged[item], category) == category for item, category in found.items())


def test_rare_characters_of_large_categories_are_recognised(spark):
    """Made-up articles: each category has characters of its own, and one has far more articles."""
    pick = random.Random(2)
    own = {name: [chr(0x4e00 + 300 * k + j) for j in range(200)] for k, name in enumerate(["财经", "体育", "社会"])}
    text = lambda name, n: "".join(pick.choices(own[name], k=n))
    rows = [(text(name, 5), text(name, 40), name) for name, count in (("财经", 3000), ("体育", 50), ("社会", 60)) for _ in range(count)]
    model = models.train_categories(spark.createDataFrame(rows, "title string, content string, category string"))
    fresh = [(None if k % 9 == 0 else text(name, 5), text(name, 20), name) for k in range(30) for name in own]
    guessed = models.categorized(spark.createDataFrame(fresh, "title string, content string, truth string"), model)
    assert guessed.where("category = truth").count() == len(fresh)
    assert models.categorized(guessed.select("title", "content"), None).where("category IS NULL").count() == len(fresh)


def test_segmenting_never_holds_the_tokens_of_a_whole_batch(spark):
    """Made-up texts of a million characters in one batch: tokens leave in runs, in order, and equal ones take memory once."""
    pick = random.Random(3)
    letters = [chr(0x4e00 + k) for k in range(500)]
    texts = ["".join(pick.choices(letters, k=250)) for _ in range(4000)]
    terms = sorted({"".join(pick.choices(letters, k=2)) for _ in range(5000)})
    tracemalloc.start()
    try:
        sizes = [sum(map(len, run)) for run in L._segment_runs(texts, frozenset(terms), 2, {})]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(sizes) == 5 and peak < 10e6
    rows = spark.createDataFrame(list(enumerate([*texts, None, ""])), "id int, text string").coalesce(1)
    found = rows.select("id", "text", L.segmenter(terms)("text").alias("tokens")).collect()
    assert len(found) == 4002 and all("".join(row["tokens"]) == (row["text"] or "") for row in found)

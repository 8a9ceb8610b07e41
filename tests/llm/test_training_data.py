"""Scores, mixing, packing, page text and URL rules, on rows made up for the test."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from feedsmith.llm.byte_pairs import added_tokens
from feedsmith.llm.mixing import mixed
from feedsmith.llm.packing import packed, packing_plan
from feedsmith.llm.page_text import visible_text
from feedsmith.llm.toxicity import telling_weights, toxicity
from feedsmith.llm.url_rules import GlobAutomaton, judged_urls

SCHEMA = "doc_id long, text string, source string, chance double, n long"


def documents(spark, rows):
    return spark.createDataFrame([(k, text, source, 0.5, 1) for k, (text, source) in enumerate(rows)], SCHEMA)


def test_toxicity_finds_held_out_texts(spark):
    pick = random.Random(1)
    rows, labels = [], []
    for k in range(1200):
        words = pick.choices([f"w{j}" for j in range(900)], k=pick.randint(10, 200))
        if toxic := k % 6 == 0:  # made-up insults with changing endings
            words[::20] = [pick.choice(("grumbold", "snarkle")) + pick.choice(("", "s", "ish", "er")) for _ in words[::20]]
        rows.append((" ".join(words), None))
        labels.append((k, int(toxic) if k % 5 else None))
    rows += [(None, None), ("", None)]
    docs = documents(spark, rows)
    teach = spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id < 800")
    weights = telling_weights(docs, teach)
    scores = {row["doc_id"]: row["toxicity"] for row in toxicity(docs, weights).collect()}
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores.values())
    caught = [scores[k] >= 0.3 for k in range(800, 1200) if k % 6 == 0]
    spared = [scores[k] < 0.3 for k in range(800, 1200) if k % 6]
    assert np.mean(caught) > 0.95 and np.mean(spared) > 0.95
    assert scores[1200] == scores[1201] < 0.3
    assert telling_weights(docs, teach.where("false")) is None
    assert toxicity(docs, None).where("toxicity = 0").count() == len(rows)


def test_mix_meets_its_targets(spark):
    pick = random.Random(2)
    sources = ["a", "b", "c", "é", "", None]
    rows = [("w " * pick.randint(0, 300), sources[min(5, int(pick.expovariate(0.7)))]) for _ in range(3000)] + [(None, "a"), ("x", "z")]
    result = mixed(documents(spark, rows), block=200).collect()
    assert len(result) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for row in result:
        assert row["size"] == len((rows[row["doc_id"]][0] or "").split()) and row["taken"] in (0, row["size"], 2 * row["size"])
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        target[row["source"]] = row["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source in target:
        assert target[source] <= 2 * sizes[source] + 1e-6
        assert abs(taken[source] - target[source]) <= max(150, 0.01 * target[source])
    assert sorted(mixed(documents(spark, rows), block=200).collect(), key=lambda r: r["doc_id"]) == sorted(result, key=lambda r: r["doc_id"])
    assert mixed(documents(spark, rows[:0])).count() == 0


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    pick = random.Random(4)
    texts = [None, "", " ", "a  b\n\n c\n", "tab\tand \r\n end  ", "it's 12,5 é漢字 🙂", "no-break space  x", "y" * 9000, "the end " * 4000]
    texts += [" ".join(pick.choices(["some", "Words", "of", "invented,", "texts."], k=pick.randint(1, 1500))) for _ in range(150)]
    found = defaultdict(list)
    sequences = defaultdict(list)
    special = added_tokens(f"{folder}/byte_bpe_50k.json")
    for row in packed(documents(spark, [(text, None) for text in texts]), f"{folder}/byte_bpe_50k.tiktoken", special=special).collect():
        found[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for k, text in enumerate(texts):
        ids, place = tokenizer.encode(text or "", add_special_tokens=False).ids + [1], 0
        for row in sorted(found[k], key=lambda row: row["start"]):
            piece = np.array(ids[place:place + row["length"]], "<u4").tobytes()
            assert (row["start"], row["doc_tokens"], row["ids_crc32"]) == (place, len(ids), crc32(piece))
            place += row["length"]
        assert place == len(ids)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert packed(documents(spark, []), f"{folder}/byte_bpe_50k.tiktoken").count() == 0


@pytest.mark.parametrize(("lengths", "waste"), [
    (np.random.default_rng(1).exponential(600, 200_000), 0.001),
    (np.random.default_rng(2).gamma(4, 300, 200_000), 0.02),
    # As many long pieces as short ones: rounding leaves long ones without a partner.
    (np.random.default_rng(3).uniform(0, 2048, 200_000), 0.05),
])
def test_plan_fills_windows(lengths, waste):
    histogram = np.bincount(np.minimum(lengths.astype(int) + 1, 2048), minlength=2049)
    plan = packing_plan(histogram)
    tokens = (histogram * np.arange(2049)).sum()
    assert tokens <= 2048 * (plan["sequence"].max() + 1) <= (1 + waste) * tokens + 2048


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<title>no</title><p>One<p>Two <b>bold</b> end<div>Three</div>", "One\n\nTwo bold end\n\nThree"),
    ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>after", "- a\n- b\n  1. c\n  2. d\n\nafter"),
    ("<table><tr><th>Name<th>n<tr><td>long name<td>1</table>", "Name       n\nlong name  1"),
    ("<style>.x{display:none}</style><p class='x'>no<p style='display: none'>no<p hidden>no<p>yes", "yes"),
    ("<pre>a\n  b</pre>c", "a\n  b\n\nc"), ("a<br>b<script>var t='</p>';</script> <!-- no -->c", "a\nb c"),
    ("<head><meta charset=utf-8><title>no</title><p>One<p>Two", "One\n\nTwo"), ("<head><title>no</title> plain", "plain"),
    ("<head> <script>no</script> </head> <b>yes</b>", "yes"), ("<html><head><style>p{}</style><body>yes", "yes"),
    ("<a title=it's>one</a> two <b>it's</b> three", "one two it's three"), ("<a title = \"a>b\" x='>' y=a=b>one</a '>", "one"),
    ("<table><tr><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td>f<td>g</table>", "a  bb  c\n   d   e\nf  g"),
    ("<table><tr><td>a<td rowspan=3 colspan=2>b<tr><td>c<td>d<tr><td>e</table>", "a  b\nc      d\ne"),
    ("a < b <unclosed", "a < b <unclosed"), ("</td></ul><li>x</table>", "- x"),
])
def test_visible_text(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(("css", "seen"), [
    ("@media print{.nav{display:none}}", True), ("@media print { p {color:red} .nav {display:none} } .x{display:none}", True),
    ("@media print{p{color:red}} .nav{display:none}", False), ("@media screen{.nav{display:none}}", False),
    ("@media (max-width: 600px){.nav{display:none}}", True), ("@media only screen and (min-width:40em){.nav{visibility:hidden}}", False),
    ("@media (width <= 600px){.nav{display:none}}", True), ("@media (400px <= width < 900px), print{.nav{display:none}}", True),
    ("@media not print{.nav{display:none}}", False), ("@media print, screen{.nav{display:none}}", False),
    (".nav{display:none} @media (min-width:768px){.nav{display:block}}", True),
    ("@supports (display:grid){.nav{color:red;display:none !important}}", False),
    ("/* } */ @media print{ /* { */ .nav{content:'}';display:none}}", True), (".a,.nav{display:none", False),
])
def test_only_styles_for_screens_hide(css, seen):
    assert visible_text(f"<style>{css}</style><p class=nav>menu<p>text") == ("menu\n\ntext" if seen else "text")
    assert visible_text(f"<style media=print>{css}</style><p class=nav>menu") == "menu"


def test_deep_and_broken_pages_end():
    assert visible_text("<div>" * 20_000 + "x") == "x"
    assert visible_text("<a href='" * 3000).count("href") == 3000


def test_globs_match_like_regular_expressions():
    pick = random.Random(6)
    globs = ["".join(pick.choices(["a", "b", "/", "*", "**"], k=pick.randint(1, 12))) for _ in range(60)]
    globs = [re.sub(r"\*{2,}", "**", glob) for glob in globs]
    texts = ["".join(pick.choices("ab/", k=pick.randint(0, 14))) for _ in range(300)]
    table = GlobAutomaton(globs).match(texts)
    for column, glob in enumerate(globs):
        pattern = re.compile("".join({"**": ".*", "*": "[^/]*"}.get(part, part) for part in re.findall(r"\*\*|\*|.", glob)))
        assert table[:, column].tolist() == [bool(pattern.fullmatch(text)) for text in texts]


def test_longest_url_rule_wins(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]
    urls = {"http://WWW.example.com/en/x": "allow", "https://a.example.com/en/?q": "block", "http://badexample.com/en/": "allow",
            "http://example.com": "skip", "example.com/en/": "skip", None: "skip", "": "skip", "http://x.org/a.com/": "skip",
            "http://example.com?/en/": "skip", "http://example.com/en/#http://x.com/": "block"}
    pages = spark.createDataFrame([(k, url, "old") for k, url in enumerate(urls)], "page_id long, url string, rule string")
    found = {row["url"]: row["verdict"] for row in judged_urls(pages, rules, "skip").collect()}
    assert found == urls
    assert judged_urls(pages, []).where("verdict = 'allow' AND rule IS NULL").count() == len(urls)

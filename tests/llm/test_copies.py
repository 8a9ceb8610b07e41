"""Copies of texts, paragraphs, lines and vectors against brute force, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby
from textwrap import wrap

import numpy as np
import pyarrow as pa
import pytest

from feedsmith.llm.exact_copies import exact_copies
from feedsmith.llm.repeated_lines import without_repeated_lines
from feedsmith.llm.repeated_paragraphs import Words, repeated_paragraphs, tuned_bands
from feedsmith.llm.shared import components
from feedsmith.llm.similar_documents import similar_documents
from feedsmith.llm.similar_vectors import fitted_index, similar_vectors

SCHEMA = "doc_id long, text string, bucket string, id string, n long"


def frame(spark, texts):
    """Documents with columns named like those that operators use inside."""
    return spark.createDataFrame([(k, text, "b", "i", 1) for k, text in enumerate(texts)], SCHEMA)


def made_up_texts():
    """Texts of invented words: near copies, exact copies, shared lines, empty, null and very long ones."""
    pick = random.Random(3)
    words = [f"w{k}" for k in range(4000)]
    line = lambda n: " ".join(pick.choices(words, k=n))
    shared = [line(60), line(12), "ab", line(55)]
    texts = [None, "", " \n\t", "one", "one", "One two", line(30_000)]
    for _ in range(60):
        base = [line(pick.randint(5, 90)) for _ in range(4)]
        for _ in range(pick.randint(1, 4)):
            near = "\n".join(base).split(" ")
            for _ in range(pick.randint(0, 6)):
                near[pick.randrange(len(near))] = pick.choice(words)
            texts.append("\n".join([*pick.sample(shared, 2), " ".join(near), pick.choice(shared)]))
    return texts + texts[10:14]


def word_sets(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups(count, pairs):
    """Smallest member of each item's component."""
    smallest = list(range(count))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def alike(texts, least=0.8):
    sets = [word_sets(text) for text in texts]
    return [(a, b) for b in range(len(sets)) for a in range(b)
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])]


def test_exact_copies_match_brute_force(spark):
    texts = [*made_up_texts(), "a b", "ab ", "a\n\tb", "x" * 4096, "x" * 4097, "x" * 8192 + " ", "x" * 8192]
    found = {row["doc_id"]: tuple(row)[1:] for row in exact_copies(frame(spark, texts)).collect()}
    plain = [re.sub("[\x20\x09-\x0d]", "", text or "") for text in texts]
    for k, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        assert found[k] == (keep, len(same), k == keep, hashlib.sha256(text.encode()).hexdigest())


def test_similar_documents_match_brute_force(spark):
    texts = made_up_texts()
    pairs = alike(texts)
    assert len(pairs) > 20
    smallest = groups(len(texts), pairs)
    for row in similar_documents(frame(spark, texts)).collect():
        k = row["doc_id"]
        assert (row["class_id"], row["n_links"], row["kept"]) == (smallest[k], sum(k in pair for pair in pairs), smallest[k] == k)


def test_large_buckets_are_split_without_losing_links(spark):
    texts = made_up_texts()
    whole = similar_documents(frame(spark, texts)).collect()
    assert sorted(similar_documents(frame(spark, texts), recall=0.99999, small=3).collect()) == sorted(whole)


def test_repeated_paragraphs_match_brute_force(spark):
    texts = made_up_texts()
    items = []
    for k, text in enumerate(texts):
        lines = [(number, line.split()) for number, line in enumerate((text or "").split("\n"))]
        # Long lines stand alone, neighbouring short ones together (the invented words end no sentence).
        for _, run in groupby(lines, lambda x: x[0] if len(x[1]) >= 15 or not x[1] else -1):
            run = list(run)
            if len(joined := [word for _, words in run for word in words]) >= 15:
                items.append(((k, run[0][0]), " ".join(joined)))
    smallest = groups(len(items), alike([line for _, line in items]))
    wanted = {items[k][0]: items[first][0] for k, first in enumerate(smallest) if first != k}
    found = {(row["doc_id"], row["paragraph"]): (row["keep_doc_id"], row["keep_paragraph"])
             for row in repeated_paragraphs(frame(spark, texts)).where("whole").collect()}
    assert found == wanted and len(wanted) > 20


def test_wrapped_passages_are_found(spark):
    pick = random.Random(11)
    sentence = lambda n: " ".join(pick.choices([f"w{k}" for k in range(4000)], k=n)) + "."
    passage = " ".join(sentence(20) for _ in range(3))
    texts = [sentence(50) + "\n" + "\n".join(wrap(passage, 50)) + "\n" + sentence(50),
             "\n".join(wrap(f"{sentence(17)} {sentence(18)} {passage} {sentence(30)}", 62)),
             "\n".join([sentence(9), "", *wrap(passage, 40), "", sentence(8)]), sentence(25)]
    texts.append(f"{sentence(60)}\n{texts[-1]}")
    found = [(row["doc_id"], row["words"], row["keep_doc_id"])
             for row in repeated_paragraphs(frame(spark, texts)).where("whole").collect()]
    assert sorted(found) == [(1, 20, 0)] * 3 + [(2, 20, 0)] * 3 + [(4, 25, 3)]


def test_passages_inside_longer_lines_are_found(spark):
    pick = random.Random(12)
    line = lambda n: " ".join(pick.choices([f"w{k}" for k in range(4000)], k=n))
    passages = [line(50 + k % 11) for k in range(40)]
    around = [(0, 80), (80, 0), (45, 35), (7, 100), (0, 0)]
    texts = passages + [f"{line(before)} {passage} {line(after)}".strip() for passage in passages for before, after in around]
    texts += ["\n".join(wrap(f"{line(9)} {passage} {line(5)}", 50)) for passage in passages]
    texts += [line(200) for _ in range(40)] + ["again " * 500, "again " * 300]
    found = {}
    for row in repeated_paragraphs(frame(spark, texts)).where("NOT whole").collect():
        found.setdefault(row["doc_id"], set()).add(row["keep_doc_id"])
        line_words = [line.split() for line in texts[row["doc_id"]].split("\n")]
        words = sum(line_words[row["paragraph"]:], [])[row["words_before"]:][:row["words"]]
        assert " ".join(words) in texts[row["keep_doc_id"]]
    first = {40 + 5 * k + j: k for k in range(40) for j in range(5)} | {240 + k: k for k in range(40)} | {321: 320}
    assert found.keys() == first.keys()
    # An excerpt at the edge of a passage may be taken in later copies only, and then the first of those keeps it.
    assert all(k in found[copy] and all(first.get(other, other) == k for other in found[copy]) for copy, k in first.items())


def test_excerpts_match_plain_search():
    pick = random.Random(13)
    for count in [0, 5, 19, 20, 21, 49, 50, 51, 400]:
        words = [f"w{pick.randrange(300)}" for _ in range(count)]
        lines, before, _ = Words("\n".join(" ".join(words[k:k + 7]) for k in range(0, count, 7))).excerpts(50)
        at = [7 * line + place for line, place in zip(lines, before)]
        assert all(any(start <= place <= start + 30 for place in at) for start in range(count - 49))
        assert (len(at) > 0) == (count >= 20) and all(place + 20 <= count for place in at)


def test_bands_reach_their_recall():
    bands, rows = tuned_bands(0.8, 0.99)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.99


def test_later_copies_of_line_runs_go(spark):
    long = "made-up line that is well over the sixty characters asked for, alone"
    texts = [f"{long}\nshort one\nshort two", f"own\n{long}\nshort one", "\n".join(f"line {k} of ten" for k in range(10)),
             "before\n" + "\n\n".join(f"line {k} of ten" for k in range(10)) + "\nafter", "short one\nshort two", None, "",
             "\n".join(["repeated within one text"] * 5)]
    found = {row["doc_id"]: row for row in without_repeated_lines(frame(spark, texts)).collect()}
    expected = [texts[0], "own", texts[2], "before\n" + "\n" * 8 + "\nafter", texts[4], None, "",
                "repeated within one text"]
    assert [found[k]["text"] for k in range(len(texts))] == expected
    assert found[0].asDict().keys() == {"doc_id", "text", "bucket", "id", "n", "removed_lines"}


def test_repeated_line_runs_match_brute_force(spark):
    """Made-up documents of few different lines, short and long ones, so that runs overlap, nest and repeat."""
    pick = random.Random(9)
    kinds = ["a", "b c", "", "  ", "ten letters", "a line of thirty characters ..", "x" * 59, "y" * 60, "z" * 75]
    shared = [[pick.choice(kinds) for _ in range(pick.randint(2, 12))] for _ in range(12)]
    texts = []
    for k in range(120):
        lines = [f"own line {k}", *pick.choice(shared), *pick.choice(shared)[1:], *([f"own end {k}"] * (k % 2)), *pick.choice(shared)[:-1]]
        texts.append("\n".join(lines))
    seen, expected = set(), []
    for text in texts:
        lines = text.split("\n")
        filled = [place for place, line in enumerate(lines) if line.strip()]
        gone = set()
        for start in range(len(filled)):
            for end in range(start + 1, len(filled) + 1):
                stretch = tuple(lines[place] for place in filled[start:end])
                if sum(map(len, stretch)) >= 60:
                    gone |= set(filled[start:end]) if stretch in seen else set()
                    seen.add(stretch)
        expected.append("\n".join(line for place, line in enumerate(lines) if place not in gone))
    found = {row["doc_id"]: row["text"] for row in without_repeated_lines(frame(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == expected
    assert sum(text != left for text, left in zip(texts, expected)) > 90


def test_similar_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(5)
    centres = random_.normal(size=(30, 64))
    rows = [(centres[k % 30] + random_.normal(size=64) * 0.2).tolist() for k in range(300)]
    rows[7] = rows[6]
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1.0, 2.0]]
    vectors = spark.createDataFrame([(k, row, 0) for k, row in enumerate(rows + odd)], "vec_id long, embedding array<float>, id int")
    unit = np.array(rows, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1)).tolist()
    smallest = groups(len(rows) + len(odd), links)
    found = {row["vec_id"]: row for row in similar_vectors(vectors).collect()}
    got = sum(row["n_links"] for row in found.values()) / 2
    assert 0.97 * len(links) <= got <= len(links) and len(links) > 500
    assert [found[k]["component_id"] for k in sorted(found)] == smallest


def test_vectors_of_rarer_lengths_are_linked(spark):
    random_ = np.random.default_rng(6)
    long, short = random_.normal(size=(200, 64)).tolist(), random_.normal(size=(5, 8))
    rows = long + short.tolist() + [short[0].tolist(), (short[1] * 1.5 + 0.01).tolist(), [3.0], [2.0], [-1.0]]
    found = {row["vec_id"]: (row["n_links"], row["component_id"])
             for row in similar_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    linked = {200: (1, 200), 205: (1, 200), 201: (1, 201), 206: (1, 201), 207: (1, 207), 208: (1, 207)}
    assert found == {k: linked.get(k, (0, k)) for k in range(len(rows))}


def test_pairs_at_the_threshold_are_found_in_large_tables(spark):
    random_ = np.random.default_rng(8)
    unit = random_.normal(size=(70_000, 64))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    own, aside = unit[:3000], unit[3000:6000]
    aside = aside - np.einsum("ij,ij->i", aside, own)[:, None] * own
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    unit[3000:6000] = 0.901 * own + np.sqrt(1 - 0.901 ** 2) * aside
    vectors = spark.createDataFrame(pa.table({"vec_id": range(len(unit)), "embedding": list(unit)}))
    links = similar_vectors(vectors).where("n_links > 0 AND vec_id < 3000").count()
    assert links >= 0.95 * 3000


@pytest.mark.parametrize("count", [100, 60_000, 70_000, 20_000_000])
def test_index_keeps_its_recall_at_any_size(count):
    random_ = np.random.default_rng(9)
    unit = random_.normal(size=(6000, 64))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    index = fitted_index(unit[:4000], count, 0.9, 0.98)
    own, aside = unit[4000:5000], unit[5000:]
    aside = aside - np.einsum("ij,ij->i", aside, own)[:, None] * own
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    first, second = index.bits(own), index.bits(0.9 * own + np.sqrt(0.19) * aside)
    near = (first[:, :64] ^ second[:, :64]).sum(axis=1) <= index.most_bits
    assert (near & (index.keys(first) == index.keys(second)).any(axis=1)).mean() >= 0.95


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 140)}


@pytest.mark.parametrize("operator", [exact_copies, similar_documents, repeated_paragraphs, without_repeated_lines])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0

"""Token ids, vector codes and source divergences against plain versions, on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedsmith.llm.byte_pairs import BytePairs, coder, decoded, encoded
from feedsmith.llm.source_divergence import source_divergences
from feedsmith.llm import source_divergence
from feedsmith.llm.vector_codes import Orchard, codebook_digest, compressed, learned_codebooks, with_label_error


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


VOCABULARY = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
PIECES = ["a", "b", " ", "  ", "\n", "\t", "\r\n", "'s", "'", "<|endoftext|>", "<|", "1", "²", "é", "漢字", " ", "\xa0",
          "\x1c", "\x85", "🙂", ".", "!!", "the", " and", "\n\n", "Words"]


def test_ids_and_texts_agree_with_the_tokenizers_library(spark, tokenizer):
    pick = random.Random(1)
    texts = [None, "", " ", "ab" * 3000, "the end " * 3000, "=" * 500, *("".join(pick.choices(PIECES, k=pick.randint(1, 60))) for _ in range(3000))]
    rows = spark.createDataFrame([(k, text, "old") for k, text in enumerate(texts)], "doc_id long, text string, token_ids string")
    found = decoded(encoded(rows, VOCABULARY).withColumnRenamed("text", "given"), VOCABULARY).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = tokenizer.encode(row["given"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["text"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert encoded(rows.limit(0), VOCABULARY).count() == 0


def test_short_and_long_words_are_merged_alike():
    pick, pairs = random.Random(2), BytePairs(VOCABULARY)
    words = ["".join(pick.choices("etaoinshr ", k=pick.randint(1, 64))).encode() for _ in range(500)]
    assert pairs.merged_together(words, 64) == [pairs.merged(word) for word in words]


def test_cut_characters_decode_to_replacements(tokenizer):
    ids = tokenizer.encode("漢🙂é", add_special_tokens=False).ids
    for kept in (ids[1:], ids[:-1], ids[::-1]):
        assert coder(VOCABULARY).decode(np.array(kept, "<u4").tobytes()) == tokenizer.decode(kept)


def test_orchard_finds_the_nearest_entry():
    random_ = np.random.default_rng(3)
    for count, size in ((1, 2), (2, 1), (16, 8), (40, 3), (5, 0)):
        entries, points = random_.integers(-4, 5, (count, size)), random_.integers(-5, 6, (500, size))
        apart = ((points[:, None] - entries) ** 2).sum(axis=2)
        best, distance = Orchard(entries).nearest(points)
        assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = {key: [math.floor(4096 * x) for x in vector] for key, vector in sorted(vectors.items())}
    size = len(next(iter(kept.values()))) // parts
    cut = {key: [vector[k * size:(k + 1) * size] for k in range(parts)] for key, vector in kept.items()}
    books = [[cut[key][part] for key in list(cut)[:entries]] for part in range(parts)]

    def nearest(part, piece):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), k) for k, entry in enumerate(books[part]))

    for _ in range(rounds):
        for part in range(parts):
            got = defaultdict(list)
            for pieces in cut.values():
                got[nearest(part, pieces[part])[1]].append(pieces[part])
            for k, pieces in got.items():
                books[part][k] = [sum(column) // len(pieces) for column in zip(*pieces)]
    found = {key: [nearest(part, pieces[part]) for part in range(parts)] for key, pieces in cut.items()}
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return ({key: ([k for _, k in row], sum(d for d, _ in row)) for key, row in found.items()},
            hashlib.sha256(numbers.encode()).hexdigest())


def test_codes_match_brute_force(spark):
    random_ = np.random.default_rng(4)
    vectors = {k: random_.normal(size=16).round(2).tolist() for k in range(300)}
    vectors |= {k: vectors[k - 200] for k in range(300, 330)}
    odd = [(900, None, 1), (901, [1.0] * 15 + [None], 1), (902, [math.nan] * 16, 1), (903, [math.inf] * 16, None)]
    rows = [(k, vector, None if k % 5 == 0 else k % 3) for k, vector in vectors.items()]
    frame = spark.createDataFrame([(*row, "x") for row in odd + rows], "vec_id long, embedding array<double>, label int, code string")
    books = learned_codebooks(frame)
    wanted, digest = plain_codes(vectors)
    found = {row["vec_id"]: row for row in with_label_error(compressed(frame, books)).collect()}
    assert {key: (row["code"], row["error"]) for key, row in found.items()} == wanted
    assert codebook_digest(books) == digest
    labels = Counter()
    for key, _, label in rows:
        labels[label] += wanted[key][1]
    assert all(row["label_error"] == labels[row["label"]] for row in found.values())


def test_few_mixed_and_missing_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int"
    frame = spark.createDataFrame([(1, [0.5] * 8, 1), (2, [0.1] * 3, 1), (3, [], 1), (4, [1e300] * 8, 1), (4, [1.0] * 8, 2)], schema)
    books = learned_codebooks(frame)
    assert sorted(books) == [0, 3, 8]
    assert {row["error"] for row in compressed(frame, books).collect()} == {0}
    nothing = frame.where("false")
    assert learned_codebooks(nothing) == {} and with_label_error(compressed(nothing, {})).count() == 0


def plain_divergences(rows, least=3, most=200):
    counts, holding, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(terms)
        holding[lang].update(set(terms))
        groups.add((lang, source))
    found = set()
    for lang, source in groups:
        kept = [term for term, n in holding[lang].items() if n >= least]
        whole = sum((counts[group] for group in groups if group[0] == lang), Counter())

        def share(own, term):
            return 1 + 1_000_000_000 * (own[term] + 1) // (sum(own[x] for x in kept) + len(kept))

        own = {term: share(counts[lang, source], term) for term in kept}
        pairs = []
        for other in (other for where, other in groups if where == lang and other != source):
            theirs = {term: share(counts[lang, other], term) for term in kept}
            pairs.append((-sum((own[t] - theirs[t]) ** 2 // theirs[t] for t in kept), other.encode()))
        all_ = {term: share(whole, term) for term in kept}
        terms = [(-((own[t] - all_[t]) ** 2 // all_[t]), t.encode()) for t in kept if counts[lang, source][t] and own[t] > all_[t]]
        for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
            found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(values, 1)}
    return found


@pytest.mark.parametrize(("sources_in_cell", "terms_in_cell"), [(32, 4096), (2, 7)])
def test_divergences_match_brute_force(spark, monkeypatch, sources_in_cell, terms_in_cell):
    monkeypatch.setattr(source_divergence, "SOURCES_IN_CELL", sources_in_cell)
    monkeypatch.setattr(source_divergence, "TERMS_IN_CELL", terms_in_cell)
    pick = random.Random(5)
    words = [f"w{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10]}" for k in range(100)] + ["Ünï", "漢字", "É", "A", "a"]
    rows = [(" 1-".join(pick.choices(words, [1 / (k + 1) for k in range(len(words))], k=pick.randint(0, 60))),
             pick.choice(["en", "fr"]), pick.choice(["s1", "s2", "S", "é", None, "", "s7"])) for _ in range(400)]
    rows += [(None, "en", "silent"), ("rare words only", "xx", "a"), (None, "xx", "b"), ("x", None, None)]
    frame = spark.createDataFrame([(*row, 1, "t") for row in rows], "text string, lang string, source string, count long, term string")
    found = source_divergences(frame, most=20).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == plain_divergences(rows, most=20)
    assert source_divergences(frame.limit(0)).count() == 0

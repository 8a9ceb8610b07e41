"""Text-feature queries against reference SQL, plus split and vocabulary laws."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from feedsmith.plans import features as P
from feedsmith.plans import features_sql as Q

CASES = [
    (P.document_frequency, Q.DOCUMENT_FREQUENCY_SQL),
    (P.tfidf, Q.TFIDF_SQL),
    (P.top_terms_per_document, Q.TOP_TERMS_PER_DOCUMENT_SQL),
    (P.build_vocabulary, Q.BUILD_VOCABULARY_SQL),
    (P.vectorize, Q.VECTORIZE_SQL),
    (P.tfidf_libsvm_export, Q.SUPPLIED_VECTORS_SQL),
    (P.write_libsvm_lines, Q.LIBSVM_LINES_SQL),
    (P.train_test_split, Q.TRAIN_TEST_SPLIT_SQL),
    (P.tfidf_heldout, Q.TFIDF_HELDOUT_SQL),
    (P.top_terms, Q.TOP_TERMS_SQL),
    (P.take_first, Q.TAKE_FIRST_SQL),
    (P.sample_fraction, Q.SAMPLE_FRACTION_SQL),
    (P.zip_by_position, Q.ZIP_BY_POSITION_SQL),
    (P.cluster_top_terms, Q.CLUSTER_TOP_TERMS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(query(spark, root), root, sql)


def test_split_is_disjoint_complete_and_partition_independent(spark, sf001):
    from feedsmith.operators.sampling import train_test_split
    from feedsmith.sources.tables import table
    docs = table(spark, sf001, "token_docs").where("label in (1, -1)")
    a = {(r["doc_id"], r["split"]) for r in train_test_split(docs).collect()}
    b = {(r["doc_id"], r["split"]) for r in train_test_split(docs.repartition(7)).collect()}
    assert a == b
    assert len({d for d, _ in a}) == docs.count()


def test_training_files_indices_ascend(spark, sf001):
    rows = P.training_files_from_tokens(spark, sf001).collect()
    assert rows
    for r in rows:
        idx = [f["idx"] for f in r["features"]]
        assert idx == sorted(idx) and len(idx) == len(set(idx))


def test_heldout_rows_cover_split(spark, sf001):
    out = P.heldout_tfidf_libsvm(spark, sf001)
    split = P.train_test_split(spark, sf001)
    assert out.count() == split.count()
    assert out.where("split = 'test' and label <> -1").count() == 0


def test_weights_same_with_or_without_broadcast(spark, odd):
    from conftest import normalise

    from feedsmith.operators import features as FT
    from feedsmith.sources.tables import table
    docs = table(spark, odd, "token_docs")
    tf, freq = FT.doc_terms(docs), FT.document_frequency(docs)
    a = normalise(FT.weights(tf, freq, broadcast=True).collect())
    b = normalise(FT.weights(tf, freq, broadcast=False).collect())
    assert a == b


def test_training_files_match_composed_sql(spark, sf001):
    from conftest import assert_same_rows
    sql = f"""WITH v AS ({Q.VECTORIZE_SQL}), s AS ({Q.TRAIN_TEST_SPLIT_SQL})
              SELECT v.doc_id, s.split, v.label, v.features FROM v JOIN s USING (doc_id)"""
    assert_same_rows(P.training_files_from_tokens(spark, sf001), sf001, sql)


def test_heldout_vectors_match_brute_force(spark, sf001):
    import hashlib
    import math
    from collections import Counter

    from conftest import duck_rows
    docs = [(d, lab, [t for t in toks if t != ""]) for d, lab, toks in duck_rows(
        sf001, "SELECT doc_id, label, tokens FROM token_docs WHERE label IN (1, -1)")]

    def test_split(doc_id):
        return int(hashlib.md5(f"1:{doc_id}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.2

    train = [d for d in docs if not test_split(d[0])]
    test = [d for d in docs if test_split(d[0])]

    def frequencies(rows):
        return Counter(t for _, _, toks in rows for t in set(toks))

    train_df, n_train = frequencies(train), len(train)
    vocab_terms = set()
    for _, _, toks in train:
        weights = {t: c * math.log(n_train / train_df[t]) for t, c in Counter(toks).items()}
        top = sorted(weights, key=lambda t: (-weights[t], t))[:15]
        vocab_terms |= {t for t in top if len(t) >= 2}
    index = {t: i + 1 for i, t in enumerate(sorted(vocab_terms))}
    test_df = frequencies(test)
    want = {}
    for doc_id, label, toks in train:
        feats = sorted((index[t], c * math.log(n_train / train_df[t])) for t, c in Counter(toks).items()
                       if t in index)
        want[doc_id] = ("train", label, [(i, round(w, 9)) for i, w in feats])
    for doc_id, _, toks in test:
        feats = sorted((index[t], c * math.log(n_train / test_df[t])) for t, c in Counter(toks).items()
                       if t in index)
        want[doc_id] = ("test", -1, [(i, round(w, 9)) for i, w in feats])
    got = {r.doc_id: (r.split, r.label, [(f.idx, round(f.weight, 9)) for f in r.features])
           for r in P.heldout_tfidf_libsvm(spark, sf001).collect()}
    assert got == want

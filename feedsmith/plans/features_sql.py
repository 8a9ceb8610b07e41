"""Reference SQL (DuckDB dialect) for the text-feature queries in ``features.py``."""

UNIT_HASH = "(('0x' || substr(md5({seed} || ':' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"

# Term counts per document and document frequencies over all token documents.
TFIDF_CTE = """
n AS (SELECT count(*) AS n_docs FROM token_docs),
tf AS (SELECT doc_id, term, count(*) AS tf
       FROM (SELECT doc_id, unnest(tokens) AS term FROM token_docs) WHERE term <> ''
       GROUP BY doc_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT doc_id, term, tf, tf * ln(n_docs / df) AS weight FROM tf JOIN df USING (term), n)"""

DOCUMENT_FREQUENCY_SQL = f"""WITH {TFIDF_CTE}
SELECT term, CAST(df AS BIGINT) AS df, CAST(n_docs AS BIGINT) AS n_docs FROM df, n"""

TFIDF_SQL = f"""WITH {TFIDF_CTE}
SELECT doc_id, term, CAST(tf AS BIGINT) AS tf, weight FROM w"""

TOP_TERMS_PER_DOCUMENT_SQL = f"""WITH {TFIDF_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, term) AS rank FROM w)
SELECT doc_id, term, weight, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 15"""

VOCABULARY_CTE = f"""{TFIDF_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, term) AS rank FROM w),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) AS INTEGER) AS idx
          FROM (SELECT DISTINCT term FROM r WHERE rank <= 15 AND length(term) >= 2))"""

BUILD_VOCABULARY_SQL = f"WITH {VOCABULARY_CTE} SELECT term, idx FROM vocab"

VECTORIZE_SQL = f"""WITH {VOCABULARY_CTE},
feats AS (SELECT doc_id, list(struct_pack(idx := idx, weight := weight) ORDER BY idx) AS features
          FROM w JOIN vocab USING (term) GROUP BY doc_id)
SELECT d.doc_id, d.label, coalesce(f.features, []) AS features
FROM token_docs d LEFT JOIN feats f USING (doc_id)"""

SUPPLIED_VECTORS_SQL = f"""WITH {TFIDF_CTE},
vocab AS (SELECT split_part(line, chr(1), 1) AS term, TRY_CAST(split_part(line, chr(1), 2) AS INTEGER) AS idx
          FROM text_lists WHERE list = 'vocabulary'),
feats AS (SELECT doc_id, list(struct_pack(idx := idx, weight := weight) ORDER BY idx) AS features
          FROM w JOIN vocab USING (term) WHERE idx IS NOT NULL GROUP BY doc_id)
SELECT d.doc_id, d.label, coalesce(f.features, []) AS features
FROM token_docs d LEFT JOIN feats f USING (doc_id)"""

LIBSVM_LINES_SQL = f"""WITH {TFIDF_CTE},
vocab AS (SELECT split_part(line, chr(1), 1) AS term, TRY_CAST(split_part(line, chr(1), 2) AS INTEGER) AS idx
          FROM text_lists WHERE list = 'vocabulary'),
feats AS (SELECT doc_id,
                 string_agg(CAST(idx AS VARCHAR) || ':' || rtrim(rtrim(printf('%.3f', weight), '0'), '.'),
                            ' ' ORDER BY idx) AS body
          FROM w JOIN vocab USING (term) WHERE idx IS NOT NULL GROUP BY doc_id)
SELECT d.doc_id, CAST(d.label AS VARCHAR) || coalesce(' ' || f.body, '') AS line
FROM token_docs d LEFT JOIN feats f USING (doc_id)
WHERE d.label IS NOT NULL"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT doc_id, label,
       CASE WHEN {UNIT_HASH.format(seed="'1'", key='doc_id')} < 0.2 THEN 'test' ELSE 'train' END AS split
FROM token_docs WHERE label IN (1, -1)"""

TFIDF_HELDOUT_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL}),
docs AS (SELECT t.doc_id, t.tokens, s.split FROM token_docs t JOIN s USING (doc_id)),
n AS (SELECT count(*) AS n_train FROM docs WHERE split = 'train'),
tf AS (SELECT doc_id, term, count(*) AS tf
       FROM (SELECT doc_id, unnest(tokens) AS term FROM docs WHERE split = 'test') WHERE term <> ''
       GROUP BY doc_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT doc_id, term, CAST(tf AS BIGINT) AS tf, tf * ln(n_train / df) AS weight FROM tf JOIN df USING (term), n"""

TOP_TERMS_SQL = """
SELECT term, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(tokens) AS term FROM token_docs) WHERE term <> ''
GROUP BY term ORDER BY n DESC, term LIMIT 1500"""

TAKE_FIRST_SQL = """
SELECT doc_id, tokens FROM token_docs WHERE label = -1 ORDER BY doc_id LIMIT 30967"""

SAMPLE_FRACTION_SQL = f"""
SELECT doc_id, label FROM token_docs WHERE {UNIT_HASH.format(seed="'1'", key='doc_id')} < 0.15"""

ZIPPED_CTE = """
words AS (SELECT line_no, split_part(line, chr(9), 1) AS word FROM text_lists WHERE list = 'vector_words'),
clusters AS (SELECT line_no, TRY_CAST(trim(line) AS INTEGER) AS cluster FROM text_lists WHERE list = 'cluster_ids'),
zipped AS (SELECT line_no, word, cluster FROM words JOIN clusters USING (line_no))"""

ZIP_BY_POSITION_SQL = f"WITH {ZIPPED_CTE} SELECT line_no, word, cluster FROM zipped"

CLUSTER_TOP_TERMS_SQL = f"""WITH {ZIPPED_CTE},
top AS ({TOP_TERMS_SQL}),
hits AS (SELECT cluster, word, min(line_no) AS first FROM zipped WHERE word IN (SELECT term FROM top)
         GROUP BY cluster, word),
lists AS (SELECT cluster, list(word ORDER BY first) AS terms FROM hits GROUP BY cluster)
SELECT c.cluster, coalesce(l.terms, []) AS terms
FROM (SELECT DISTINCT cluster FROM zipped) c LEFT JOIN lists l USING (cluster)"""

"""Reference SQL (DuckDB dialect) for the article and corpus curation queries in ``curation.py``."""

from ..functions import wordlists as W


def _any(column: str, terms) -> str:
    return "(" + " OR ".join(f"contains(coalesce({column}, ''), '{t}')" for t in terms) + ")"


def _ends(column: str, terms) -> str:
    return "(" + " OR ".join(f"suffix({column}, '{t}')" for t in terms) + ")"


def _all(column: str, terms) -> str:
    return "(" + " AND ".join(f"contains(coalesce({column}, ''), '{t}')" for t in terms) + ")"


STRICT_INT = "(regexp_full_match({c}, '-?[0-9]+') AND TRY_CAST({c} AS INTEGER) IS NOT NULL)"

# Qualifying corpus lines: at least four U+0001 fields once trailing empty fields are removed.
CORPUS_CTE = """
corpus AS (
  SELECT value, f[1] AS category, f[2] AS title, f[3] AS content, f[4] AS extra
  FROM (SELECT value, string_split(rtrim(value, chr(1)), chr(1)) AS f FROM corpus_lines)
  WHERE len(f) >= 4
)"""

READ_DELIMITED_SQL = f"WITH {CORPUS_CTE} SELECT category, title, content, extra FROM corpus"

PROJECT_CORPUS_SQL = f"WITH {CORPUS_CTE} SELECT title, content FROM corpus"

CLEAN_RELEASE_CANDIDATES_SQL = f"""WITH {CORPUS_CTE}
SELECT value FROM corpus
WHERE content <> '' AND extra <> '' AND NOT {_any('title', W.APPEARANCE_VERBS)}"""

WEAK_POSITIVES_SQL = f"""WITH {CORPUS_CTE}
SELECT category, title, content FROM corpus
WHERE {_any('title', W.ANNOUNCEMENT_VERBS)} AND NOT {_any('title', W.APPEARANCE_VERBS)}
  AND NOT {_any('category', W.GOSSIP_CATEGORIES)}"""

UNIT_HASH = "(('0x' || substr(md5({seed} || ':' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"

WEAK_NEGATIVES_SQL = f"""WITH {CORPUS_CTE}
SELECT category, title, content FROM corpus
WHERE NOT {_any('title', W.ANNOUNCEMENT_VERBS)} AND content <> '' AND extra <> ''
  AND {UNIT_HASH.format(seed="'1'", key='value')} < 0.15"""

TEXT_TAGS_EXPR = ("coalesce(list_transform(list_filter(label_map['v1.1_text'], "
                  "lambda e: e IS NOT NULL AND e.tag IS NOT NULL), lambda e: e.tag), [])")

TAGGED_ARTICLES_SQL = f"""
SELECT item_id, title, tags, content
FROM (SELECT item_id, title, {TEXT_TAGS_EXPR} AS tags, content FROM articles)
WHERE len(tags) > 0 AND content IS NOT NULL AND content <> ''"""

TITLE_KEYWORD_ARTICLES_SQL = f"""
SELECT item_id, title, {TEXT_TAGS_EXPR} AS tags, content FROM articles
WHERE content IS NOT NULL AND content <> '' AND {_any('title', W.ANNOUNCEMENT_VERBS)}"""

DISTINCT_ARTICLES_SQL = "SELECT DISTINCT title, content FROM articles"

SAMPLE_EXACT_SQL = f"""
SELECT item_id, title FROM ({TAGGED_ARTICLES_SQL})
ORDER BY {UNIT_HASH.format(seed="'10'", key='item_id')}, item_id LIMIT 100000"""

KEYWORDS_FOR_TITLES_SQL = """
SELECT a.title, a.keywords
FROM text_lists t JOIN articles a ON a.title = t.line
WHERE t.list = 'wanted_titles'"""

LOAD_TAG_DICTIONARY_SQL = """
SELECT tag_id, max(name) AS name, max(split_part(name, '_', 1)) AS short_name
FROM tag_dictionary WHERE tag_id <> '' GROUP BY tag_id"""

# Text tag ids with positions, names cut before '_' and the greatest per id.
NAMES_CTE = """
names AS (SELECT tag_id, max(split_part(name, '_', 1)) AS short_name
          FROM tag_dictionary WHERE tag_id <> '' GROUP BY tag_id)"""

LABELS_CTE = f"""{NAMES_CTE},
ids AS (SELECT item_id, list_transform({TEXT_TAGS_EXPR}, lambda t: regexp_replace(t, '^v1\\.1_text_', '')) AS ids
        FROM articles),
pos AS (SELECT item_id, unnest(ids) AS tag_id, unnest(range(1, len(ids) + 1)) AS p FROM ids),
labels AS (
  SELECT i.item_id,
         coalesce((SELECT string_agg(n.short_name, '_' ORDER BY pos.p)
                   FROM pos LEFT JOIN names n USING (tag_id) WHERE pos.item_id = i.item_id), '') AS labels,
         coalesce((SELECT bool_and(n.short_name IS NOT NULL)
                   FROM pos LEFT JOIN names n USING (tag_id) WHERE pos.item_id = i.item_id), true) AS known
  FROM ids i
)"""

RESOLVE_TAG_NAMES_SQL = f"WITH {LABELS_CTE} SELECT item_id, labels FROM labels WHERE known"


def _curated(keep: str, metric: str = "read_count") -> str:
    return f"""WITH {LABELS_CTE}
SELECT a.item_id, a.title, a.publisher, a.keywords, l.labels, a.content,
       CAST(TRY_CAST(a.{metric} AS INTEGER) AS BIGINT) AS metric
FROM articles a JOIN labels l USING (item_id)
WHERE l.known AND a.title IS NOT NULL AND a.publisher IS NOT NULL AND a.keywords IS NOT NULL
  AND a.content IS NOT NULL AND {STRICT_INT.format(c='a.' + metric)} AND {keep}"""


INSTITUTION_ARTICLES_SQL = _curated(_ends("a.publisher", W.INSTITUTION_SUFFIXES))

LOCAL_MEDIA_ARTICLES_SQL = _curated(
    "EXISTS (SELECT 1 FROM text_lists p WHERE p.list = 'places' "
    "AND contains(a.publisher, p.line))")

LOCAL_RELEASE_ARTICLES_SQL = _curated(
    "EXISTS (SELECT 1 FROM text_lists p WHERE p.list = 'places' "
    "AND contains(a.publisher, p.line)) "
    "AND EXISTS (SELECT 1 FROM text_lists r WHERE r.list = 'release_phrases' "
    "AND contains(a.title, r.line))")

LOW_QUALITY_ARTICLES_SQL = _curated("(TRY_CAST(a.status AS INTEGER) & 32) <> 0", metric="status")

CURATED_INSTITUTION_NEWS_SQL = f"""
WITH inst AS ({INSTITUTION_ARTICLES_SQL}),
kept AS (
  SELECT * FROM inst
  WHERE NOT {_any('title', W.BANNED_TITLE_WORDS)} AND NOT {_any('publisher', W.BANNED_PUBLISHER_WORDS)}
    AND NOT {_any('labels', W.BANNED_LABEL_WORDS)} AND {_all('labels', W.REQUIRED_LABEL_WORDS)}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY title
                               ORDER BY TRY_CAST(item_id AS DECIMAL(38, 0)), item_id) AS rn
  FROM kept
)
SELECT item_id, title, publisher, keywords, labels FROM ranked WHERE rn = 1"""

ARTICLES_BY_CATEGORY_SQL = f"""
WITH tagged AS ({TAGGED_ARTICLES_SQL}),
cats AS (SELECT tag_id, split_part(max(name), '-', 1) AS category
         FROM tag_dictionary WHERE tag_id <> '' GROUP BY tag_id),
ex AS (SELECT title, content, regexp_replace(unnest(tags), '^v1\\.1_text_', '') AS tag_id FROM tagged)
SELECT DISTINCT coalesce(c.category, '') AS category, ex.title, ex.content
FROM ex LEFT JOIN cats c USING (tag_id)
WHERE coalesce(c.category, '') <> ''
  AND coalesce(c.category, '') NOT IN ({", ".join(f"'{c}'" for c in W.EXCLUDED_CATEGORIES)})"""

VULGAR_CONTENT_INDEX_SQL = """
WITH a AS (
  SELECT item_id,
         CASE WHEN regexp_full_match(type, '-?[0-9]+') THEN TRY_CAST(type AS BIGINT) END AS typ,
         CASE WHEN regexp_full_match(created_ms, '-?[0-9]+') THEN TRY_CAST(created_ms AS BIGINT) END AS created,
         coalesce(CASE WHEN regexp_full_match(read_count, '-?[0-9]+') THEN TRY_CAST(read_count AS BIGINT) END, 0)
           + 5 * coalesce(CASE WHEN regexp_full_match(comment_count, '-?[0-9]+')
                               THEN TRY_CAST(comment_count AS BIGINT) END, 0) AS engagement,
         coalesce(CASE WHEN regexp_full_match(flags, '-?[0-9]+') THEN TRY_CAST(flags AS INTEGER) END, 1) AS fl,
         coalesce(CASE WHEN regexp_full_match(site, '-?[0-9]+') THEN TRY_CAST(site AS INTEGER) END, -1) AS site,
         coalesce(CASE WHEN regexp_full_match(template, '-?[0-9]+') THEN TRY_CAST(template AS INTEGER) END, -1) AS tpl,
         coalesce(CASE WHEN regexp_full_match(duplicate_status, '-?[0-9]+')
                       THEN TRY_CAST(duplicate_status AS INTEGER) END, -1) AS duplicate_status,
         label_map
  FROM articles
),
b AS (
  SELECT *, coalesce(list_transform(list_filter(
           CASE WHEN typ = 1 THEN label_map['v1.1_text'] ELSE label_map['v1.1_video'] END,
           lambda e: e IS NOT NULL AND e.tag IS NOT NULL), lambda e: e.tag), []) AS tags
  FROM a WHERE typ IS NOT NULL AND created IS NOT NULL
),
marked AS (SELECT tag FROM tag_parents WHERE parents[1] = '138'),
c AS (SELECT *, EXISTS (SELECT 1 FROM marked m WHERE list_contains(b.tags, m.tag)) AS hit FROM b)
SELECT item_id, engagement, (fl & 2) <> 0 AS picture, (fl & 4) <> 0 AS violence, (fl & 8) <> 0 AS vulgar,
       tpl <> 4 AND ((fl & 4) <> 0 OR (site <> 1 AND ((fl & 2) <> 0 OR ((fl & 8) <> 0 AND hit)))) AS eligible,
       duplicate_status, created AS created_ms
FROM c"""

# Documents' distinct base labels and the listed pairs.
PAIRS_CTE = """
docs AS (SELECT labels, payload,
                list_distinct(list_transform(string_split(labels, '&'),
                              lambda x: split_part(split_part(x, '-', 1), '_', 1))) AS base
         FROM label_docs WHERE payload IS NOT NULL),
pairs AS (SELECT line_no, split_part(line, ',', 1) AS label_a,
                 CASE WHEN contains(line, ',') THEN substr(line, strpos(line, ',') + 1) END AS label_b
          FROM text_lists WHERE list = 'label_pairs'),
matches AS (SELECT p.label_a, p.label_b, d.labels, d.payload
            FROM docs d JOIN pairs p
              ON list_contains(d.base, p.label_a) AND list_contains(d.base, p.label_b)),
stamped AS (SELECT label_a, label_b, count(*) OVER (PARTITION BY label_a, label_b) AS support,
                   labels, payload FROM matches)"""

LABEL_PAIR_EXAMPLES_SQL = f"""WITH {PAIRS_CTE}
SELECT label_a, label_b, CAST(support AS BIGINT) AS support, labels, payload FROM stamped"""

CAP_PAIR_EXAMPLES_SQL = f"""WITH {PAIRS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY label_a, label_b ORDER BY labels, payload) AS rn
           FROM stamped)
SELECT label_a, label_b, CAST(support AS BIGINT) AS support, labels, payload FROM ranked
WHERE support <= 101 OR rn <= 100"""

PARSE_ARTICLE_DUMP_SQL = """
SELECT CASE WHEN json_type(value, '$.id') = 'VARCHAR' THEN value ->> '$.id' END AS item_id,
       CASE WHEN json_type(value, '$.title') = 'VARCHAR' THEN value ->> '$.title' END AS title,
       CASE WHEN json_type(value, '$.content') = 'VARCHAR' THEN value ->> '$.content' END AS content
FROM article_dump WHERE json_valid(value) AND json_type(value) = 'OBJECT'"""

SCRAPE_ARTICLE_DUMP_SQL = """
SELECT array_to_string(list_transform(regexp_extract_all(value, '"title":"((?:[^"\\\\]|\\\\.)*)"', 1),
                                      lambda s: json_extract_string('"' || s || '"', '$')), ',') AS title,
       array_to_string(list_transform(regexp_extract_all(value, '"content":"((?:[^"\\\\]|\\\\.)*)"', 1),
                                      lambda s: json_extract_string('"' || s || '"', '$')), ',') AS content
FROM article_dump WHERE NOT contains(value, 'v1.1_video')"""

# Scalar columns of the cell projection (the label map is compared separately).
SCAN_ARTICLE_SCALARS_SQL = """
SELECT row_key AS item_id,
       arg_max(value, ts) FILTER (WHERE qualifier = 'title') AS title,
       arg_max(value, ts) FILTER (WHERE qualifier = 'media_name') AS publisher,
       arg_max(value, ts) FILTER (WHERE qualifier = 'meta_keywords') AS keywords,
       arg_max(value, ts) FILTER (WHERE qualifier = 'content') AS content,
       CASE WHEN regexp_full_match(arg_max(value, ts) FILTER (WHERE qualifier = 'mmStatus'), '-?[0-9]+')
            THEN TRY_CAST(arg_max(value, ts) FILTER (WHERE qualifier = 'mmStatus') AS INTEGER) END AS status,
       CASE WHEN regexp_full_match(arg_max(value, ts) FILTER (WHERE qualifier = 'read_count'), '-?[0-9]+')
            THEN TRY_CAST(arg_max(value, ts) FILTER (WHERE qualifier = 'read_count') AS BIGINT) END AS read_count
FROM article_cells WHERE family = 'a' GROUP BY row_key"""

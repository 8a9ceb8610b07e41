"""Reference SQL (DuckDB) of the jobs on readers' clicks and of the search for missing lexicon terms."""

from __future__ import annotations

from .profiles_sql import IMPRESSIONS

ATTRIBUTED_CLICKS_SQL = """
WITH impressions AS (
    SELECT * FROM (SELECT user_id, event_code, unnest(item_ids) AS item_id, logged_at, page_source FROM feed_events
                   WHERE event_code IN (3, 4) AND os = 1 AND user_id <> '')
    WHERE item_id <> ''),
views AS (
    SELECT user_id, item_id, logged_at AS viewed_at, min(page_source) AS view_source
    FROM impressions WHERE event_code = 4 GROUP BY ALL)
SELECT c.user_id, c.item_id, c.logged_at AS clicked_at, c.page_source AS click_source, v.viewed_at, v.view_source
FROM (SELECT * FROM impressions WHERE event_code = 3) c
ASOF LEFT JOIN views v ON c.user_id = v.user_id AND c.item_id = v.item_id AND c.logged_at >= v.viewed_at
"""

RELATED_ARTICLES_SQL = f"""
WITH {IMPRESSIONS},
reads AS (
    SELECT DISTINCT user_id, item_id FROM impressions
    WHERE clicked = 1 AND item_id IN (SELECT item_id FROM articles)
      AND user_id NOT IN (SELECT line FROM text_lists WHERE list = 'excluded_devices')),
readers AS (SELECT item_id, count(*) AS n FROM reads GROUP BY item_id),
pairs AS (
    SELECT a.item_id, b.item_id AS related_id, count(*) AS common
    FROM reads a JOIN reads b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
similar_pairs AS (
    SELECT p.*, p.common::DOUBLE / (a.n + b.n - p.common) AS similarity
    FROM pairs p JOIN readers a ON p.item_id = a.item_id JOIN readers b ON p.related_id = b.item_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, related_id)::INT AS rank, related_id, common, similarity
FROM similar_pairs QUALIFY rank <= 10
"""

CATEGORY_TRAFFIC_SQL = f"""
WITH {IMPRESSIONS},
names AS (SELECT tag_id, max(split_part(name, '_', 1)) AS name FROM tag_dictionary WHERE tag_id <> '' GROUP BY tag_id),
tagged AS (
    SELECT DISTINCT item_id, name
    FROM (SELECT item_id, regexp_replace(entry.tag, '^v1\\.1_text_', '') AS tag_id
          FROM (SELECT item_id, unnest(label_map['v1.1_text']) AS entry FROM articles))
    JOIN names USING (tag_id)),
places AS (
    SELECT item_id, 2 AS level, name AS category FROM tagged
    UNION SELECT item_id, 1, split_part(name, '-', 1) FROM tagged),
placed AS (
    SELECT day, 0 AS level, '' AS category, user_id, clicked FROM impressions
    UNION ALL SELECT day, level, category, user_id, clicked FROM impressions JOIN places USING (item_id))
SELECT day, level, category, count(*) AS impressions, sum(clicked)::BIGINT AS clicks, count(DISTINCT user_id) AS users,
       sum(clicked) / count(*) AS ctr
FROM placed GROUP BY day, level, category
"""

MISSING_TERMS_SQL = """
WITH runs AS (SELECT unnest(regexp_extract_all(text, '[一-龥]+')) AS run FROM labelled_docs),
starts AS (SELECT run, unnest(range(1, length(run) + 1)) AS i FROM runs),
strings AS (
    SELECT substr(run, i, k) AS term, CASE WHEN i > 1 THEN substr(run, i - 1, 1) END AS before,
           CASE WHEN i + k <= length(run) THEN substr(run, i + k, 1) END AS after
    FROM starts, (SELECT unnest([1, 2, 3, 4]) AS k) WHERE i + k - 1 <= length(run)),
counts AS (
    SELECT term, count(*) AS n, count(DISTINCT before) AS left_neighbours, count(DISTINCT after) AS right_neighbours
    FROM strings GROUP BY term),
total AS (SELECT sum(n) AS size FROM counts WHERE length(term) = 1),
cuts AS (
    SELECT c.*, c.n * size AS together, a.n * b.n AS apart
    FROM counts c, total, (SELECT unnest([1, 2, 3]) AS cut), counts a, counts b
    WHERE c.n >= 5 AND cut < length(c.term) AND a.term = substr(c.term, 1, cut) AND b.term = substr(c.term, cut + 1))
SELECT term, n, min(together::DOUBLE / apart) AS cohesion, left_neighbours, right_neighbours
FROM cuts
WHERE left_neighbours >= 3 AND right_neighbours >= 3
  AND term NOT IN (SELECT split_part(line, chr(1), 1) FROM text_lists WHERE list = 'vocabulary')
GROUP BY ALL HAVING bool_and(together >= 20 * apart)
"""

"""Reference SQL (DuckDB) of the jobs around published profiles and hot articles."""

from __future__ import annotations

IMPRESSIONS = """
impressions AS (
    SELECT day, logged_at, user_id, item_id, CASE WHEN event_code = 3 THEN 1 ELSE 0 END AS clicked
    FROM (SELECT *, unnest(item_ids) AS item_id FROM feed_events
          WHERE event_code IN (3, 4) AND os = 1 AND user_id <> '')
    WHERE item_id <> '')"""

ITEM_TAGS = """
item_tags AS (
    SELECT DISTINCT item_id, entry.tag AS tag
    FROM (SELECT item_id, unnest(list_concat(coalesce(label_map['v1.1_text'], []), coalesce(label_map['v1.1_video'], []))) AS entry
          FROM articles)
    WHERE entry.tag <> '')"""

HOURLY_HOT_ARTICLES_SQL = f"""
WITH {IMPRESSIONS},
counts AS (SELECT date_trunc('hour', logged_at) AS hour, item_id, count(*) AS clicks FROM impressions WHERE clicked = 1 GROUP BY ALL)
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY clicks DESC, item_id)::INT AS rank, item_id, clicks
FROM counts QUALIFY rank <= 20
"""

RECOMMENDED_ARTICLES_SQL = f"""
WITH {IMPRESSIONS}, {ITEM_TAGS},
profiles AS (SELECT user_id, negative FROM profile_snapshots WHERE snapshot_day = DATE '2026-11-30'),
gray AS (SELECT user_id, entry.tag AS tag FROM (SELECT user_id, unnest(negative['v1.0.0']) AS entry FROM profiles) WHERE entry.tag <> ''),
candidates AS (SELECT item_id, count(*) AS clicks FROM impressions JOIN articles USING (item_id) WHERE clicked = 1 GROUP BY item_id),
banned AS (SELECT user_id, item_id FROM impressions UNION SELECT user_id, item_id FROM gray JOIN item_tags USING (tag))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY clicks DESC, item_id)::INT AS rank, item_id, clicks
FROM profiles CROSS JOIN candidates ANTI JOIN banned USING (user_id, item_id) QUALIFY rank <= 10
"""

GRAYLIST_BACKTEST_SQL = f"""
WITH {IMPRESSIONS}, {ITEM_TAGS},
user_tags AS (SELECT user_id, tag, sum(clicked) AS clicks, count(*) AS pv FROM impressions JOIN item_tags USING (item_id)
              WHERE day <= DATE '2026-11-23' GROUP BY ALL),
tags AS (SELECT tag, sum(clicks) AS tag_clicks, sum(pv) AS tag_pv, count(*) AS users FROM user_tags GROUP BY tag),
gray AS (SELECT user_id, tag FROM user_tags JOIN tags USING (tag)
         WHERE tag_pv > 10 AND tag_pv > users AND clicks * tag_pv < tag_clicks * pv),
gray_items AS (SELECT DISTINCT user_id, item_id FROM gray JOIN item_tags USING (tag)),
judged AS (SELECT i.day, g.item_id IS NOT NULL AS gray, clicked
           FROM impressions i LEFT JOIN gray_items g ON i.user_id = g.user_id AND i.item_id = g.item_id
           WHERE i.day > DATE '2026-11-23' AND i.user_id IN (SELECT user_id FROM gray) AND i.item_id IN (SELECT item_id FROM item_tags))
SELECT day, gray, count(*) AS impressions, sum(clicked)::BIGINT AS clicks, sum(clicked) / count(*) AS ctr FROM judged GROUP BY ALL
"""

PROFILE_DIFF_SQL = """
WITH tags AS (
    SELECT user_id, snapshot_day, list_distinct(list_filter(list_transform(coalesce(negative['v1.0.0'], []), lambda e: e.tag),
                                                            lambda t: t <> '')) AS tags
    FROM profile_snapshots),
both_days AS (
    SELECT user_id, coalesce(old.tags, []) AS old, coalesce(new.tags, []) AS new
    FROM (FROM tags WHERE snapshot_day = DATE '2026-11-23') old
    FULL JOIN (FROM tags WHERE snapshot_day = DATE '2026-11-30') new USING (user_id))
SELECT user_id, list_sort(list_filter(new, lambda t: NOT list_contains(old, t))) AS added,
       list_sort(list_filter(old, lambda t: NOT list_contains(new, t))) AS removed
FROM both_days WHERE len(added) + len(removed) > 0
"""

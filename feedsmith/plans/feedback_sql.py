"""Reference SQL (DuckDB dialect) for the behaviour, statistics and gray-list queries.

Each constant states, over views named like the tables, what the query of
the same name in ``feedback.py`` returns. Tests run both and compare.
"""

# Impressions: click/view events of non-empty users on OS 1, one row per non-empty item id.
IMPRESSIONS_CTE = """
imps AS (
  SELECT day, user_id, item_id, CASE WHEN event_code = 3 THEN 1 ELSE 0 END AS clicked, page_source
  FROM (SELECT day, user_id, event_code, page_source, unnest(item_ids) AS item_id
        FROM feed_events
        WHERE event_code IN (3, 4) AND os = 1 AND user_id IS NOT NULL AND user_id <> '')
  WHERE item_id IS NOT NULL AND item_id <> ''
)"""

# Tag fields of one label version, nulls skipped, in order.
TEXT_TAGS_EXPR = ("coalesce(list_transform(list_filter(label_map['v1.1_text'], "
                  "lambda e: e IS NOT NULL AND e.tag IS NOT NULL), lambda e: e.tag), [])")
VIDEO_TAGS_EXPR = ("coalesce(list_transform(list_filter(label_map['v1.1_video'], "
                   "lambda e: e IS NOT NULL AND e.tag IS NOT NULL), lambda e: e.tag), [])")

# Distinct non-empty text and video tags per article.
ITEM_TAGS_CTE = f"""
item_tags AS (
  SELECT DISTINCT item_id, tag
  FROM (SELECT item_id, unnest(list_concat({TEXT_TAGS_EXPR}, {VIDEO_TAGS_EXPR})) AS tag FROM articles)
  WHERE tag <> ''
)"""

USER_TAGS_CTE = f"""{IMPRESSIONS_CTE},
{ITEM_TAGS_CTE},
user_tags AS (
  SELECT user_id, tag, CAST(sum(clicked) AS BIGINT) AS clicks, CAST(count(*) AS BIGINT) AS pv
  FROM imps JOIN item_tags USING (item_id)
  GROUP BY user_id, tag
),
tag_totals AS (
  SELECT tag, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(pv) AS BIGINT) AS pv,
         CAST(count(*) AS BIGINT) AS users
  FROM user_tags GROUP BY tag
),
priors AS (
  SELECT tag, (clicks / users) / 30.0 AS alpha, (pv / users) / 30.0 AS beta
  FROM tag_totals WHERE pv / users > 1 AND pv > 10
),
smoothed AS (
  SELECT u.user_id, u.tag, u.clicks, u.pv, p.alpha + u.clicks AS s_clicks, p.beta + u.pv AS s_pv,
         (p.alpha + u.clicks) / (p.beta + u.pv) AS smooth_ctr
  FROM user_tags u JOIN priors p USING (tag)
),
scores AS (
  SELECT s.user_id, s.tag, s.clicks, s.pv, s.smooth_ctr / (t.clicks / t.pv) AS score
  FROM smoothed s JOIN tag_totals t USING (tag)
  WHERE t.clicks > 0 AND s.smooth_ctr / (t.clicks / t.pv) < 1
)"""

SELECTED_BEHAVIOR_SQL = """
SELECT CASE WHEN event_code = 3 THEN 1 ELSE 0 END AS clicked, user_id, item_ids, page_source
FROM feed_events
WHERE event_code IN (3, 4) AND os = 1 AND user_id IS NOT NULL AND user_id <> ''
"""

IMPRESSIONS_SQL = f"WITH {IMPRESSIONS_CTE} SELECT user_id, item_id, clicked, page_source FROM imps"

ITEM_STATS_SQL = f"""WITH {IMPRESSIONS_CTE}
SELECT item_id, CAST(sum(clicked) AS BIGINT) AS clicks, CAST(count(*) AS BIGINT) AS pv
FROM imps GROUP BY item_id"""

LOW_CTR_ITEMS_SQL = f"""WITH {IMPRESSIONS_CTE}
SELECT item_id, CAST(sum(clicked) AS BIGINT) AS clicks, CAST(count(*) AS BIGINT) AS pv,
       sum(clicked) / count(*) AS ctr
FROM imps GROUP BY item_id HAVING sum(clicked) / count(*) < 0.35"""

TAG_ITEM_STATS_SQL = f"""WITH {IMPRESSIONS_CTE}, {ITEM_TAGS_CTE},
items AS (SELECT item_id, CAST(sum(clicked) AS BIGINT) AS clicks, CAST(count(*) AS BIGINT) AS pv
          FROM imps GROUP BY item_id)
SELECT tag, item_id, clicks, pv FROM items JOIN item_tags USING (item_id)"""

USER_TAG_STATS_SQL = f"""WITH {USER_TAGS_CTE}
SELECT user_id, tag, clicks, pv, clicks / pv AS ctr FROM user_tags"""

TAG_STATS_SQL = f"""WITH {USER_TAGS_CTE}
SELECT tag, clicks, pv, clicks / pv AS ctr FROM tag_totals"""

TAG_REACH_SQL = f"""WITH {USER_TAGS_CTE}
SELECT tag, users FROM tag_totals"""

TAG_MEANS_SQL = f"""WITH {USER_TAGS_CTE}
SELECT tag, clicks, pv, users, clicks / users AS mean_clicks, pv / users AS mean_pv FROM tag_totals"""

TAG_PRIORS_SQL = f"""WITH {USER_TAGS_CTE}
SELECT tag, alpha, beta FROM priors"""

SMOOTHED_CTR_SQL = f"""WITH {USER_TAGS_CTE}
SELECT user_id, tag, s_clicks, s_pv, smooth_ctr FROM smoothed"""

GRAYLIST_SQL = f"""WITH {USER_TAGS_CTE}
SELECT user_id, tag, clicks, pv, score FROM scores"""

GRAYLIST_PAYLOADS_SQL = f"""WITH {USER_TAGS_CTE},
texts AS (
  SELECT user_id, tag,
         tag || ':' || rtrim(rtrim(printf('%.5f', CAST(trunc(score * 100000) AS BIGINT) / 100000.0), '0'), '.')
             || '@clk:' || CAST(clicks AS VARCHAR) || ',pv:' || CAST(pv AS VARCHAR) || '.0' AS text
  FROM scores
)
SELECT user_id, string_agg(text, '#' ORDER BY tag) AS payload FROM texts GROUP BY user_id"""

GRAY_ENTRIES_SQL = f"""WITH {USER_TAGS_CTE},
texts AS (
  SELECT user_id, tag,
         tag || ':' || rtrim(rtrim(printf('%.5f', CAST(trunc(score * 100000) AS BIGINT) / 100000.0), '0'), '.')
             || '@clk:' || CAST(clicks AS VARCHAR) || ',pv:' || CAST(pv AS VARCHAR) || '.0' AS text
  FROM scores
)
SELECT 'gray:' || user_id AS key, string_agg(text, '#' ORDER BY tag) AS value,
       TIMESTAMP '2026-12-01 00:00:00' + INTERVAL 90 DAY AS expires_at
FROM texts GROUP BY user_id"""

READ_BACK_SQL = f"""WITH {USER_TAGS_CTE},
texts AS (
  SELECT user_id, tag,
         tag || ':' || rtrim(rtrim(printf('%.5f', CAST(trunc(score * 100000) AS BIGINT) / 100000.0), '0'), '.')
             || '@clk:' || CAST(clicks AS VARCHAR) || ',pv:' || CAST(pv AS VARCHAR) || '.0' AS text
  FROM scores
)
SELECT 'gray:' || user_id AS key, string_agg(text, '#' ORDER BY tag) AS value, true AS found
FROM texts GROUP BY user_id"""

CLICKS_BY_PAGE_SOURCE_SQL = f"""WITH {IMPRESSIONS_CTE}
SELECT page_source, CAST(count(*) AS BIGINT) AS clicks
FROM imps
WHERE clicked = 1
  AND user_id NOT IN (SELECT line FROM text_lists WHERE list = 'excluded_devices')
GROUP BY page_source"""

ARTICLE_TAGS_CTE = f"""
article_tags AS (
  SELECT item_id, list_concat({TEXT_TAGS_EXPR}, {VIDEO_TAGS_EXPR}) AS tags FROM articles
)"""

EXTRACT_TAGS_SQL = f"""WITH {ARTICLE_TAGS_CTE}
SELECT item_id, tags FROM article_tags"""

ATTACH_ITEM_TAGS_SQL = f"""WITH {IMPRESSIONS_CTE}, {ARTICLE_TAGS_CTE}
SELECT clicked, item_id, tags FROM imps JOIN article_tags USING (item_id)"""

TAG_EVENTS_SQL = f"""WITH {IMPRESSIONS_CTE}, {ARTICLE_TAGS_CTE}
SELECT unnest(tags) AS tag, clicked FROM imps JOIN article_tags USING (item_id)"""

TAG_EVENT_COUNTS_SQL = f"""WITH {IMPRESSIONS_CTE}, {ARTICLE_TAGS_CTE},
ev AS (SELECT unnest(tags) AS tag, clicked FROM imps JOIN article_tags USING (item_id))
SELECT clicked, tag, CAST(count(*) AS BIGINT) AS n FROM ev GROUP BY clicked, tag"""

TAG_CLICK_VIEW_RATIO_SQL = f"""WITH {IMPRESSIONS_CTE}, {ARTICLE_TAGS_CTE},
ev AS (SELECT unnest(tags) AS tag, clicked FROM imps JOIN article_tags USING (item_id)),
c AS (SELECT tag, CAST(count(*) FILTER (WHERE clicked = 1) AS BIGINT) AS clicks,
             CAST(count(*) FILTER (WHERE clicked = 0) AS BIGINT) AS views
      FROM ev GROUP BY tag)
SELECT tag, clicks, views, CASE WHEN views = 0 THEN NULL ELSE clicks / views END AS ratio FROM c"""

# Arrays of structs are flattened to "tag=value|..." text for comparison.
USER_TAG_REPORT_FLAT_SQL = f"""WITH {USER_TAGS_CTE},
firsts AS (SELECT user_id, min(tag) AS first_tag FROM user_tags GROUP BY user_id),
lists AS (SELECT u.user_id,
                 string_agg(u.tag || '=' || CAST(t.clicks / t.pv AS VARCHAR), '|' ORDER BY u.tag) AS tags
          FROM user_tags u JOIN tag_totals t USING (tag) GROUP BY u.user_id)
SELECT f.user_id, f.first_tag, u.pv, u.clicks / u.pv AS ctr, l.tags
FROM firsts f JOIN user_tags u ON u.user_id = f.user_id AND u.tag = f.first_tag
JOIN lists l ON l.user_id = f.user_id"""

USER_GRAYLIST_FLAT_SQL = f"""WITH {USER_TAGS_CTE}
SELECT user_id, string_agg(tag || '=' || CAST(score AS VARCHAR), '|' ORDER BY tag, score) AS tags
FROM scores GROUP BY user_id"""

MERGED_DAILY_COUNTS_SQL = f"""WITH {IMPRESSIONS_CTE}, {ITEM_TAGS_CTE}
SELECT user_id, tag, CAST(sum(clicked) AS BIGINT) AS clicks, CAST(count(*) AS BIGINT) AS pv,
       CAST(count(DISTINCT day) AS BIGINT) AS days
FROM imps JOIN item_tags USING (item_id)
GROUP BY user_id, tag"""

BEHAVIOR_LINES_SQL = """
SELECT day, concat_ws(chr(9), CASE WHEN event_code = 3 THEN '1' ELSE '0' END, user_id,
                      array_to_string(item_ids, ','), coalesce(CAST(page_source AS VARCHAR), '')) AS line
FROM feed_events
WHERE event_code IN (3, 4) AND os = 1 AND user_id IS NOT NULL AND user_id <> ''
"""

PAGE_SOURCE_CTR_SQL = f"""WITH {IMPRESSIONS_CTE}
SELECT day, page_source, CAST(sum(clicked) AS BIGINT) AS clicks, CAST(count(*) AS BIGINT) AS pv,
       sum(clicked) / count(*) AS ctr
FROM imps GROUP BY day, page_source"""

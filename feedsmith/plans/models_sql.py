"""Reference SQL (DuckDB) of the training jobs: which lines are held out, and their weak labels."""

from __future__ import annotations

HELD_OUT_LINES_SQL = """
WITH lines AS (
    SELECT DISTINCT value, string_split(regexp_replace(value, chr(1) || '+$', ''), chr(1)) AS fields FROM corpus_lines),
named AS (SELECT value, fields[1] AS category, fields[2] AS title, fields[3] AS content, fields[4] AS extra FROM lines WHERE len(fields) >= 4),
labelled AS (
    SELECT value, CASE
        WHEN regexp_matches(title, '发布|颁布|发行|宣传|宣布') AND NOT regexp_matches(title, '现身|出席')
             AND NOT regexp_matches(category, '娱乐-八卦|娱乐-低俗') THEN 1
        WHEN NOT regexp_matches(title, '发布|颁布|发行|宣传|宣布') AND content <> '' AND extra <> '' THEN -1 END AS label
    FROM named)
SELECT value, label FROM labelled
WHERE label IS NOT NULL AND ('0x' || md5('1:' || value)[1:8])::BIGINT / 4294967296 < 0.2
"""

"""Declared schemas of the input tables.

Reading with a declared schema skips Parquet schema inference (a small
Spark job per read) and fails fast when a table drifts from its layout.
"""

LABEL_MAP = "map<string,array<struct<tag:string,score:double>>>"

TABLE_SCHEMAS = {
    "feed_events": "day date, user_id string, event_code int, item_ids array<string>, "
                   "page_source int, os int, logged_at timestamp_ntz",
    "log_envelopes": "day date, headers map<string,string>, body binary",
    "articles": f"item_id string, title string, publisher string, keywords string, label_map {LABEL_MAP}, "
                "content string, status string, read_count string, type string, created_ms string, "
                "comment_count string, site string, duplicate_status string, template string, flags string",
    "article_cells": "row_key string, family string, qualifier string, value string, ts bigint",
    "article_dump": "value string",
    "corpus_lines": "value string",
    "labelled_docs": "doc_id bigint, label string, text string",
    "token_docs": "doc_id bigint, label int, tokens array<string>",
    "label_docs": "labels string, payload string",
    "profile_snapshots": f"user_id string, snapshot_day date, negative {LABEL_MAP}",
    "tag_dictionary": "name string, tag_id string",
    "tag_parents": "tag string, parents array<string>",
    "text_lists": "list string, line_no bigint, line string",
}

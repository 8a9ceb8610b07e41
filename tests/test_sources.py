"""Log decoding, day ranges and segmentation checked against independent brute-force versions."""

from __future__ import annotations

import datetime as dt
import re

import duckdb
import pytest
from conftest import normalise

from feedsmith.functions.columns import split_fields
from feedsmith.functions.lexicon import segmenter
from feedsmith.plans import curation as C
from feedsmith.plans import logs as LG
from feedsmith.sources.dump import parse_article_dump
from feedsmith.sources.logs import decode_body
from feedsmith.sources.store import scan_articles


def _protobuf_class():
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    proto = descriptor_pb2.FileDescriptorProto(name="feed_event_test.proto", package="feedtest",
                                               syntax="proto3")
    msg = proto.message_type.add(name="Event")
    f = descriptor_pb2.FieldDescriptorProto
    msg.field.add(name="user", number=1, type=f.TYPE_STRING, label=f.LABEL_OPTIONAL)
    msg.field.add(name="code", number=2, type=f.TYPE_INT32, label=f.LABEL_OPTIONAL)
    msg.field.add(name="items", number=3, type=f.TYPE_STRING, label=f.LABEL_REPEATED)
    msg.field.add(name="source", number=4, type=f.TYPE_INT32, label=f.LABEL_OPTIONAL)
    msg.field.add(name="os", number=5, type=f.TYPE_INT32, label=f.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("feedtest.Event"))


def _reference_decode(body, cls):
    from google.protobuf.internal.decoder import _DecodeVarint

    out, pos, buf = [], 0, bytes(body or b"")
    while pos < len(buf):
        try:
            length, pos = _DecodeVarint(buf, pos)
        except Exception:
            break
        if pos + length > len(buf):
            break
        message = cls()
        try:
            message.ParseFromString(buf[pos:pos + length])
        except Exception:
            break
        out.append((message.user, message.code, list(message.items), message.source, message.os))
        pos += length
    return out


def _frame(payload: bytes) -> bytes:
    n, out = len(payload), bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out) + payload


def test_decoder_matches_protobuf_on_crafted_bodies():
    cls = _protobuf_class()
    good = cls(user="abc", code=3, items=["1", "2", "1"], source=7, os=1).SerializeToString()
    negative = cls(user="n", code=-5).SerializeToString()
    no_items = cls(user="z", code=4, os=1).SerializeToString()
    bodies = [
        b"",
        _frame(good),
        _frame(good) + _frame(negative) + _frame(no_items),
        _frame(good) + _frame(good)[:-3],          # second frame cut short
        _frame(good) + b"\x05\xff\xff\xff\xff\xff",  # second frame is not a message
        b"\x8f\x93\x01garbage",                    # length larger than the body
        _frame(b"\x0a\x02\xc3\x28"),               # invalid UTF-8 in a string field
        _frame(b"\x30\x01" + good),                # unknown varint field 6 is skipped
    ]
    for body in bodies:
        assert decode_body(body) == _reference_decode(body, cls)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_log_events_matches_protobuf(spark, request, folder):
    root = request.getfixturevalue(folder)
    cls = _protobuf_class()
    rows = duckdb.sql(f"SELECT day, body FROM '{root}/log_envelopes.parquet'").fetchall()
    want = [(day, *m) for day, body in rows for m in _reference_decode(body, cls)]
    got = C.decode_log_events(spark, root).collect()
    assert normalise(got) == normalise(want)


def test_extract_user_behavior_day_range(spark, sf001):
    cls = _protobuf_class()
    first, last = dt.date(2026, 11, 14), dt.date(2026, 11, 20)
    rows = duckdb.sql(f"SELECT day, body FROM '{sf001}/log_envelopes.parquet'").fetchall()
    want = []
    for day, body in rows:
        if not first <= day <= last:
            continue
        for user, code, items, source, os_ in _reference_decode(body, cls):
            if code in (3, 4) and user and os_ == 1 and items:
                want += [(day, user, i, 1 if code == 3 else 0, source) for i in items if i]
    got = LG.extract_user_behavior(spark, sf001, "2026-11-20", 7).collect()
    assert normalise(got) == normalise(want)
    assert C.read_daily_logs(spark, sf001, "2026-11-20", 7).count() == sum(
        1 for d, _ in rows if first <= d <= last)


def test_missing_days_are_skipped(spark, sf001):
    assert LG.extract_user_behavior(spark, sf001, "2030-01-01", 3).count() == 0


def _brute_segment(text, lexicon):
    text = re.sub("[^一-龥]", "", text or "")
    out, i = [], 0
    while i < len(text):
        best = 1
        for term in lexicon:
            if len(term) > best and text.startswith(term, i):
                best = len(term)
        out.append(text[i:i + best])
        i += best
    return out


def _lexicon(root):
    rows = duckdb.sql(f"SELECT split_part(line, chr(1), 1) FROM '{root}/text_lists.parquet' "
                      "WHERE list = 'vocabulary'").fetchall()
    return sorted({r[0] for r in rows if r[0]})


def test_segmenter_on_made_up_text(spark):
    seg = segmenter(["发布会", "发布", "北京", "京城"])
    # Made-up text: punctuation, Latin letters, digits and emoji vanish, so text across them fuses.
    df = spark.createDataFrame([("a发布1，会x北京城🙂",), (None,), ("",)], "text string")
    got = [r[0] for r in df.select(seg(df["text"])).collect()]
    assert got == [["发布会", "北京", "城"], [], []]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_segment_corpus_matches_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    lexicon = _lexicon(root)
    rows = duckdb.sql(f"SELECT doc_id, label, text FROM '{root}/labelled_docs.parquet'").fetchall()
    want = []
    for doc_id, label, text in rows:
        tokens = _brute_segment(text, lexicon)
        if label and tokens:
            want.append((doc_id, label, tokens))
    assert normalise(C.segment_corpus(spark, root).collect()) == normalise(want)


def test_negative_examples_match_brute_force(spark, sf001):
    lexicon = _lexicon(sf001)
    corpus = C.read_delimited(spark, sf001).collect()
    want = [(-1, _brute_segment((r["title"] or "") + (r["content"] or ""), lexicon)) for r in corpus]
    assert normalise(C.negative_examples(spark, sf001).collect()) == normalise(want)


def test_positive_examples_match_brute_force(spark, sf001):
    lexicon = _lexicon(sf001)
    curated = C.curate_institution_news(spark, sf001).collect()
    contents = duckdb.sql(f"SELECT DISTINCT title, content FROM '{sf001}/articles.parquet' "
                          "WHERE content IS NOT NULL AND content <> ''").fetchall()
    want = []
    for row in curated:
        for title, content in contents:
            if title == row["title"]:
                head = (_brute_segment(title, lexicon)
                        + [w for w in row["publisher"].split(" ") if w]
                        + [w for w in row["keywords"].split(" ") if w])
                want.append((1, title, head + _brute_segment(content, lexicon)))
    assert normalise(C.positive_examples(spark, sf001).collect()) == normalise(want)


def test_header_term_counts_match_brute_force(spark, sf001):
    from collections import Counter
    lexicon = _lexicon(sf001)
    counts = Counter()
    for row in C.institution_articles(spark, sf001).collect():
        counts.update(_brute_segment(row["title"], lexicon))
        counts.update(w for w in row["publisher"].split(" ") if w)
        counts.update(w for w in row["keywords"].split(" ") if w)
    got = {r["term"]: r["n"] for r in C.header_term_counts(spark, sf001).collect()}
    assert got == dict(counts)


def test_labelled_corpus_is_positives_plus_negatives(spark, sf001):
    both = C.labelled_corpus_from_store(spark, sf001).collect()
    pos = C.positive_examples(spark, sf001).select("label", "tokens").collect()
    neg = C.negative_examples(spark, sf001).collect()
    assert normalise(both) == normalise(pos + neg)


def test_graylist_from_logs_matches_brute_force(spark, sf001):
    import math
    from collections import defaultdict

    cls = _protobuf_class()
    bodies = duckdb.sql(f"SELECT body FROM '{sf001}/log_envelopes.parquet'").fetchall()
    imps = []
    for (body,) in bodies:
        for user, code, items, _, os_ in _reference_decode(body, cls):
            if code in (3, 4) and user and os_ == 1 and items:
                imps += [(user, i, 1 if code == 3 else 0) for i in items if i]
    tags_of = {}
    for item_id, label_map in duckdb.sql(f"SELECT item_id, label_map FROM '{sf001}/articles.parquet'").fetchall():
        tags = set()
        for version in ("v1.1_text", "v1.1_video"):
            for entry in (label_map or {}).get(version) or []:
                if entry is not None and entry["tag"]:
                    tags.add(entry["tag"])
        tags_of[item_id] = tags
    user_tag = defaultdict(lambda: [0, 0])
    for user, item, clicked in imps:
        for tag in tags_of.get(item, ()):
            user_tag[(user, tag)][0] += clicked
            user_tag[(user, tag)][1] += 1
    tag_tot = defaultdict(lambda: [0, 0, 0])
    for (user, tag), (c, p) in user_tag.items():
        tag_tot[tag][0] += c
        tag_tot[tag][1] += p
        tag_tot[tag][2] += 1
    texts = defaultdict(list)
    for (user, tag), (c, p) in user_tag.items():
        clicks, pv, users = tag_tot[tag]
        if not (pv / users > 1 and pv > 10) or clicks == 0:
            continue
        alpha, beta = clicks / users / 30.0, pv / users / 30.0
        score = ((alpha + c) / (beta + p)) / (clicks / pv)
        if score < 1:
            s = ("%.5f" % (math.trunc(score * 100000) / 100000)).rstrip("0").rstrip(".")
            texts[user].append((tag, f"{tag}:{s}@clk:{c},pv:{p}.0"))
    want = {u: "#".join(t for _, t in sorted(v)) for u, v in texts.items()}
    got = {r.user_id: r.payload for r in LG.graylist_from_logs(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("end", ["\n", "\r", "\u2028", ""])
def test_trailing_separators_before_a_line_break_count(spark, end):
    rows = spark.createDataFrame([("a\u0001b\u0001\u0001" + end,)], "value string")
    assert len(rows.select(split_fields("value")).first()[0]) == (4 if end else 2)


def test_json_followed_by_text_is_not_json(spark):
    values = ['{"id":"1"}', ' {"id":"1"} \n', '{"id":"1"} trailing', '{"id":"1"}{"id":"2"}', '{"id":"1"},{"id":"2"}',
              '{"id":"1","id":"2"}', '{"id":"1"', "", None]
    rows = spark.createDataFrame([(value,) for value in values], "value string")
    assert [row["item_id"] for row in parse_article_dump(rows).collect()] == ["1", "1"]
    cells = spark.createDataFrame([("good", '{"v":[{"tag":"t","score":1.0}]}'), ("bad", '{"v":[]} text')], "row_key string, value string")
    cells = cells.selectExpr("row_key", "'a' AS family", "'mmLabel' AS qualifier", "value", "1L AS ts")
    found = {row["item_id"]: row["label_map"] for row in scan_articles(cells).collect()}
    assert found["bad"] is None and found["good"]["v"][0]["tag"] == "t"

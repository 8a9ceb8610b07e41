"""Property checks of the frame decoder against the protobuf library."""

from __future__ import annotations

from hypothesis import example, given, settings
from hypothesis import strategies as st
from test_sources import _frame, _protobuf_class, _reference_decode

from feedsmith.sources.logs import decode_body

EVENT = _protobuf_class()

messages = st.lists(st.tuples(
    st.text(max_size=20),
    st.integers(min_value=-2 ** 31, max_value=2 ** 31 - 1),
    st.lists(st.text(max_size=12), max_size=5),
    st.integers(min_value=-2 ** 31, max_value=2 ** 31 - 1),
    st.integers(min_value=0, max_value=5),
), max_size=6)


@settings(max_examples=300, deadline=None)
@given(messages)
def test_encoded_messages_decode_back(msgs):
    body = b"".join(_frame(EVENT(user=u, code=c, items=i, source=s, os=o).SerializeToString())
                    for u, c, i, s, o in msgs)
    assert decode_body(body) == [(u, c, i, s, o) for u, c, i, s, o in msgs]


@settings(max_examples=1000, deadline=None)
@given(st.binary(max_size=64))
# Made-up broken bodies: a field key of 33 bits, and one of six bytes.
@example(b"\t\xad\x80\x80\x80\x10\x00\x00\x00\x00")
@example(b"\x07\x90\x80\x80\x80\x80\x00\x03")
def test_arbitrary_bytes_decode_like_protobuf(body):
    assert decode_body(body) == _reference_decode(body, EVENT)


@settings(max_examples=300, deadline=None)
@given(messages, st.integers(min_value=0, max_value=200))
def test_cut_bodies_keep_whole_frames(msgs, cut):
    body = b"".join(_frame(EVENT(user=u, code=c, items=i, source=s, os=o).SerializeToString())
                    for u, c, i, s, o in msgs)
    truncated = body[:cut]
    assert decode_body(truncated) == _reference_decode(truncated, EVENT)


HAN = "一二三四五六"


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=HAN + "ab1，", max_size=40),
       st.lists(st.text(alphabet=HAN, min_size=1, max_size=4), max_size=8))
def test_forward_maximum_matching(text, lexicon):
    from test_sources import _brute_segment

    from feedsmith.functions.lexicon import _segment_text
    han = "".join(ch for ch in text if "一" <= ch <= "龥")
    terms = frozenset(lexicon)
    longest = max((len(t) for t in terms), default=1)
    tokens = _segment_text(han, terms, longest)
    assert tokens == _brute_segment(text, sorted(terms))
    assert "".join(tokens) == han

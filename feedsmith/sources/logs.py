"""Raw behaviour logs: day-range reads and length-delimited event decoding.

An envelope body is a run of frames. Each frame is a varint byte length
followed by one event message in protocol-buffer wire format:

====== ======= ===========================
field  type    meaning
====== ======= ===========================
1      string  device (user) id
2      varint  event code (3 click, 4 view)
3      string  article id, repeated
4      varint  page source
5      varint  operating system
====== ======= ===========================

Frames are read in order; a frame that is cut short or is not a valid
message ends its body, earlier frames still count.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_code", T.IntegerType()),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("page_source", T.IntegerType()),
    T.StructField("os", T.IntegerType()),
])

# The decoder runs in Python tasks; ship it by value so executors need no
# copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def day_range(last_day: str | dt.date, days: int) -> tuple[dt.date, dt.date]:
    """First and last day of ``days`` days counting back from ``last_day``, inclusive."""
    end = dt.date.fromisoformat(last_day) if isinstance(last_day, str) else last_day
    return end - dt.timedelta(days=days - 1), end


def read_daily_logs(envelopes: DataFrame, last_day: str | dt.date, days: int) -> DataFrame:
    """Envelopes of the requested days only: ``day, headers, body``.

    The day filter is a plain predicate on ``day``, so Catalyst pushes it to
    the Parquet scan (or prunes ``day=`` directories). Days with no data
    simply contribute nothing.
    """
    first, last = day_range(last_day, days)
    return (envelopes
            .where(F.col("day").between(F.lit(first), F.lit(last)))
            .select("day", "headers", "body"))


class _Stop(Exception):
    """The rest of the body cannot be read."""


def _varint(buf: bytes, pos: int, end: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if pos >= end:
            raise _Stop
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result & 0xFFFFFFFFFFFFFFFF, pos
        shift += 7
        if shift >= 70:
            raise _Stop


def _int32(value: int) -> int:
    value &= 0xFFFFFFFF
    return value - (1 << 32) if value & 0x80000000 else value


def _message(buf: bytes, pos: int, end: int):
    user, code, items, source, os_ = "", 0, [], 0, 0
    while pos < end:
        start = pos
        key, pos = _varint(buf, pos, end)
        number, wire = key >> 3, key & 7
        # A field's key has at most 32 bits, in at most five bytes.
        if number == 0 or key >> 32 or pos - start > 5:
            raise _Stop
        if wire == 0:
            value, pos = _varint(buf, pos, end)
            if number == 2:
                code = _int32(value)
            elif number == 4:
                source = _int32(value)
            elif number == 5:
                os_ = _int32(value)
        elif wire == 2:
            length, pos = _varint(buf, pos, end)
            if pos + length > end:
                raise _Stop
            chunk = buf[pos:pos + length]
            pos += length
            if number in (1, 3):
                try:
                    text = chunk.decode("utf-8")
                except UnicodeDecodeError:
                    raise _Stop from None
                if number == 1:
                    user = text
                else:
                    items.append(text)
        elif wire == 1:
            pos += 8
            if pos > end:
                raise _Stop
        elif wire == 5:
            pos += 4
            if pos > end:
                raise _Stop
        else:
            raise _Stop
    return user, code, items, source, os_


def decode_body(body: bytes | None):
    """Decoded ``(user_id, event_code, item_ids, page_source, os)`` messages of one body."""
    out = []
    if not body:
        return out
    buf = bytes(body)
    end = len(buf)
    pos = 0
    try:
        while pos < end:
            length, pos = _varint(buf, pos, end)
            if pos + length > end:
                break
            out.append(_message(buf, pos, pos + length))
            pos += length
    except _Stop:
        pass
    return out


def _decode_batches(batches):
    import pyarrow as pa

    for batch in batches:
        days = batch.column("day").to_pylist()
        bodies = batch.column("body").to_pylist()
        cols = {"day": [], "user_id": [], "event_code": [], "item_ids": [],
                "page_source": [], "os": []}
        for day, body in zip(days, bodies):
            for user, code, items, source, os_ in decode_body(body):
                cols["day"].append(day)
                cols["user_id"].append(user)
                cols["event_code"].append(code)
                cols["item_ids"].append(items)
                cols["page_source"].append(source)
                cols["os"].append(os_)
        yield pa.RecordBatch.from_pydict(cols, schema=pa.schema([
            ("day", pa.date32()), ("user_id", pa.string()), ("event_code", pa.int32()),
            ("item_ids", pa.list_(pa.string())), ("page_source", pa.int32()), ("os", pa.int32()),
        ]))


def decode_log_events(envelopes: DataFrame) -> DataFrame:
    """One row per decoded message: ``day, user_id, event_code, item_ids, page_source, os``.

    Decoding is per-partition over Arrow batches (``mapInArrow``); only the
    ``day`` and ``body`` columns are read. Put day filters before this call
    so that they reach the scan.
    """
    return envelopes.select("day", "body").mapInArrow(_decode_batches, EVENT_SCHEMA)

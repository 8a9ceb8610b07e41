"""Column helpers on small rows built here, including odd ones."""

from __future__ import annotations

from feedsmith.functions.columns import (contains_all, contains_any, decimal_text, ends_with_any,
                                         split_fields, strict_int, unit_hash)
from feedsmith.functions.lexicon import contains_any_term


def test_strict_int(spark):
    values = ["12", "-7", "0012", " 5", "+5", "5 ", "12\n", "", None, "2147483648", "1e3", "٣"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strict_int("v", "int")).collect()]
    assert got == [12, -7, 12, None, None, None, None, None, None, None, None, None]
    big = [r[0] for r in df.select(strict_int("v", "bigint")).collect()]
    assert big[9] == 2147483648


def test_split_fields_drops_trailing_empty_fields(spark):
    sep = "\u0001"
    rows = [("a" + sep + "b" + sep + sep,), ("a" + sep + sep + "c",), ("",), (sep + sep,)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(split_fields("v")).collect()]
    assert got == [["a", "b"], ["a", "", "c"], [""], [""]]


def test_word_predicates(spark):
    df = spark.createDataFrame([("某市法院",), ("法院观察",), (None,), ("社会_政策",)], "t string")
    rows = df.select(ends_with_any("t", ["法院"]), contains_any("t", ["观察", "政策"]),
                     contains_all("t", ["社会", "政策"]), contains_any_term("t", ["市法", "x"])).collect()
    assert [tuple(r) for r in rows] == [
        (True, False, False, True), (False, True, False, False), (False, False, False, False),
        (False, True, True, False)]


def test_empty_lexicon_term_matches_every_text(spark):
    df = spark.createDataFrame([("abc",), (None,)], "t string")
    assert [r[0] for r in df.select(contains_any_term("t", ["", "zz"])).collect()] == [True, False]


def test_decimal_text_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(2.1975,), (0.4055,), (0.0,), (10.0,), (1234567.12345,)], "x double")
    assert [r[0] for r in df.select(decimal_text("x", 3)).collect()] == [
        "2.197", "0.406", "0", "10", "1234567.123"]


def test_unit_hash_matches_python(spark):
    import hashlib
    df = spark.createDataFrame([(1,), (42,), (8589934592,)], "k bigint")
    got = [r[0] for r in df.select(unit_hash("1", "k")).collect()]
    want = [int(hashlib.md5(f"1:{k}".encode()).hexdigest()[:8], 16) / 2 ** 32 for k in (1, 42, 8589934592)]
    assert got == want


def test_read_delimited_exact_and_minimum(spark):
    from feedsmith.sources.delimited import read_delimited
    # Made-up tab-separated lines with 2, 3 and 4 fields (one with a trailing empty field).
    lines = spark.createDataFrame([("a\tb",), ("a\tb\tc",), ("a\tb\tc\td",), ("a\tb\tc\t",)], "value string")
    names = ("x", "y", "z")
    exact = read_delimited(lines, names, sep="\t", exact=True).collect()
    at_least = read_delimited(lines, names, sep="\t").collect()
    assert [tuple(r) for r in exact] == [("a", "b", "c"), ("a", "b", "c")]
    assert len(at_least) == 3

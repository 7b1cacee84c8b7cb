"""Lenient number reading and path facts."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorewise.functions.numbers import to_double, to_int_truncated
from scorewise.functions.paths import file_stem, is_data_file, parent_folder, report_number, tree


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text, expected",
    [
        ("577", 577.0), (" 577 ", 577.0), ("\t42\r\n", 42.0), ("-61", -61.0), ("653.5", 653.5), ("6.47e2", 647.0),
        ("4.874E+02", 487.4), ("+5", 5.0), (".5", 0.5), ("5.", 5.0), ("007", 7.0),
        ("n/a", None), ("N/A", None), ("", None), ("score", None), ("1,116.14", None), ("--", None),
        ("NaN", None), ("Infinity", None), ("1d", None), ("0x10", None), ("1e", None), (None, None),
        (".", None), ("1.2.3", None), ("e5", None), ("1e5.5", None), ("--1", None), ("1-", None), ("+", None),
    ],
)
def test_to_double(spark, text, expected):
    assert _one(spark, to_double, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("007", 7), ("\t5 ", 5), ("1.7", 1), ("-1.7", -1), ("0.7", 0), ("-0.5", 0), (" 3", 3), ("+4", 4), ("2.", 2),
        (".9", 0), ("2147483647", 2147483647), ("2147483647.99999999999", 2147483647),
        ("-2147483648", -2147483648), ("2147483648", None), ("-2147483649", None),
        ("1e2", None), ("abc", None), ("n/a", None), ("", None), (None, None), ("1,000", None),
        (".", None), ("+", None), ("-", None), ("1.2.3", None), ("--1", None), ("1-", None), ("+.5", 0),
    ],
)
def test_to_int_truncated(spark, text, expected):
    assert _one(spark, to_int_truncated, text) == expected


def test_path_facts(spark):
    rows = [
        ("reports/2019-03-18/abc/2.json",),
        ("reports/2019-03-18/abc/10.json",),
        ("reports/2019-03-18/abc/7-copy.json",),
        ("reports/2019-03-18/abc/latest_3.json",),
        ("reports/2019-03-18/abc/17.JSON",),
        ("reports/2019-03-18/abc/99999999999999999999.json",),
        ("accounts/2016-09-01/u-1.json",),
    ]
    df = spark.createDataFrame(rows, "p string").select(
        "p", tree("p").alias("t"), parent_folder("p").alias("k"), file_stem("p").alias("s"),
        report_number("p").alias("n"), is_data_file("p").alias("d"),
    )
    got = {r.p: (r.t, r.k, r.s, r.n, r.d) for r in df.collect()}
    assert got["reports/2019-03-18/abc/10.json"] == ("reports", "abc", "10", 10, True)
    assert got["reports/2019-03-18/abc/7-copy.json"][3] is None
    assert got["reports/2019-03-18/abc/latest_3.json"][3] is None
    assert got["reports/2019-03-18/abc/17.JSON"][4] is False
    assert got["reports/2019-03-18/abc/99999999999999999999.json"][3] is None
    assert got["accounts/2016-09-01/u-1.json"][:3] == ("accounts", "2016-09-01", "u-1")


_ALPHABET = "0123456789+-.eE x,"


@settings(max_examples=6, deadline=None)
@given(st.lists(st.text(alphabet=_ALPHABET, max_size=7), min_size=150, max_size=150))
def test_readers_agree_with_their_patterns(spark, texts):
    import re

    from scorewise.functions.numbers import DECIMAL_PATTERN, NUMBER_PATTERN

    df = spark.createDataFrame([(t,) for t in texts], "v string").select(
        "v", to_double(F.col("v")).alias("d"), to_int_truncated(F.col("v")).alias("i")
    )
    for row in df.collect():
        text = row.v.strip(" ")
        number = re.fullmatch(NUMBER_PATTERN, text) is not None
        assert (row.d is not None) == number, row.v
        if number:
            assert row.d == float(text)
        decimal = re.fullmatch(DECIMAL_PATTERN, text) is not None
        if not decimal:
            assert row.i is None, row.v
        else:
            whole = int(float(text)) if abs(float(text)) < 2**53 else None
            if whole is not None and -(2**31) <= whole < 2**31:
                assert row.i == whole, row.v

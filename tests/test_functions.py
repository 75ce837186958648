"""Column functions against hand-checked vectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tubehouse.functions import bigint_text, duration_seconds, name_key, tags_as_text, zoneless_timestamp

DURATIONS = [
    ("PT1H2M3S", 3723),
    ("PT15M", 900),
    ("P1DT2H", 93600),
    ("P1W2DT3H4M5S", 788645),
    ("PT0S", 0),
    ("PT", 0),
    ("P0D", 0),
    ("P1D", None),
    ("P1W", None),
    ("P1Y2M3DT4H", None),
    ("PT1.5S", 0),
    ("PT1M30.5S", 60),
    ("PT30S5M", 30),
    ("pt5m", None),
    ("-PT5M", None),
    ("PT99999999999999999999S", None),
    ("P9999999999999999WT", None),
    ("", None),
    (None, None),
]


def test_duration_seconds(spark):
    df = spark.createDataFrame(DURATIONS, "d string, expected bigint")
    got = df.select("d", "expected", duration_seconds("d").alias("s")).collect()
    assert [(r.d, r.s) for r in got] == [(r.d, r.expected) for r in got]


def test_tags_as_text(spark):
    rows = [
        (["a", "b c", 'q"x', "x,y", "", "null"], '{a,"b c","q\\"x","x,y","","null"}'),
        ([], "{}"),
        (None, None),
        (["back\\slash", "{br}", "NuLl", "Élan", "tab\there"], '{"back\\\\slash","{br}","NuLl",Élan,"tab\there"}'.replace('"{br}"', '"{br}"')),
        (["a", None], "{a,NULL}"),
    ]
    df = spark.createDataFrame(rows, "tags array<string>, expected string")
    got = df.select(tags_as_text("tags").alias("t"), "expected").collect()
    assert [r.t for r in got] == [r.expected for r in got]


def test_bigint_text(spark):
    rows = [("3000000000", 3000000000), ("abc", None), ("", None), (None, None), ("12,345", None),
            ("+5", 5), ("-7", -7), ("9223372036854775808", None), (" 5", None), ("N/A", None)]
    df = spark.createDataFrame(rows, "s string, expected bigint")
    got = df.select(bigint_text("s").alias("v"), "expected").collect()
    assert [r.v for r in got] == [r.expected for r in got]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_zoneless_timestamp_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [("2022-12-31T23:30:00Z",), ("2022-01-01T00:00:00+05:30",), ("2022-02-30T00:00:00Z",),
             ("2022-03-01T10:00:00.123456789Z",), ("yesterday",)],
            "s string",
        )
        got = df.select(F.year(zoneless_timestamp("s")).alias("y"), zoneless_timestamp("s").cast("string").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.y for r in got] == [2022, 2022, None, 2022, None]
    assert got[3].t == "2022-03-01 10:00:00.123456"


def test_name_key(spark):
    df = spark.createDataFrame([(" Tobri TV ",), ("tobri tv",), ("TOBRI TV　",), (None,)], "s string")
    assert [r.k for r in df.select(name_key("s").alias("k")).collect()] == ["tobri tv", "tobri tv", "tobri tv", None]


def test_text_with_a_final_line_break_does_not_convert(spark):
    from tubehouse.functions.casts import bigint_text, is_bad_bigint

    rows = spark.createDataFrame([("12",), ("12\n",)], "s string").select(bigint_text("s").alias("n"), is_bad_bigint("s").alias("bad")).collect()
    assert [(r.n, r.bad) for r in rows] == [(12, False), (None, True)]

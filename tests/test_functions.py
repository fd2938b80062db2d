"""Column helpers: time bounds, timestamp parsing, month labels, exact byte fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow.functions.text import field_bytes_at, join_fields, split_fields
from tripflow.functions.time import day_bounds, format_month, months_frame, parse_timestamp


def test_day_bounds_are_half_open(spark):
    lo, hi = day_bounds("2019-01-01")
    df = spark.createDataFrame([("2018-12-31 23:59:59",), ("2019-01-01 00:00:00",), ("2019-01-01 23:59:59",),
                                ("2019-01-02 00:00:00",)], "t string")
    got = [r.t for r in df.where((F.col("t").cast("timestamp_ntz") >= lo)
                                 & (F.col("t").cast("timestamp_ntz") < hi)).collect()]
    assert got == ["2019-01-01 00:00:00", "2019-01-01 23:59:59"]


def test_parse_timestamp(spark):
    texts = ["2019-01-02 03:04:05", "2019-01-02", "soon", "", None, "2019-01-02T03:04:05", "2019-02-30 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_timestamp(F.col("t")).alias("p")).collect()]
    assert got == [dt.datetime(2019, 1, 2, 3, 4, 5), dt.datetime(2019, 1, 2), None, None, None, None, None]


def test_months(spark):
    assert [r.month for r in months_frame(spark, "2018-11", "2019-02").collect()] == \
        ["2018-11", "2018-12", "2019-01", "2019-02"]
    df = spark.createDataFrame([(dt.datetime(2019, 3, 31, 23, 59),)], "t timestamp_ntz")
    assert df.select(format_month(F.col("t"))).first()[0] == "2019-03"


def test_split_join_and_byte_fields(spark):
    df = spark.createDataFrame([("a, , c, ",), ("",), ("x",)], "t string")
    rows = df.select(split_fields(F.col("t")).alias("f"), field_bytes_at(F.col("t"), 2).alias("third")).collect()
    assert [list(r.f) for r in rows] == [["a", "", "c", ""], [""], ["x"]]
    assert [r.third for r in rows] == ["c", None, None]
    joined = spark.createDataFrame([("a", None, "c")], "a string, b string, c string").select(
        join_fields([F.col("a"), F.col("b"), F.col("c")])).first()[0]
    assert joined == "a, , c"


def test_float_text_is_plain_decimal(spark):
    from pyspark.sql import types as T
    from tripflow.functions.text import field_text

    df = spark.createDataFrame([(2.93,), (0.0,), (12345678.0,), (0.0005,), (-7.5,), (None,), (1e9,), (-0.00012,), (1.5e-12,), (-1e-40,)],
                               "x float")
    got = [r[0] for r in df.select(field_text(F.col("x"), T.FloatType())).collect()]
    assert got == ["2.93", "0.0", "12345678", "0.0005", "-7.5", None, "1000000000", "-0.00012", "0.0000000000015", "-0." + "0" * 39 + "1"]

"""Inputs that once lost data: part files, long fields, large amounts, empty reloads."""

from __future__ import annotations

import gzip
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import csv
from tripflow.operators.checks import parse_declared
from tripflow.operators.trips import amount, sum_cents


def test_long_quoted_fields_parse(spark):
    lines = ['"' + "x" * 500_000 + '",1', '"' + '""' * 100_000 + '"', ",".join(['"a"'] * 50_000), '"open,1', '"a"b,1']
    got = spark.createDataFrame([(line,) for line in lines], "line string").select(csv.parses(F.col("line")), F.size(csv.tokens(F.col("line")))).collect()
    assert [r[0] for r in got] == [True, True, True, False, False]
    assert [r[1] for r in got[:3]] == [2, 1, 50_000]


def test_large_amounts_stay_in_totals(spark):
    rows = [("a", 1.25), ("a", 2.5), ("b", 1e18), ("b", 1.0), ("c", 1e37), ("d", float("nan")), ("d", None), ("d", float("inf"))]
    totals = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(amount(sum_cents("v")).alias("total")).collect()
    assert {r.k: r.total for r in totals} == {"a": 3.75, "b": pytest.approx(1e18), "c": pytest.approx(1e37), "d": None}


def test_sums_of_any_size_do_not_depend_on_order(spark):
    many = spark.range(10_000).select(F.lit(9.9e12).alias("v"))
    assert many.agg(amount(sum_cents("v"))).first()[0] == 9.9e16
    values = [1e37, -1e37, 3e30, 0.07, 123456.78, -99999.99, 2.5e20, 1e13 + 0.25, 7e18] * 50
    totals = set()
    for seed in range(4):
        random.Random(seed).shuffle(values)
        rows = spark.createDataFrame([(v,) for v in values], "v double").repartition(seed + 1)
        totals.add(rows.agg(amount(sum_cents("v"))).first()[0])
    assert len(totals) == 1 and totals.pop() == pytest.approx(50 * (3e30 + 2.5e20 + 7e18), rel=1e-14)


def test_only_plain_numbers_are_floats(spark):
    texts = ["1e39", "7d", "1.5f", "NaN", "", "x", "1.5", "-.5", "2e3", " 7 "]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_declared(F.col("t"), T.FloatType())).collect()
    assert [r[0] for r in got] == [None] * 6 + [1.5, -0.5, 2000.0, 7.0]

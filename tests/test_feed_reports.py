"""Message decode, encode and feed audits: plain SQL, brute force in Python, and edge rows."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tripflow.functions.text import lenient_float, lenient_int
from tripflow.operators import messages as msg
from tripflow.plans import feed_reports as fr
from tripflow.schemas import FHV_MESSAGE, GREEN_MESSAGE


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_feed_union_and_counts_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(fr.feed_union(spark, folder), fr.FEED_UNION_SQL, folder)
    assert_same(fr.pickup_counts_per_topic(spark, folder), fr.PICKUP_COUNTS_PER_TOPIC_SQL, folder)
    assert_same(fr.pickup_counts_batch(spark, folder), fr.PICKUP_COUNTS_SQL, folder)
    assert_same(fr.fhv_message_decode(spark, folder), fr.FHV_MESSAGE_DECODE_SQL, folder)
    assert_same(fr.feed_publish_delay(spark, folder), fr.FEED_PUBLISH_DELAY_SQL, folder)


def _py_int(text):
    import re
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", t):
        return None
    v = int(re.match(r"[+-]?[0-9]+", t).group(0))
    return v if -2**31 <= v < 2**31 else None


def _py_float(text):
    import re
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


def test_green_decode_matches_brute_force(spark, sf001):
    table = pq.read_table(f"{sf001}/feed_message.parquet").to_pylist()
    expected = {}
    for r in table:
        if r["topic"] != "green_tripdata":
            continue
        f = r["value"].decode("utf-8", "replace").split(", ")
        def get(i, f=f):
            return f[i] if i < len(f) else None
        expected[(r["partition"], r["offset"])] = (get(0), get(5), _py_int(get(7)), _py_float(get(8)),
                                                   _py_int(get(17)), get(19))
    got = {(r.partition, r.offset): (r.VendorID, r.PULocationID, r.passenger_count,
                                     r.trip_distance, r.payment_type, r.congestion_surcharge)
           for r in fr.green_message_decode(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert g[:3] == e[:3] and g[4] == e[4], (k, g, e)
        if "�" not in (e[5] or ""):
            assert g[5] == e[5]
        assert (g[3] is None) == (e[3] is None) and (g[3] is None or abs(g[3] - e[3]) < 1e-4 * max(1, abs(e[3])))


def test_decode_quality_matches_brute_force(spark, sf001):
    rows = pq.read_table(f"{sf001}/feed_message.parquet").to_pylist()
    want = {"green_tripdata": 20, "fhv_tripdata": 7}
    exp = {}
    for t, n in want.items():
        mine = [r for r in rows if r["topic"] == t]
        def ok(v):
            try:
                v.decode("utf-8")
                return True
            except UnicodeDecodeError:
                return False
        counts = [len(r["value"].decode("utf-8", "replace").split(", ")) for r in mine]
        exp[t] = (len(mine), sum(c < n for c in counts), sum(c > n for c in counts),
                  sum(not ok(r["value"]) for r in mine),
                  len(mine) - len({(r["key"], r["value"]) for r in mine}))
    got = {r.topic: tuple(r)[1:] for r in fr.feed_decode_quality(spark, sf001).collect()}
    assert got == exp


def test_lenient_casts(spark):
    texts = ["", "x", "1.9", " 2", "40000", "1.0", "-3.7", "+5", "99999999999", None, "2.", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", lenient_int(F.col("t")).alias("i"), lenient_float(F.col("t")).alias("f")).collect()
    assert [r.i for r in got] == [_py_int(t) for t in texts]
    import numpy as np
    assert [None if r.f is None else float(np.float32(r.f)) for r in got] == \
        [None if _py_float(t) is None else float(np.float32(_py_float(t))) for t in texts]


def test_decode_short_long_and_empty_fields(spark):
    vals = [b"a, b", b"a, b, c, d, e, f, g, h, i", b"B1, , , , 7, , x", b""]
    df = spark.createDataFrame([(v,) for v in vals], "value binary")
    got = msg.decode_messages(df, FHV_MESSAGE).collect()
    assert tuple(got[0]) == ("a", "b", None, None, None, None, None)
    assert tuple(got[1]) == ("a", "b", "c", "d", "e", "f", "g")
    assert tuple(got[2]) == ("B1", "", "", "", "7", "", "x")
    assert tuple(got[3]) == ("",) + (None,) * 6
    green = msg.decode_messages(spark.createDataFrame([(b"1, t, t, N, 1, 74, 3, 1.9, 2.5",)], "value binary"),
                                GREEN_MESSAGE).collect()[0]
    assert green.passenger_count == 1 and green.PULocationID == "74" and green.fare_amount is None


def test_encode_round_trip_and_refusal(spark, sf001):
    fhv = spark.read.parquet(f"{sf001}/fhv_trip.parquet")
    messages, rejected = msg.encode_messages(fhv, "fhv_tripdata")
    decoded = msg.decode_messages(messages, FHV_MESSAGE)
    def texts(r):
        out = []
        for v in r:
            if v is None:
                out.append("")
            elif isinstance(v, dt.datetime):
                out.append(v.strftime("%Y-%m-%d %H:%M:%S"))
            else:
                out.append(str(v))
        return tuple(out)
    ok = [texts(r) for r in fhv.collect() if not any(", " in t for t in texts(r))]
    assert sorted(tuple(r) for r in decoded.collect()) == sorted(ok)
    assert messages.count() + rejected.count() == fhv.count()
    keys = {bytes(r.key) for r in messages.collect()}
    assert keys <= {t[0].encode() for t in ok}
    # a made-up row whose last field holds the separator is refused
    bad = spark.createDataFrame([("B1", None, "x, y")], "a string, b int, c string")
    m, rej = msg.encode_messages(bad, "t")
    assert m.count() == 0 and rej.count() == 1
    good = spark.createDataFrame([("a", None, "c")], "a string, b int, c string")
    row = msg.encode_messages(good, "t")[0].collect()[0]
    assert bytes(row.key) == b"a" and bytes(row.value) == b"a, , c"

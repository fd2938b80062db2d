"""Loading a feed once per record, and the streaming job with all its outputs.

All messages here are made up for the tests, or altered copies of given ones.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tripflow.plans import feed_loads
from tripflow.schemas import GREEN_TOPIC, TRIP_TABLE
from tripflow.sources.tables import read_table

LIMITS = {"smallint": 1 << 15, "int": 1 << 31}


def fits(text, name, kind, zones):
    if text == "":
        return True
    if kind == "string":
        return len(text) <= 1
    if kind == "timestamp_ntz":
        if not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII):
            return False
        try:
            dt.datetime.fromisoformat(text)
            return True
        except ValueError:
            return False
    if kind == "float":
        return bool(re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+) *", text, re.ASCII)) and abs(float(text)) < 3.4e38
    if not re.fullmatch(r" *[+-]?\d+ *", text, re.ASCII) or not -LIMITS[kind] <= int(text) < LIMITS[kind]:
        return False
    return not name.endswith("location_id") or int(text) in zones


def expected_status(messages, zones):
    """Status by partition and offset, decided message by message in order of delivery."""
    types = [(f.name, f.dataType.simpleString()) for f in TRIP_TABLE.fields]
    seen, status = set(), {}
    for m in sorted((m for m in messages if m.topic == GREEN_TOPIC), key=lambda m: (m.timestamp, m.partition, m.offset)):
        record, place = (m.key and bytes(m.key), None if m.value is None else bytes(m.value)), (m.partition, m.offset)
        if record in seen:
            status.setdefault(place, "repeated")
            continue
        seen.add(record)
        try:
            fields = (record[1] or b"").decode().split(", ")
        except UnicodeDecodeError:
            fields = []
        good = record[1] is not None and len(fields) == len(types) and all(fits(x, *t, zones) for x, t in zip(fields, types))
        status[place] = "loaded" if good else "rejected"
    return status


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_loads_each_record_once(spark, data_root, scratch, folder):
    messages, zones = (read_table(spark, f"{data_root}/{folder}", t) for t in ("feed_message", "taxi_zone"))
    early = messages.where("timestamp < '2019-01-15'")
    trips, rejected = f"{scratch}/trip", f"{scratch}/rejected"
    feed_loads.load_green_feed(spark, early, zones, trips, rejected)
    status = expected_status(messages.collect(), {r.location_id for r in zones.collect()})
    assert len(set(status.values())) == 3
    for _ in range(2):
        got = feed_loads.load_green_feed(spark, messages, zones, trips, rejected)
        assert {(r.partition, r.offset): r.status for r in got.collect()} == status
        table = spark.read.parquet(trips)
        assert table.dtypes == [(f.name, f.dataType.simpleString()) for f in TRIP_TABLE.fields]
        assert table.count() == list(status.values()).count("loaded")
        assert spark.read.parquet(rejected).count() == list(status.values()).count("rejected")


def test_unfinished_feed_load_is_an_error(spark, sf0001, scratch, monkeypatch):
    messages, zones = read_table(spark, sf0001, "feed_message"), read_table(spark, sf0001, "taxi_zone")
    append = feed_loads.warehouse.append

    def failing(df, path, *args, **options):
        if path.endswith("rejected"):
            raise OSError("disk full")
        append(df, path, *args, **options)

    monkeypatch.setattr(feed_loads.warehouse, "append", failing)
    with pytest.raises(OSError):
        feed_loads.load_green_feed(spark, messages, zones, f"{scratch}/trip", f"{scratch}/rejected")
    monkeypatch.undo()
    with pytest.raises(RuntimeError, match="did not finish"):
        feed_loads.load_green_feed(spark, messages, zones, f"{scratch}/trip", f"{scratch}/rejected")


def _message(topic, place, amount, offset):
    green = ["2", "2019-01-01 00:00:00", "", "N", "1", place, "7", "1", "1.5", *["0"] * 7, amount, "1", "1", ""]
    fields = green if topic == GREEN_TOPIC else ["B1", "2019-01-01 00:00:00", "", place, "7", "", "B1"]
    return (b"k", ", ".join(fields).encode(), topic, 0, offset, dt.datetime(2019, 1, 1), 0)

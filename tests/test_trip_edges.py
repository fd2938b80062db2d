"""Trip reports on small made-up rows that pin the edge rules."""

from __future__ import annotations

import datetime as dt

from tripflow.operators import trips as ops
from tripflow.schemas import TRIP_TABLE


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def trip_rows(spark, rows):
    """Rows of (pickup, dropoff, pu, do, passengers, distance, tip); other columns NULL."""
    full = []
    for pu_t, do_t, pu, do, pax, dist, tip in rows:
        r = [None] * len(TRIP_TABLE.fields)
        r[1], r[2], r[5], r[6], r[7], r[8], r[12] = ts(pu_t), ts(do_t), pu, do, pax, dist, tip
        full.append(tuple(r))
    return spark.createDataFrame(full, TRIP_TABLE)


def test_within_day_rules(spark):
    trips = trip_rows(spark, [
        ("2019-01-15 23:50:00", "2019-01-16 00:10:00", 1, 1, 1, 1.0, 0.0),   # crosses midnight
        ("2018-01-15 10:00:00", "2018-01-15 10:20:00", 1, 1, 1, 1.0, 0.0),
        ("2019-01-15 10:00:00", "2019-01-15 10:20:00", 1, 1, 1, 1.0, 0.0),
        ("2019-01-15 10:00:00", None, 1, 1, 1, 1.0, 0.0),
    ])
    assert ops.trips_within_day(trips, 15).first().trip_count == 2
    assert {r.day_of_year: r.trip_count for r in ops.trips_by_day_of_year(trips).collect()} == {15: 2}
    assert ops.trips_within_day(trips, 200).first().trip_count == 0


def test_pickup_times_and_day_bounds(spark):
    trips = trip_rows(spark, [
        ("2019-01-01 00:00:00", None, 1, 1, None, 1.004, 0.0),
        ("2019-01-01 00:00:01", None, 1, 1, 2, 2.5, 0.0),
        ("2019-01-02 00:00:00", None, 1, 1, 3, None, 0.0),
        (None, None, 1, 1, 3, None, 0.0),
    ])
    top = [tuple(r) for r in ops.top_pickup_times_by_distance(trips, 5).collect()]
    assert top == [(None, None), (ts("2019-01-02 00:00:00"), None),
                   (ts("2019-01-01 00:00:01"), 2.5), (ts("2019-01-01 00:00:00"), 1.0)]
    by_pax = {r.passenger_count: r.trip_count for r in ops.trips_by_passenger_count(trips, "2019-01-01").collect()}
    assert by_pax == {None: 1, 2: 1}
    two_three = {r.passenger_count: r.trip_count
                 for r in ops.trips_two_and_three_passengers(trips, "2019-01-01").collect()}
    assert two_three == {2: 1, 3: 0}


def test_zone_tips_merge_names_and_order(spark):
    zones = spark.createDataFrame(
        [(1, "B", "Home"), (2, "B", "Same"), (3, "B", "Same"), (4, "B", "Quiet"), (5, "B", "Aa"),
         (6, "B", "Bb"), (7, "B", "Cc"), (8, "B", "Dd")],
        "location_id bigint, borough string, zone string")
    trips = trip_rows(spark, [
        (None, None, 1, 2, 1, 1.0, 1.0), (None, None, 1, 3, 1, 1.0, 2.0),   # one merged name
        (None, None, 1, 4, 1, 1.0, None),                                    # all tips NULL
        (None, None, 1, 5, 1, 1.0, 0.5), (None, None, 1, 6, 1, 1.0, 0.5),    # tie for the last place
        (None, None, 1, 7, 1, 1.0, 0.5), (None, None, 1, 8, 1, 1.0, 0.25),
        (None, None, 1, 99, 1, 1.0, 50.0), (None, None, None, 2, 1, 1.0, 50.0),  # unmatched ids drop
    ])
    top = [tuple(r) for r in ops.top_dropoff_zones_by_tip(trips, zones, "Home", 4).collect()]
    assert top == [("Quiet", None), ("Same", 3.0), ("Aa", 0.5), ("Bb", 0.5)]
    best = [tuple(r) for r in ops.largest_single_tip_dropoff_zone(trips, zones, "Home").collect()]
    assert best == [("Same", 2.0)]
    assert ops.top_dropoff_zones_by_tip(trips, zones, "home", 4).count() == 0

"""Demand reports against plain SQL, and against brute force over small made-up trips."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tripflow.operators import demand
from tripflow.plans import demand_reports as reports
from tripflow.schemas import FHV_TOPIC, GREEN_TOPIC

GREEN = "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, pu_location_id int, do_location_id int"
FHV = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
MIDNIGHT = dt.datetime(2019, 3, 1)


@pytest.mark.parametrize("job,sql", [(reports.trips_under_way, reports.TRIPS_UNDER_WAY_SQL), (reports.shared_ride_pairs, reports.SHARED_RIDE_PAIRS_SQL)],
                         ids=["trips_under_way", "shared_ride_pairs"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    assert_same(job(spark, f"{data_root}/{scale}"), sql, f"{data_root}/{scale}")


def test_peak_counts_trips_of_earlier_days(spark):
    def at(hours):
        return None if hours is None else MIDNIGHT + dt.timedelta(hours=hours)
    # made-up trips, in hours from midnight: two run into the next day, one of them for three days
    green = [(22, 25), (23, 80), (30, 31), (31, 32), (40, 40), (41, 39), (None, 50), (50, None)]
    fhv = [(30.5, 31), (72, 73)]
    found = demand.trips_under_way(spark.createDataFrame([(at(a), at(b), 1, 1) for a, b in green], GREEN),
                                   spark.createDataFrame([(at(a), at(b)) for a, b in fhv], FHV))
    assert sorted(map(tuple, found.collect())) == [
        (dt.date(2019, 3, 1), 2, at(23), 2),
        (dt.date(2019, 3, 2), 3, at(30.5), 2),
        (dt.date(2019, 3, 4), 2, at(72), 1)]
    assert demand.trips_under_way(spark.createDataFrame([], GREEN), spark.createDataFrame([], FHV)).count() == 0


def _most_pairs(minutes, within):
    """The best choice for every prefix of the sorted times."""
    times, best = sorted(minutes), [0, 0]
    for i in range(1, len(times)):
        best.append(max(best[-1], best[-2] + (times[i] - times[i - 1] <= within)))
    return best[len(times)]


@pytest.mark.parametrize("within", [0, 5, 2000])
def test_shared_pairs_equal_the_best_matching(spark, within):
    made_up = random.Random(within)
    minutes = {place: [made_up.choice([1430, 2870, 9000]) + made_up.randrange(40) for _ in range(25)] for place in (1, 2, 3)}
    trips = [(MIDNIGHT + dt.timedelta(minutes=m), None, place, 7) for place, all_minutes in minutes.items() for m in all_minutes]
    left_out = [(None, None, 1, 7), (MIDNIGHT, None, None, 7), (MIDNIGHT, None, 1, 8), (MIDNIGHT, None, 1, 99)]
    zones = spark.createDataFrame([(7, "North"), (8, None)], "location_id bigint, borough string")
    found = demand.shared_ride_pairs(spark.createDataFrame(trips + left_out, GREEN), zones, dt.timedelta(minutes=within))
    assert sorted(map(tuple, found.collect())) == [(place, "North", 25, _most_pairs(m, within)) for place, m in minutes.items()]


def test_forecast_is_better_than_the_mean_and_knows_no_future(spark, sf001):
    trips, zones = spark.read.parquet(f"{sf001}/green_trip.parquet"), spark.read.parquet(f"{sf001}/taxi_zone.parquet")
    found = reports.zone_demand_forecast(spark, sf001).toPandas()
    assert len(found) == zones.count() * 30 * 24 and (found.forecast >= 0).all()
    learned = trips.where("lpep_pickup_datetime >= '2019-01-01' AND lpep_pickup_datetime < '2019-06-01'")
    means = {row.pu_location_id: row["count"] / (151 * 24) for row in learned.groupBy("pu_location_id").count().collect()}
    mean = found.location_id.map(means).fillna(0)
    assert ((found.forecast - found.trips) ** 2).sum() < ((mean - found.trips) ** 2).sum()
    june = trips.where("lpep_pickup_datetime >= '2019-06-01' AND lpep_pickup_datetime < '2019-07-01'").join(zones, F.col("pu_location_id") == F.col("location_id"))
    assert found.trips.sum() == june.count()
    days = (dt.date(2019, 1, 1), dt.date(2019, 6, 1), dt.date(2019, 7, 1))
    past = demand.zone_demand_forecast(learned, zones, *days).toPandas().set_index(["location_id", "hour"])
    assert past.forecast.sub(found.set_index(["location_id", "hour"]).forecast).abs().max() < 1e-9
    assert demand.zone_demand_forecast(trips.limit(0), zones, *days).where("forecast <> 0 OR trips <> 0").count() == 0


def _hourly(messages):
    """Pickups per hour and place, from distinct messages, in plain Python."""
    counts = Counter()
    for topic, _, value in {(m.topic, m.key and bytes(m.key), m.value if m.value is None else bytes(m.value)) for m in messages}:
        fields = [] if value is None else value.split(b", ")
        time = fields[1].decode("utf-8", "replace") if len(fields) > 1 else ""
        try:
            real = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", time)
            hour = dt.datetime.fromisoformat(time).replace(minute=0, second=0) if real else None
        except ValueError:
            hour = None
        place = 5 if topic == GREEN_TOPIC else 3
        counts[hour, fields[place] if len(fields) > place else None, topic] += 1
    return counts


def _found(rows):
    counts = Counter()
    for row in rows.withColumn("PULocationID", F.col("PULocationID").cast("binary")).collect():
        place = row.PULocationID if row.PULocationID is None else bytes(row.PULocationID)
        counts[row.hour, place, GREEN_TOPIC] += row.green_trips
        counts[row.hour, place, FHV_TOPIC] += row.fhv_trips
    return +counts

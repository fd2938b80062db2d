"""Trip reports against plain SQL over the same tables, at two scales and on odd rows."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tripflow.plans import trip_reports as tr

CASES = [
    (tr.trips_within_day, tr.TRIPS_WITHIN_DAY_SQL),
    (tr.trips_by_day_of_year, tr.TRIPS_BY_DAY_OF_YEAR_SQL),
    (tr.top_pickup_times_by_distance, tr.TOP_PICKUP_TIMES_BY_DISTANCE_SQL),
    (tr.trips_by_passenger_count, tr.TRIPS_BY_PASSENGER_COUNT_SQL),
    (tr.trips_two_and_three_passengers, tr.TRIPS_TWO_AND_THREE_PASSENGERS_SQL),
    (tr.daily_trip_counts, tr.DAILY_TRIP_COUNTS_SQL),
    (tr.day_of_largest_trip, tr.DAY_OF_LARGEST_TRIP_SQL),
    (tr.top_dropoff_zones_by_tip, tr.TOP_DROPOFF_ZONES_BY_TIP_SQL),
    (tr.largest_single_tip_dropoff_zone, tr.LARGEST_SINGLE_TIP_DROPOFF_ZONE_SQL),
    (tr.zone_pair_trip_counts, tr.ZONE_PAIR_TRIP_COUNTS_SQL),
    (tr.trip_zone_enrichment, tr.TRIP_ZONE_ENRICHMENT_SQL),
    (tr.top_pickup_zones_by_trips, tr.TOP_PICKUP_ZONES_BY_TRIPS_SQL),
    (tr.trip_zone_reference_violations, tr.TRIP_ZONE_REFERENCE_VIOLATIONS_SQL),
    (tr.fhv_trips_by_base, tr.FHV_TRIPS_BY_BASE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), sql, folder)

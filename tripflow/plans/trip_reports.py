"""Trip report jobs: read the warehouse tables from a folder and answer one question.

Each job takes ``(spark, tables_dir)`` plus parameters with defaults and
returns a DataFrame.  The ``*_SQL`` constants state the same questions in
plain SQL over tables named ``green_trip``, ``fhv_trip`` and ``taxi_zone``;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import trips as ops
from tripflow.sources.tables import read_table


def _green(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "green_trip")


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_zone")


def trips_within_day(spark: SparkSession, tables_dir: str, day: int = 15) -> DataFrame:
    """Count green trips that start and end on day-of-year ``day``, any year."""
    return ops.trips_within_day(_green(spark, tables_dir), day)


TRIPS_WITHIN_DAY_SQL = """
SELECT count(*) AS trip_count FROM green_trip
WHERE dayofyear(lpep_pickup_datetime) = 15 AND dayofyear(lpep_dropoff_datetime) = 15
"""


def trips_by_day_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-day trips per day of the year, all years together."""
    return ops.trips_by_day_of_year(_green(spark, tables_dir))


TRIPS_BY_DAY_OF_YEAR_SQL = """
SELECT CAST(dayofyear(lpep_pickup_datetime) AS INTEGER) AS day_of_year, count(*) AS trip_count
FROM green_trip
WHERE dayofyear(lpep_pickup_datetime) = dayofyear(lpep_dropoff_datetime)
GROUP BY 1
"""


def top_pickup_times_by_distance(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k exact pickup timestamps with the largest summed trip distance."""
    return ops.top_pickup_times_by_distance(_green(spark, tables_dir), k)


TOP_PICKUP_TIMES_BY_DISTANCE_SQL = """
SELECT lpep_pickup_datetime AS pickup_datetime,
       CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS total_trip_distance
FROM green_trip GROUP BY 1
ORDER BY total_trip_distance DESC NULLS FIRST, pickup_datetime ASC NULLS FIRST
LIMIT 5
"""


def trips_by_passenger_count(spark: SparkSession, tables_dir: str,
                             day: str = "2019-01-01") -> DataFrame:
    """Trips per passenger count for pickups on one calendar day."""
    return ops.trips_by_passenger_count(_green(spark, tables_dir), day)


TRIPS_BY_PASSENGER_COUNT_SQL = """
SELECT passenger_count, count(*) AS trip_count FROM green_trip
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
  AND lpep_pickup_datetime < TIMESTAMP '2019-01-02 00:00:00'
GROUP BY passenger_count
"""


def trips_two_and_three_passengers(spark: SparkSession, tables_dir: str,
                                   day: str = "2019-01-01") -> DataFrame:
    """Trips with two and with three passengers picked up on one day."""
    return ops.trips_two_and_three_passengers(_green(spark, tables_dir), day)


TRIPS_TWO_AND_THREE_PASSENGERS_SQL = """
SELECT p.passenger_count, count(t.passenger_count) AS trip_count
FROM (VALUES (2), (3)) AS p(passenger_count)
LEFT JOIN green_trip t
  ON t.passenger_count = p.passenger_count
 AND t.lpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
 AND t.lpep_pickup_datetime < TIMESTAMP '2019-01-02 00:00:00'
GROUP BY p.passenger_count
"""


def daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips per pickup calendar date."""
    return ops.daily_trip_counts(_green(spark, tables_dir))


DAILY_TRIP_COUNTS_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count
FROM green_trip GROUP BY 1
"""


def day_of_largest_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup date(s) of the single longest trip."""
    return ops.day_of_largest_trip(_green(spark, tables_dir))


DAY_OF_LARGEST_TRIP_SQL = """
WITH t AS (SELECT * FROM green_trip
           WHERE lpep_pickup_datetime IS NOT NULL AND trip_distance IS NOT NULL)
SELECT DISTINCT CAST(lpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(trip_distance AS DOUBLE) AS trip_distance
FROM t WHERE trip_distance = (SELECT max(trip_distance) FROM t)
"""


def top_dropoff_zones_by_tip(spark: SparkSession, tables_dir: str,
                             name: str = "Kestrel Point", k: int = 5) -> DataFrame:
    """The k drop-off zone names with the largest summed tips from pickup zone ``name``."""
    return ops.top_dropoff_zones_by_tip(_green(spark, tables_dir), _zones(spark, tables_dir), name, k)


TOP_DROPOFF_ZONES_BY_TIP_SQL = """
SELECT do_zone.zone AS zone,
       CAST(sum(CAST(t.tip_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_tip
FROM green_trip t
JOIN taxi_zone pu_zone ON t.pu_location_id = pu_zone.location_id
JOIN taxi_zone do_zone ON t.do_location_id = do_zone.location_id
WHERE pu_zone.zone = 'Kestrel Point'
GROUP BY do_zone.zone
ORDER BY total_tip DESC NULLS FIRST, zone ASC NULLS FIRST
LIMIT 5
"""


def largest_single_tip_dropoff_zone(spark: SparkSession, tables_dir: str,
                                    name: str = "Kestrel Point") -> DataFrame:
    """Drop-off zone(s) of the largest single tip paid on trips from zone ``name``."""
    return ops.largest_single_tip_dropoff_zone(_green(spark, tables_dir), _zones(spark, tables_dir), name)


LARGEST_SINGLE_TIP_DROPOFF_ZONE_SQL = """
WITH kept AS (
  SELECT do_zone.zone AS zone, t.tip_amount
  FROM green_trip t
  JOIN taxi_zone pu_zone ON t.pu_location_id = pu_zone.location_id
  JOIN taxi_zone do_zone ON t.do_location_id = do_zone.location_id
  WHERE pu_zone.zone = 'Kestrel Point' AND t.tip_amount IS NOT NULL)
SELECT DISTINCT zone, CAST(tip_amount AS DOUBLE) AS max_tip
FROM kept WHERE tip_amount = (SELECT max(tip_amount) FROM kept)
"""


def zone_pair_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip counts and fare totals per pickup and drop-off zone pair."""
    return ops.zone_pair_trip_counts(_green(spark, tables_dir), _zones(spark, tables_dir))


ZONE_PAIR_TRIP_COUNTS_SQL = """
SELECT t.pu_location_id, pz.zone AS pu_zone, t.do_location_id, dz.zone AS do_zone,
       count(*) AS trip_count,
       CAST(sum(CAST(t.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM green_trip t
JOIN taxi_zone pz ON t.pu_location_id = pz.location_id
JOIN taxi_zone dz ON t.do_location_id = dz.location_id
GROUP BY t.pu_location_id, pz.zone, t.do_location_id, dz.zone
"""


def trip_zone_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every green trip with known zones, labelled with both zones' borough and name."""
    return ops.trip_zone_enrichment(_green(spark, tables_dir), _zones(spark, tables_dir))


TRIP_ZONE_ENRICHMENT_SQL = """
SELECT t.lpep_pickup_datetime, t.pu_location_id, t.do_location_id, t.tip_amount,
       pz.borough AS pu_borough, pz.zone AS pu_zone, dz.borough AS do_borough, dz.zone AS do_zone
FROM green_trip t
JOIN taxi_zone pz ON t.pu_location_id = pz.location_id
JOIN taxi_zone dz ON t.do_location_id = dz.location_id
"""


def top_pickup_zones_by_trips(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k busiest pickup locations by green trips, with zone names."""
    return ops.top_pickup_zones_by_trips(_green(spark, tables_dir), _zones(spark, tables_dir), k)


TOP_PICKUP_ZONES_BY_TRIPS_SQL = """
WITH top AS (
  SELECT pu_location_id, count(*) AS trip_count FROM green_trip
  WHERE pu_location_id IS NOT NULL GROUP BY pu_location_id
  ORDER BY trip_count DESC, pu_location_id ASC LIMIT 10)
SELECT top.pu_location_id, z.zone, top.trip_count
FROM top LEFT JOIN taxi_zone z ON top.pu_location_id = z.location_id
ORDER BY top.trip_count DESC, top.pu_location_id ASC
"""


def trip_zone_reference_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and drop-off ids that the zone lookup lacks, with their trip counts."""
    return ops.trip_zone_reference_violations(_green(spark, tables_dir), _zones(spark, tables_dir))


TRIP_ZONE_REFERENCE_VIOLATIONS_SQL = """
WITH ids AS (
  SELECT 'pu_location_id' AS column_name, pu_location_id AS location_id FROM green_trip
  UNION ALL
  SELECT 'do_location_id', do_location_id FROM green_trip)
SELECT column_name, location_id, count(*) AS trip_count FROM ids
WHERE location_id IS NOT NULL
  AND location_id NOT IN (SELECT location_id FROM taxi_zone)
GROUP BY column_name, location_id
"""


def fhv_trips_by_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FHV trips per dispatching base and how many carry a pickup zone."""
    return ops.fhv_trips_by_base(read_table(spark, tables_dir, "fhv_trip"))


FHV_TRIPS_BY_BASE_SQL = """
SELECT dispatching_base_num, count(*) AS trips, count(pu_location_id) AS with_pickup_zone
FROM fhv_trip GROUP BY dispatching_base_num
"""

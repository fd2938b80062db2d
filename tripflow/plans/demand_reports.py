"""Demand report jobs over the trip tables, with the same questions in plain SQL where SQL can state them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import demand
from tripflow.sources.tables import read_table


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day, the most green and for-hire trips on the road at one moment, and when that was."""
    return demand.trips_under_way(read_table(spark, tables_dir, "green_trip"), read_table(spark, tables_dir, "fhv_trip"))


TRIPS_UNDER_WAY_SQL = """
WITH trip AS (
  SELECT lpep_pickup_datetime AS begun, lpep_dropoff_datetime AS ended, 1 AS green FROM green_trip
  UNION ALL SELECT pickup_datetime, dropoff_datetime, 0 FROM fhv_trip),
kept AS (SELECT * FROM trip WHERE begun < ended),
change AS (
  SELECT begun AS moment, 1 AS n, green FROM kept
  UNION ALL SELECT ended, -1, -green FROM kept
  UNION ALL SELECT DISTINCT date_trunc('day', begun), 0, 0 FROM kept),
summed AS (SELECT moment, sum(n) AS n, sum(green) AS green FROM change GROUP BY moment),
level AS (SELECT moment, sum(n) OVER (ORDER BY moment) AS n, sum(green) OVER (ORDER BY moment) AS green FROM summed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) AS place FROM level
  WHERE CAST(moment AS DATE) IN (SELECT CAST(begun AS DATE) FROM kept))
SELECT CAST(moment AS DATE) AS day, CAST(n AS BIGINT) AS peak_trips, moment AS peak_time, CAST(green AS BIGINT) AS green_trips
FROM ranked WHERE place = 1
"""


def shared_ride_pairs(spark: SparkSession, tables_dir: str, within: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """How many green trips could have shared a taxi: same pickup location and drop-off borough, nearly the same time."""
    return demand.shared_ride_pairs(read_table(spark, tables_dir, "green_trip"), read_table(spark, tables_dir, "taxi_zone"), within)


SHARED_RIDE_PAIRS_SQL = """
WITH trip AS (
  SELECT t.pu_location_id, z.borough AS do_borough, t.lpep_pickup_datetime AS moment
  FROM green_trip t JOIN taxi_zone z ON t.do_location_id = z.location_id
  WHERE t.lpep_pickup_datetime IS NOT NULL AND t.pu_location_id IS NOT NULL AND z.borough IS NOT NULL),
gap AS (
  SELECT *, row_number() OVER w AS place,
         CASE WHEN moment - lag(moment) OVER w <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS starts
  FROM trip WINDOW w AS (PARTITION BY pu_location_id, do_borough ORDER BY moment)),
run AS (SELECT *, sum(starts) OVER (PARTITION BY pu_location_id, do_borough ORDER BY place) AS run FROM gap),
sized AS (SELECT pu_location_id, do_borough, run, count(*) AS n FROM run GROUP BY ALL)
SELECT pu_location_id, do_borough, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_pairs
FROM sized GROUP BY pu_location_id, do_borough
"""


def zone_demand_forecast(spark: SparkSession, tables_dir: str, learn_from: dt.date = dt.date(2019, 1, 1),
                         start: dt.date = dt.date(2019, 6, 1), end: dt.date = dt.date(2019, 7, 1)) -> DataFrame:
    """Expected and actual green pickups per zone and hour of [start, end), learned from the months before."""
    return demand.zone_demand_forecast(read_table(spark, tables_dir, "green_trip"), read_table(spark, tables_dir, "taxi_zone"), learn_from, start, end)

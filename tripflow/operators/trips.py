"""Aggregations over green trip records and the zone lookup.

Each function takes DataFrames and returns a DataFrame; nothing is
collected.  Money and distance sums round every value to whole cents
(through an exact decimal) and add integers, so totals are exact and
independent of row order, then return a double.  Aggregations run before dimension joins wherever the result allows,
so the joins see one row per group instead of one row per trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripflow.functions.time import day_bounds
from tripflow.operators.joins import broadcast_if_small, zone_role

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"
CENTS = "decimal(38,2)"


#: Amounts below this many units are summed in 64-bit cents: 900 billion of them fit.
LARGE_AMOUNT = 1e5
_HIGH = 2.0 ** 64


def sum_cents(c: str | Column) -> Column:
    """Sum in cents of values rounded to cents, as a double; NULL when there is none.

    All sums are of whole numbers, so they do not depend on row order and do not
    overflow: small amounts are added as 64-bit integers, large ones as decimals
    of their multiples of 2**64 and of what is left.  NaN, infinities and sizes
    from 2**128 on, which no 4-byte float has, count as missing, so one such value
    cannot spoil a report.
    """
    v = F.col(c).cast("double") if isinstance(c, str) else c.cast("double")
    size = F.abs(v)
    small = F.sum(F.when(size < LARGE_AMOUNT, (v.try_cast(CENTS) * 100).try_cast("bigint")))
    large = (size >= LARGE_AMOUNT) & (size < _HIGH * _HIGH)
    # Powers of two divide a double exactly, so nothing is lost by the split.
    multiple = F.rint(v / _HIGH)
    high = F.sum(F.when(large, multiple.try_cast("decimal(28,0)")))
    low = F.sum(F.when(large, (v - multiple * _HIGH).try_cast("decimal(28,2)")))
    total = high.cast("double") * _HIGH * 100 + (low * 100).cast("double")
    return F.when(high.isNull(), small.cast("double")).otherwise(total + F.coalesce(small, F.lit(0)))


def amount(total_cents: str | Column) -> Column:
    """A cent total as a double amount (exact to the cent below 2^53 cents)."""
    t = F.col(total_cents) if isinstance(total_cents, str) else total_cents
    return t / F.lit(100.0)


def trips_within_day(trips: DataFrame, day: int = 15) -> DataFrame:
    """Trips whose pickup and drop-off both fall on day-of-year ``day``."""
    same_day = (F.dayofyear(PICKUP) == day) & (F.dayofyear(DROPOFF) == day)
    return trips.where(same_day).agg(F.count(F.lit(1)).alias("trip_count"))


def trips_by_day_of_year(trips: DataFrame) -> DataFrame:
    """Per day-of-year, trips that start and end on that day in any year."""
    doy = F.dayofyear(PICKUP)
    return (trips.where(doy == F.dayofyear(DROPOFF))
            .groupBy(doy.alias("day_of_year"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def top_pickup_times_by_distance(trips: DataFrame, k: int = 5) -> DataFrame:
    """The k exact pickup timestamps with the largest summed distance."""
    per_time = (trips.groupBy(F.col(PICKUP).alias("pickup_datetime"))
                .agg(sum_cents("trip_distance").alias("total")))
    return (per_time
            .orderBy(F.col("total").desc_nulls_first(), F.col("pickup_datetime").asc_nulls_first())
            .limit(k)
            .select("pickup_datetime", amount("total").alias("total_trip_distance")))


def on_day(day: str) -> Column:
    """Pickup in the half-open wall-clock day [day, day + 1)."""
    lo, hi = day_bounds(day)
    return (F.col(PICKUP) >= lo) & (F.col(PICKUP) < hi)


def trips_by_passenger_count(trips: DataFrame, day: str = "2019-01-01") -> DataFrame:
    """Trips per passenger count (NULL its own group) for pickups on ``day``."""
    return (trips.where(on_day(day))
            .groupBy("passenger_count")
            .agg(F.count(F.lit(1)).alias("trip_count")))


def trips_two_and_three_passengers(trips: DataFrame, day: str = "2019-01-01") -> DataFrame:
    """Exactly two rows: trips with 2 and with 3 passengers picked up on ``day``."""
    counts = (trips.where(on_day(day) & F.col("passenger_count").isin(2, 3))
              .agg(F.count_if(F.col("passenger_count") == 2).alias("two"),
                   F.count_if(F.col("passenger_count") == 3).alias("three")))
    return counts.select(F.expr("stack(2, 2, two, 3, three) as (passenger_count, trip_count)")) \
        .select(F.col("passenger_count").cast("int"), F.col("trip_count").cast("bigint"))


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup calendar date; a NULL pickup is its own date."""
    return (trips.groupBy(F.to_date(PICKUP).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def day_of_largest_trip(trips: DataFrame) -> DataFrame:
    """Pickup date(s) of the trip(s) with the largest distance.

    One pass over trips: the largest distance per date (a partial
    aggregate), then the dates whose largest equals the overall largest, a
    one-row aggregate of those per-date rows joined back by broadcast.
    """
    per_date = (trips.where(F.col(PICKUP).isNotNull() & F.col("trip_distance").isNotNull())
                .groupBy(F.to_date(PICKUP).alias("pickup_date"))
                .agg(F.max("trip_distance").alias("trip_distance")))
    return (per_date.join(F.broadcast(per_date.agg(F.max("trip_distance").alias("largest"))),
                          F.col("trip_distance") == F.col("largest"))
            .select("pickup_date", F.col("trip_distance").cast("double")))


def pickup_zone_ids(zones: DataFrame, name: str) -> DataFrame:
    """Location ids whose zone name equals ``name`` exactly."""
    return zones.where(F.col("zone") == F.lit(name)).select(F.col("location_id").alias("pu_key"))


def top_dropoff_zones_by_tip(trips: DataFrame, zones: DataFrame,
                             name: str = "Kestrel Point", k: int = 5) -> DataFrame:
    """The k drop-off zone names with the largest summed tips from pickup zone ``name``.

    Trips are cut to the named pickup zone with a broadcast semi join, summed
    per drop-off id, and only then joined to zone names and summed per name,
    so ids that share a name merge.
    """
    picked = trips.join(broadcast_if_small(pickup_zone_ids(zones, name)),
                        F.col("pu_location_id") == F.col("pu_key"), "left_semi")
    per_dropoff = picked.groupBy("do_location_id").agg(sum_cents("tip_amount").alias("tips"))
    named = per_dropoff.join(broadcast_if_small(zone_role(zones, "do_", ("zone",))),
                             F.col("do_location_id") == F.col("do_location_key"))
    per_zone = named.groupBy(F.col("do_zone").alias("zone")).agg(F.sum("tips").alias("total"))
    return (per_zone
            .orderBy(F.col("total").desc_nulls_first(), F.col("zone").asc_nulls_first())
            .limit(k)
            .select("zone", amount("total").alias("total_tip")))


def largest_single_tip_dropoff_zone(trips: DataFrame, zones: DataFrame,
                                    name: str = "Kestrel Point") -> DataFrame:
    """Drop-off zone name(s) where the largest single tip from zone ``name`` was paid."""
    picked = trips.join(broadcast_if_small(pickup_zone_ids(zones, name)),
                        F.col("pu_location_id") == F.col("pu_key"), "left_semi")
    per_dropoff = (picked.where(F.col("tip_amount").isNotNull())
                   .groupBy("do_location_id").agg(F.max("tip_amount").alias("max_tip")))
    named = per_dropoff.join(broadcast_if_small(zone_role(zones, "do_", ("zone",))),
                             F.col("do_location_id") == F.col("do_location_key"))
    per_zone = named.groupBy(F.col("do_zone").alias("zone")).agg(F.max("max_tip").alias("max_tip"))
    return (per_zone.join(F.broadcast(per_zone.agg(F.max("max_tip").alias("largest"))),
                          F.col("max_tip") == F.col("largest"))
            .select("zone", F.col("max_tip").cast("double")))


def zone_pair_trip_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and fare totals per (pickup, drop-off) id pair of known zones."""
    pairs = (trips.groupBy("pu_location_id", "do_location_id")
             .agg(F.count(F.lit(1)).alias("trip_count"),
                  sum_cents("total_amount").alias("total")))
    small = broadcast_if_small(zones)
    pu = zone_role(small, "pu_", ("zone",))
    do = zone_role(small, "do_", ("zone",))
    return (pairs.join(pu, F.col("pu_location_id") == F.col("pu_location_key"))
            .join(do, F.col("do_location_id") == F.col("do_location_key"))
            .select("pu_location_id", "pu_zone", "do_location_id", "do_zone", "trip_count",
                    amount("total").alias("total_amount")))


def trip_zone_enrichment(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with both location ids known, with pickup and drop-off zone names."""
    small = broadcast_if_small(zones)
    return (trips.select(PICKUP, "pu_location_id", "do_location_id", "tip_amount")
            .join(zone_role(small, "pu_"), F.col("pu_location_id") == F.col("pu_location_key"))
            .join(zone_role(small, "do_"), F.col("do_location_id") == F.col("do_location_key"))
            .select(PICKUP, "pu_location_id", "do_location_id", "tip_amount",
                    "pu_borough", "pu_zone", "do_borough", "do_zone"))


def top_pickup_zones_by_trips(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The k pickup ids with the most trips, named after the top-k cut."""
    top = (trips.where(F.col("pu_location_id").isNotNull())
           .groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("trip_count"))
           .orderBy(F.col("trip_count").desc(), F.col("pu_location_id").asc())
           .limit(k))
    names = broadcast_if_small(zone_role(zones, "pu_", ("zone",)))
    return (top.join(names, F.col("pu_location_id") == F.col("pu_location_key"), "left")
            .select("pu_location_id", F.col("pu_zone").alias("zone"), "trip_count")
            .orderBy(F.col("trip_count").desc(), F.col("pu_location_id").asc()))


def trip_zone_reference_violations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Non-NULL pickup/drop-off ids missing from the zone lookup, with trip counts.

    Both columns are stacked in one scan, counted per value (a partial
    aggregate), and only the distinct values meet the lookup in an anti join.
    """
    stacked = trips.select(F.expr(
        "stack(2, 'pu_location_id', pu_location_id, 'do_location_id', do_location_id)"
        " as (column_name, location_id)"))
    counts = (stacked.where(F.col("location_id").isNotNull())
              .groupBy("column_name", "location_id").agg(F.count(F.lit(1)).alias("trip_count")))
    keys = broadcast_if_small(zones.select(F.col("location_id").alias("zone_key")))
    return counts.join(keys, F.col("location_id") == F.col("zone_key"), "left_anti")


def fhv_trips_by_base(fhv: DataFrame) -> DataFrame:
    """FHV trips per dispatching base, and how many have a pickup zone."""
    return (fhv.groupBy("dispatching_base_num")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count("pu_location_id").alias("with_pickup_zone")))

"""Questions about demand: trips on the road at once, rides that could be shared, and expected pickups.

Running totals over time are split by calendar day or hour.  Each piece is sorted on
its own, and only one row per piece is added up in order, so a location or a feed
that holds most trips is still spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripflow.operators.joins import broadcast_if_small
from tripflow.operators.trips import DROPOFF, PICKUP

_EARLIER = (Window.unboundedPreceding, -1)


def trips_under_way(green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Per day with a pickup: the most trips under way at one moment, the first such moment, and its green trips.

    A trip is under way from its pickup until just before its drop-off.  Trips that
    lack either time, or end no later than they begin, are left out.
    """
    trips = (green.select(F.col(PICKUP).alias("begun"), F.col(DROPOFF).alias("ended"), F.lit(1).alias("green"))
             .unionByName(fhv.select(F.col("pickup_datetime").alias("begun"), F.col("dropoff_datetime").alias("ended"), F.lit(0).alias("green")))
             .where(F.col("begun") < F.col("ended")))

    def change(at: Column, by: int) -> Column:
        return F.struct(at.alias("at"), F.lit(by).alias("by"))

    # Trips of earlier days may already make the peak at midnight, so each day with a pickup has that moment too.
    midnight = F.to_date("begun").cast("timestamp_ntz")
    changes = trips.select("green", F.inline(F.array(change(F.col("begun"), 1), change(F.col("ended"), -1), change(midnight, 0))))
    moments = (changes.groupBy(F.to_date("at").alias("day"), F.hour("at").alias("hour"), "at")
               .agg(F.sum("by").alias("trips"), F.sum(F.col("by") * F.col("green")).alias("green"), F.bool_or(F.col("by") >= 0).alias("picked_up")))
    # One row per hour in which anything changes.
    before = Window.orderBy("day", "hour").rowsBetween(*_EARLIER)
    hours = (moments.groupBy("day", "hour").agg(F.sum("trips").alias("trips"), F.sum("green").alias("green"))
             .select("day", "hour", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("trips", "green"))))
    so_far = Window.partitionBy("day", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    under_way = (moments.select("day", "hour", "at", "picked_up", *(F.sum(c).over(so_far).alias(c) for c in ("trips", "green")))
                 .join(hours, ["day", "hour"])
                 .select("day", "at", "picked_up", *((F.col(c) + F.col(f"{c}_before")).alias(c) for c in ("trips", "green"))))
    peak = F.min(F.struct((-F.col("trips")).alias("fewest"), "at", "green"))
    return (under_way.groupBy("day").agg(peak.alias("peak"), F.bool_or("picked_up").alias("picked_up")).where("picked_up")
            .select("day", (-F.col("peak.fewest")).alias("peak_trips"), F.col("peak.at").alias("peak_time"), F.col("peak.green").alias("green_trips")))


def shared_ride_pairs(trips: DataFrame, zones: DataFrame, within: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Per pickup location and drop-off borough: trips, and the most pairs that could have shared a taxi.

    Two trips can share when their pickups are at most ``within`` apart, and each trip
    shares with one other at most.  In a run of pickups without a longer gap,
    neighbours pair up, so a run of n trips gives n // 2 pairs, and none are possible
    between runs.
    """
    boroughs = broadcast_if_small(zones.where("borough IS NOT NULL").select("location_id", F.col("borough").alias("do_borough")))
    group = ["pu_location_id", "do_borough"]
    pickups = (trips.where(F.col(PICKUP).isNotNull() & F.col("pu_location_id").isNotNull())
               .join(boroughs, F.col("do_location_id") == F.col("location_id"))
               .groupBy(*group, F.to_date(PICKUP).alias("day"), F.col(PICKUP).alias("at")).agg(F.count("*").alias("trips")))
    in_day = Window.partitionBy(*group, "day").orderBy("at")
    gap = F.coalesce(F.col("at") - F.lag("at").over(in_day) > F.lit(within), F.lit(False))
    runs = (pickups.withColumn("gap", gap.cast("int"))
            .withColumn("run", F.sum("gap").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*group, "day", "run").agg(F.sum("trips").alias("trips"), F.min("at").alias("first"), F.max("at").alias("last")))
    # One row per group and day tells whether its first run goes on from the day before.
    days = Window.partitionBy(*group).orderBy("day")
    begins_anew = F.coalesce(F.col("first") - F.lag("last").over(days) > F.lit(within), F.lit(True)).cast("int")
    offsets = (runs.groupBy(*group, "day").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("run").alias("gaps"))
               .withColumn("anew", begins_anew)
               .select(*group, "day", (F.sum(F.col("anew") + F.col("gaps")).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("gaps")).alias("offset")))
    whole = runs.join(offsets, [*group, "day"]).groupBy(*group, (F.col("run") + F.col("offset")).alias("run")).agg(F.sum("trips").alias("trips"))
    return whole.groupBy(*group).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs"))


#: Weeks of the hour-of-day average that count towards each hour of the week.
PRIOR_WEEKS = 10


def _time(day: dt.date) -> Column:
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def _hours(start: dt.date, end: dt.date) -> Column:
    """Every full hour from ``start`` up to, but not including, ``end``."""
    return F.explode(F.sequence(_time(start), _time(end) - F.expr("interval 1 hour"), F.expr("interval 1 hour"))).alias("hour")


def _expected(pickups: DataFrame, zones: DataFrame, learn_from: dt.date, start: dt.date, end: dt.date) -> DataFrame:
    """Per zone and hour of [start, end): the zone's mean, and that mean times the hour's usual share.

    Both are learned from [learn_from, start) only.  All zones together give the
    share of each hour of the week, drawn towards that of the hour of the day.
    """
    learned = pickups.where((F.col("hour") >= _time(learn_from)) & (F.col("hour") < _time(start)))
    n_hours = (start - learn_from).days * 24
    slot = [F.dayofweek("hour").alias("weekday"), F.hour("hour").alias("clock")]
    # At most 168 rows, one per hour of the week.
    seen = (zones.sparkSession.range(1).select(_hours(learn_from, start)).join(learned.groupBy("hour").agg(F.sum("trips").alias("trips")), "hour", "left")
            .groupBy(*slot).agg(F.count("*").alias("hours"), F.coalesce(F.sum("trips"), F.lit(0)).alias("trips")))
    clock, everything = Window.partitionBy("clock"), Window.partitionBy()
    usual = F.sum("trips").over(clock) / F.sum("hours").over(clock)
    rate = (F.col("trips") + PRIOR_WEEKS * usual) / (F.col("hours") + PRIOR_WEEKS)
    mean_rate = F.sum("trips").over(everything) / F.sum("hours").over(everything)
    shares = seen.select("weekday", "clock", F.when(mean_rate > 0, rate / mean_rate).otherwise(1.0).alias("share"))
    means = learned.groupBy("location_id").agg((F.sum("trips") / n_hours).alias("mean"))
    return (zones.select("location_id").join(means, "location_id", "left").select("location_id", F.coalesce("mean", F.lit(0.0)).alias("mean"), _hours(start, end))
            .withColumns({"weekday": slot[0], "clock": slot[1]}).join(F.broadcast(shares), ["weekday", "clock"], "left")
            .select("location_id", "hour", "mean", (F.col("mean") * F.coalesce("share", F.lit(1.0))).alias("shaped")))


def zone_demand_forecast(trips: DataFrame, zones: DataFrame, learn_from: dt.date, start: dt.date, end: dt.date, check_days: int = 31) -> DataFrame:
    """Expected and actual pickups of every zone in every hour of [start, end), learned from [learn_from, start).

    A forecast lies between the zone's mean per hour and that mean shaped by the usual
    course of a week.  How far it follows the shape is what fits best in the last
    ``check_days`` days before ``start``, forecast from the days before them.
    """
    picked = F.col(PICKUP)
    hour = F.to_date(picked).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(picked))
    known = broadcast_if_small(zones.select("location_id"))
    # At most one row per zone and hour.
    pickups = (trips.where((picked >= _time(learn_from)) & (picked < _time(end)))
               .groupBy(F.col("pu_location_id").cast("bigint").alias("location_id"), hour.alias("hour")).agg(F.count("*").alias("trips"))
               .join(known, "location_id", "left_semi").checkpoint())

    def with_actual(expected: DataFrame) -> DataFrame:
        return expected.join(pickups, ["location_id", "hour"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))

    held_back = with_actual(_expected(pickups, zones, learn_from, start - dt.timedelta(days=check_days), start))
    shape = F.col("shaped") - F.col("mean")
    fit = held_back.agg(F.sum(shape * (F.col("trips") - F.col("mean"))).alias("along"), F.sum(shape * shape).alias("size")).first()
    weight = min(1.0, max(0.0, fit.along / fit.size)) if fit.size else 0.0
    return with_actual(_expected(pickups, zones, learn_from, start, end)).select(
        F.col("location_id").cast("bigint").alias("location_id"), "hour", (F.col("mean") + weight * shape).alias("forecast"), "trips")

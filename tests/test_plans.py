"""Physical plans have the shape large inputs need: pushdown, pruning, broadcast, partial aggregation."""

from __future__ import annotations

import contextlib
import io

from tripflow.plans import feed_reports as fr
from tripflow.plans import trip_reports as tr


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_day_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(tr.trips_by_passenger_count(spark, sf001))
    assert "GreaterThanOrEqual(lpep_pickup_datetime" in plan
    assert "LessThan(lpep_pickup_datetime" in plan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,passenger_count:int>" in plan


def test_zone_report_broadcasts_and_takes_top_k(spark, sf001):
    plan = plan_text(tr.top_dropoff_zones_by_tip(spark, sf001))
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "EqualTo(zone,Kestrel Point)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "SortMergeJoin" not in plan
    # partial aggregation before every shuffle
    assert plan.count("HashAggregate") >= 4


def test_no_python_in_plans(spark, sf001):
    for df in (tr.zone_pair_trip_counts(spark, sf001), tr.trip_zone_enrichment(spark, sf001),
               fr.green_message_decode(spark, sf001), fr.feed_decode_quality(spark, sf001),
               fr.pickup_counts_per_topic(spark, sf001)):
        plan = plan_text(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_enrichment_does_not_shuffle_trips(spark, sf001):
    plan = plan_text(tr.trip_zone_enrichment(spark, sf001))
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("BroadcastHashJoin Inner BuildRight") == 2


def test_largest_trip_scans_trips_once(spark, sf001):
    df = tr.day_of_largest_trip(spark, sf001)
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    final = buf.getvalue().split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final and "ReusedExchange" in final
    assert final.count("FileScan parquet") == 1

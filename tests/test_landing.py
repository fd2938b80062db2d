"""Landing files: exact line numbers, CSV rules, checked loads and monthly reloads.

All files here are small made-up CSV files written by the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from tripflow.functions import csv
from tripflow.operators import csv_records as rec
from tripflow.plans import declared_tables as dt
from tripflow.plans import landing_scans as ls
from tripflow.plans import warehouse_loads as wl
from tripflow.sources.landing import file_shapes, read_lines

GREEN_HEADER = ("VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,RatecodeID,"
                "PULocationID,DOLocationID,passenger_count,trip_distance,fare_amount,extra,mta_tax,"
                "tip_amount,tolls_amount,ehail_fee,improvement_surcharge,total_amount,payment_type,"
                "trip_type,congestion_surcharge")
YELLOW_HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
                 "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,"
                 "mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")


def write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode()
    if rel.endswith(".gz"):
        data = gzip.compress(data)
    with open(path, "wb") as f:
        f.write(data)


def green_line(vendor="2", pickup="2019-01-02 10:00:00", flag="N", pu="1", do="2"):
    return f"{vendor},{pickup},2019-01-02 10:10:00,{flag},1,{pu},{do},1,1.5,7,0.5,0.5,1.25,0,,0.3,9.55,1,1,"


def yellow_line(pickup, total="10.5", passengers="1"):
    return f"1,{pickup},{pickup},{passengers},1.2,1,N,74,75,1,8,0.5,0.5,1,0,0.3,{total},2.5"


def test_line_numbers_exact_across_splits(spark, scratch):
    many = [f"row-{i:05d}-" + "x" * (i % 37) for i in range(20000)]
    write(scratch, "a/one.csv", many)
    write(scratch, "a/two.csv", many[:7])
    write(scratch, "a/three.csv.gz", many[:3000])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_lines(spark, scratch, ["a/*.csv", "a/*.csv.gz"])
        got = {}
        for r in lines.collect():
            got.setdefault(r.source_file, {})[r.line_no] = r.line
        shapes = {r.source_file: (r.first_line, r.line_count)
                  for r in file_shapes(spark, scratch, ["a/*.csv", "a/*.csv.gz"]).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert set(got) == {"a/one.csv", "a/two.csv", "a/three.csv.gz"}
    for name, n in (("a/one.csv", 20000), ("a/two.csv", 7), ("a/three.csv.gz", 3000)):
        assert sorted(got[name]) == list(range(1, n + 1))
        assert all(got[name][i + 1] == many[i] for i in range(n))
        assert shapes[name] == (many[0], n)


def test_csv_rules(spark, scratch):
    write(scratch, "green/b1/green_tripdata_2019-01.csv",
          [GREEN_HEADER, 'a,,"","x, y","q""r"', "short,row", '"unclosed,field', ""])
    recs, bad = ls.ragged_records(spark, scratch, ls.green_files())
    rows = {r.line_no: (r.field_count, list(r.fields)) for r in recs.collect()}
    assert rows[2] == (5, ["a", "", "", "x, y", 'q"r'])
    assert rows[3] == (2, ["short", "row"])
    assert rows[5] == (1, [""])
    assert [r.line_no for r in bad.collect()] == [4]
    zone_vals = (rec.records(read_lines(spark, scratch, ls.green_files()))[0]
                 .where("line_no = 2")
                 .select(F.transform("tokens", lambda t: F.coalesce(csv.value(t), F.lit("<null>"))))
                 .first()[0])
    assert list(zone_vals) == ["a", "<null>", "", "x, y", 'q"r']


ZONE_HEADER = '"LocationID","Borough","Zone","service_zone"'


def test_zone_load_all_or_nothing(spark, scratch):
    table = f"{scratch}/wh/taxi_zone"
    write(scratch, "zones/taxi_zone_lookup.csv", [ZONE_HEADER, '1,"A","Zone 1","Yellow"', '2,"B",,""'])
    assert wl.zone_lookup_load(spark, scratch, table).count() == 0
    loaded = {r.location_id: tuple(r) for r in spark.read.parquet(table).collect()}
    assert loaded == {1: (1, "A", "Zone 1", "Yellow"), 2: (2, "B", None, "")}
    # a repeated id, a missing id, an id already in the table, a bad id, a long name
    write(scratch, "zones/taxi_zone_lookup.csv",
          [ZONE_HEADER, '3,"C","x","y"', '3,"C","x","y"', ',"D","x","y"', '1,"E","x","y"',
           'seven,"F","x","y"', f'8,"G","{"n" * 256}","y"'])
    got = sorted(tuple(r) for r in wl.zone_lookup_load(spark, scratch, table).collect())
    assert got == [(2, "location_id", "duplicate_key"), (3, "location_id", "duplicate_key"),
                   (4, "location_id", "null_key"), (5, "location_id", "duplicate_key"),
                   (6, "location_id", "bad_value"), (7, "zone", "too_long")]
    assert spark.read.parquet(table).count() == 2
    # an open quote, missing and surplus fields, a quoted empty id
    write(scratch, "zones/taxi_zone_lookup.csv",
          [ZONE_HEADER, '3,"C","x","y"', '4,"D,"x","y"', '5,"E"', '6,"F","x","y","z"', '"","G","x","y"'])
    got = sorted(wl.zone_lookup_load(spark, scratch, table).collect(), key=lambda r: r.line_no)
    assert [tuple(r) for r in got] == [(3, None, "field_count"), (4, None, "field_count"), (5, None, "field_count"),
                                       (6, "location_id", "bad_value")]
    assert spark.read.parquet(table).count() == 2


def test_green_load_checks(spark, scratch):
    zones = spark.createDataFrame([(1,), (2,)], "location_id bigint")
    table = f"{scratch}/wh/trip"
    write(scratch, "green/b1/green_tripdata_2019-01.csv",
          [GREEN_HEADER, green_line(), green_line(vendor="40000"), green_line(flag="NO"),
           green_line(pickup="soon"), green_line(pu="999"), green_line(flag='""'), green_line(pu=""),
           "1,2,3", green_line(vendor='""'), green_line(pickup='""')])
    got = sorted(((r.line_no, r.column_name, r.violation)
                  for r in wl.green_trip_bulk_load(spark, scratch, zones, table).collect()),
                 key=lambda t: (t[0], t[1] or "", t[2]))
    assert got == [(3, "vendor_id", "bad_value"), (4, "store_and_fwd_flag", "too_long"),
                   (5, "lpep_pickup_datetime", "bad_value"), (6, "pu_location_id", "unknown_zone"),
                   (9, None, "field_count"), (10, "vendor_id", "bad_value"), (11, "lpep_pickup_datetime", "bad_value")]
    assert spark.read.parquet(table).count() == 0
    write(scratch, "green/b1/green_tripdata_2019-01.csv", [GREEN_HEADER, green_line(), green_line(flag='""')])
    assert wl.green_trip_bulk_load(spark, scratch, zones, table).count() == 0
    rows = spark.read.parquet(table).collect()
    assert sorted(r.store_and_fwd_flag for r in rows) == ["", "N"]
    assert rows[0].tip_amount == 1.25 and rows[0].ehail_fee is None


def test_names_relative_to_a_root_with_odd_characters(spark, scratch):
    root = f"{scratch}/landing area+1 %x"
    write(root, "green/b 1/green_tripdata_2019-01.csv", [GREEN_HEADER, green_line()])
    recs, _bad = ls.ragged_records(spark, root, ls.green_files())
    assert [(r.source_file, r.line_no) for r in recs.collect()] == [("green/b 1/green_tripdata_2019-01.csv", 2)]


def test_catalog_table_with_declared_lengths(spark, scratch):
    import pytest
    from tripflow.schemas import TRIP_TABLE, TRIP_TEXT_LIMITS, ZONE_TABLE
    from tripflow.sources import warehouse

    warehouse.create_catalog_table(spark, "zone_lookup_declared", ZONE_TABLE, f"{scratch}/zones",
                                   lengths=wl.ZONE_LIMITS)
    warehouse.create_catalog_table(spark, "zone_lookup_declared", ZONE_TABLE, f"{scratch}/zones",
                                   lengths=wl.ZONE_LIMITS)
    warehouse.create_catalog_table(spark, "trip_declared", TRIP_TABLE, f"{scratch}/trip", fixed=TRIP_TEXT_LIMITS)
    try:
        spark.sql("INSERT INTO zone_lookup_declared VALUES (1, 'A', 'Zone', 'x')")
        assert spark.table("zone_lookup_declared").count() == 1
        with pytest.raises(Exception):
            spark.sql(f"INSERT INTO zone_lookup_declared VALUES (2, 'B', '{'n' * 256}', 'x')")
        assert spark.table("zone_lookup_declared").count() == 1
        cols = dict(spark.table("trip_declared").dtypes)
        assert cols["vendor_id"] == "smallint" and cols["lpep_pickup_datetime"] == "timestamp_ntz"
    finally:
        spark.sql("DROP TABLE IF EXISTS zone_lookup_declared")
        spark.sql("DROP TABLE IF EXISTS trip_declared")


def test_bad_lines_are_set_aside_whole(spark, scratch):
    landing = f"{scratch}/landing"
    zones = ['1,"A","One","x"', '2,"B","Two","x"', '3,"B","Three","x"', '3,"B","Three again","x"', f'4,"C","{"n" * 256}","x"', ',"D","No id","x"']
    write(landing, ls.ZONE_FILE, ["LocationID,Borough,Zone,service_zone", *zones])
    trips = [green_line(), green_line(), green_line(pu="3"), green_line(vendor="x", flag="NN"), "1,2", green_line(do="")]
    write(landing, "green/b1/green_tripdata_2019-01.csv", [GREEN_HEADER, *trips])
    write(landing, "green/b1/green_tripdata_2019-02.csv", [GREEN_HEADER])
    database, location = dt.new_database(spark)
    found = {r.source_file: tuple(r)[1:] for r in dt.load_setting_aside(spark, database, location, landing).collect()}
    assert found == {ls.ZONE_FILE: (6, 2, 4, None), "green/b1/green_tripdata_2019-01.csv": (6, 3, 3, 28.65),
                     "green/b1/green_tripdata_2019-02.csv": (0, 0, 0, None)}
    assert sorted(r.location_id for r in spark.table(f"{database}.taxi_zone").collect()) == [1, 2]
    assert spark.table(f"{database}.trip").count() == 3
    aside = {(r.source_file[:5], r.line_no): (r.line, sorted(v.violation for v in r.violations)) for r in spark.table(f"{database}.set_aside").collect()}
    assert aside["green", 4] == (trips[2], ["unknown_zone"])
    assert aside["green", 5] == (trips[3], ["bad_value", "too_long"])
    assert aside["green", 6] == ("1,2", ["field_count"]) and len(aside) == 7


def test_declared_tables_keep_lengths_and_rows(spark, sf0001):
    found = dt.trip_table_create(spark, sf0001).collect()
    zones = [tuple(r)[1:] for r in sorted(found) if r.table_name == "taxi_zone"]
    n = spark.read.parquet(f"{sf0001}/taxi_zone.parquet").count()
    assert zones == [(0, "location_id", "int", None, n), (1, "borough", "varchar", 255, n), (2, "zone", "varchar", 255, n), (3, "service_zone", "varchar", 255, n)]
    trip = {r.column_name: (r.position, r.data_type, r.max_length, r.row_count) for r in found if r.table_name == "trip"}
    assert len(trip) == 20 and trip["store_and_fwd_flag"] == (3, "char", 1, 0)
    assert trip["lpep_pickup_datetime"] == (1, "timestamp_ntz", None, 0) and trip["congestion_surcharge"] == (19, "float", None, 0)


def test_lines_of_one_compressed_file_are_spread_over_tasks(spark, scratch):
    with gzip.open(f"{scratch}/long.csv.gz", "wt") as file:
        file.writelines(f"{i},{hashlib.sha512(str(i).encode()).hexdigest()}\n" for i in range(1, 80_001))
    lines = read_lines(spark, scratch, "*.csv.gz")
    assert lines.select(F.spark_partition_id()).distinct().count() > 1
    assert lines.where(F.col("line_no") == F.split("line", ",")[0].cast("long")).count() == lines.count() == 80_000

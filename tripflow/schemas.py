"""Declared schemas of the warehouse tables and of the two trip feeds."""

from __future__ import annotations

from pyspark.sql import types as T

# Zone lookup table as declared: location_id INT PRIMARY KEY, then three
# VARCHAR(255) text columns.
ZONE_TABLE = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])
ZONE_TEXT_LIMIT = 255

# Trip table as declared, in column order: SMALLINT codes, zoneless
# timestamps, a CHAR(1) flag, INT locations and passenger count, and REAL
# (4-byte float) amounts.
TRIP_TABLE = T.StructType([
    T.StructField("vendor_id", T.ShortType()),
    T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("ratecode_id", T.ShortType()),
    T.StructField("pu_location_id", T.IntegerType()),
    T.StructField("do_location_id", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.FloatType()),
    T.StructField("fare_amount", T.FloatType()),
    T.StructField("extra", T.FloatType()),
    T.StructField("mta_tax", T.FloatType()),
    T.StructField("tip_amount", T.FloatType()),
    T.StructField("tolls_amount", T.FloatType()),
    T.StructField("ehail_fee", T.FloatType()),
    T.StructField("improvement_surcharge", T.FloatType()),
    T.StructField("total_amount", T.FloatType()),
    T.StructField("payment_type", T.ShortType()),
    T.StructField("trip_type", T.ShortType()),
    T.StructField("congestion_surcharge", T.FloatType()),
])
# Text columns of the trip table with a declared length (CHAR(1)).
TRIP_TEXT_LIMITS = {"store_and_fwd_flag": 1}

# Green trip message fields by position, with the types the stream decoder
# gives them: ids, codes and times stay text; counts and money are numbers.
GREEN_MESSAGE = T.StructType([
    T.StructField("VendorID", T.StringType()),
    T.StructField("lpep_pickup_datetime", T.StringType()),
    T.StructField("lpep_dropoff_datetime", T.StringType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("RatecodeID", T.StringType()),
    T.StructField("PULocationID", T.StringType()),
    T.StructField("DOLocationID", T.StringType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.FloatType()),
    T.StructField("fare_amount", T.FloatType()),
    T.StructField("extra", T.FloatType()),
    T.StructField("mta_tax", T.FloatType()),
    T.StructField("tip_amount", T.FloatType()),
    T.StructField("tolls_amount", T.FloatType()),
    T.StructField("ehail_fee", T.StringType()),
    T.StructField("improvement_surcharge", T.FloatType()),
    T.StructField("total_amount", T.FloatType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("trip_type", T.IntegerType()),
    T.StructField("congestion_surcharge", T.StringType()),
])

# For-hire vehicle message fields by position, all text.
FHV_MESSAGE = T.StructType([
    T.StructField("dispatching_base_num", T.StringType()),
    T.StructField("pickup_datetime", T.StringType()),
    T.StructField("dropOff_datetime", T.StringType()),
    T.StructField("PULocationID", T.StringType()),
    T.StructField("DOLocationID", T.StringType()),
    T.StructField("SR_Flag", T.StringType()),
    T.StructField("Affiliated_base_number", T.StringType()),
])

# The derived rides topic carries pickup and drop-off location text.
RIDES_MESSAGE = T.StructType([
    T.StructField("PULocationID", T.StringType()),
    T.StructField("DOLocationID", T.StringType()),
])

# Topic names of the two trip feeds and of the merged rides feed.
GREEN_TOPIC = "green_tripdata"
FHV_TOPIC = "fhv_tripdata"
RIDES_TOPIC = "rides"

# Message source columns (the shape a Kafka source produces).
MESSAGE_SOURCE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# Field separator of delimited trip messages: comma then space, no quoting.
MESSAGE_SEPARATOR = ", "

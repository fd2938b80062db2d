"""Batch jobs over the message table and trip tables: decode, encode, merge, audit.

Each job takes ``(spark, tables_dir)``.  The message table holds what the
two trip topics delivered (``feed_message``); these jobs read its whole
history as a table rather than a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow.operators import messages as msg
from tripflow.schemas import FHV_MESSAGE, FHV_TOPIC, GREEN_MESSAGE, GREEN_TOPIC
from tripflow.sources.tables import read_table

# Columns of the batch green decode: message identity plus the fields
# reports use.
GREEN_DECODE_COLUMNS = ["partition", "offset", "VendorID", "lpep_pickup_datetime",
                        "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
                        "tip_amount", "total_amount", "payment_type", "congestion_surcharge"]


def _topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_message").where(F.col("topic") == topic)


def green_message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every green trip message decoded by position, identified by partition and offset."""
    decoded = msg.decode_messages(_topic(spark, tables_dir, GREEN_TOPIC), GREEN_MESSAGE,
                                  keep=("partition", "offset"))
    return decoded.select(*GREEN_DECODE_COLUMNS)


def fhv_message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every FHV trip message decoded into its seven text fields."""
    return msg.decode_messages(_topic(spark, tables_dir, FHV_TOPIC), FHV_MESSAGE,
                               keep=("partition", "offset"))


FEEDS = {GREEN_TOPIC: GREEN_MESSAGE, FHV_TOPIC: FHV_MESSAGE}


def feed_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and drop-off text of every message of both feeds, stacked (one scan)."""
    return msg.feed_locations(read_table(spark, tables_dir, "feed_message"), FEEDS)


def pickup_counts_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and pickup location text."""
    locations = msg.feed_locations(read_table(spark, tables_dir, "feed_message"), FEEDS, keep=("topic",))
    return locations.groupBy("topic", "PULocationID").agg(F.count(F.lit(1)).alias("count"))


def pickup_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time messages per pickup location text over both feeds, in one batch."""
    return (feed_union(spark, tables_dir).groupBy("PULocationID")
            .agg(F.count(F.lit(1)).alias("count")))


def feed_decode_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, messages that will decode badly and redeliveries."""
    return msg.decode_quality(read_table(spark, tables_dir, "feed_message"),
                              {GREEN_TOPIC: len(GREEN_MESSAGE.fields), FHV_TOPIC: len(FHV_MESSAGE.fields)})


def feed_publish_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic by delay between pickup and publishing.

    Messages arrive from hours to weeks after the trip, which is why the
    running counts keep all-time state rather than event-time windows with a
    watermark that would drop late messages.
    """
    pickup_field = {GREEN_TOPIC: GREEN_MESSAGE.fieldNames().index("lpep_pickup_datetime"),
                    FHV_TOPIC: FHV_MESSAGE.fieldNames().index("pickup_datetime")}
    return msg.publish_delay(read_table(spark, tables_dir, "feed_message"), pickup_field)


def fhv_message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FHV trip rows as keyed delimited messages (rows that would shift are refused)."""
    messages, _rejected = msg.encode_messages(read_table(spark, tables_dir, "fhv_trip"), FHV_TOPIC)
    return messages


def fhv_message_encode_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FHV trip rows refused by the encoder because a field holds the separator."""
    return msg.encode_messages(read_table(spark, tables_dir, "fhv_trip"), FHV_TOPIC)[1]


def green_message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed green trip rows as keyed delimited messages (key = vendor)."""
    messages, _rejected = msg.encode_messages(read_table(spark, tables_dir, "green_trip"), GREEN_TOPIC)
    return messages


# Message value text by field position, as plain SQL string functions.
FEED_UNION_SQL = """
SELECT CASE WHEN len(f) > 5 THEN f[6] END AS PULocationID,
       CASE WHEN len(f) > 6 THEN f[7] END AS DOLocationID
FROM (SELECT string_split(CAST(value AS VARCHAR), ', ') AS f FROM feed_message
      WHERE topic = 'green_tripdata')
UNION ALL
SELECT CASE WHEN len(f) > 3 THEN f[4] END, CASE WHEN len(f) > 4 THEN f[5] END
FROM (SELECT string_split(CAST(value AS VARCHAR), ', ') AS f FROM feed_message
      WHERE topic = 'fhv_tripdata')
"""

PICKUP_COUNTS_PER_TOPIC_SQL = """
SELECT topic, PULocationID, count(*) AS count FROM (
  SELECT topic, CASE WHEN topic = 'green_tripdata' AND len(f) > 5 THEN f[6]
                     WHEN topic = 'fhv_tripdata' AND len(f) > 3 THEN f[4] END AS PULocationID
  FROM (SELECT topic, string_split(CAST(value AS VARCHAR), ', ') AS f FROM feed_message
        WHERE topic IN ('green_tripdata', 'fhv_tripdata')))
GROUP BY topic, PULocationID
"""

PICKUP_COUNTS_SQL = """
SELECT PULocationID, count(*) AS count FROM (
  SELECT CASE WHEN topic = 'green_tripdata' AND len(f) > 5 THEN f[6]
              WHEN topic = 'fhv_tripdata' AND len(f) > 3 THEN f[4] END AS PULocationID
  FROM (SELECT topic, string_split(CAST(value AS VARCHAR), ', ') AS f FROM feed_message
        WHERE topic IN ('green_tripdata', 'fhv_tripdata')))
GROUP BY PULocationID
"""

FHV_MESSAGE_DECODE_SQL = """
SELECT "partition", "offset",
       f[1] AS dispatching_base_num,
       CASE WHEN len(f) > 1 THEN f[2] END AS pickup_datetime,
       CASE WHEN len(f) > 2 THEN f[3] END AS dropOff_datetime,
       CASE WHEN len(f) > 3 THEN f[4] END AS PULocationID,
       CASE WHEN len(f) > 4 THEN f[5] END AS DOLocationID,
       CASE WHEN len(f) > 5 THEN f[6] END AS SR_Flag,
       CASE WHEN len(f) > 6 THEN f[7] END AS Affiliated_base_number
FROM (SELECT "partition", "offset", string_split(CAST(value AS VARCHAR), ', ') AS f
      FROM feed_message WHERE topic = 'fhv_tripdata')
"""

FEED_PUBLISH_DELAY_SQL = r"""
WITH m AS (
  SELECT topic, "timestamp" AS published,
         CASE WHEN len(f) > 1 AND regexp_matches(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN TRY_CAST(f[2] AS TIMESTAMP) END AS pickup
  FROM (SELECT topic, "timestamp", string_split(CAST(value AS VARCHAR), ', ') AS f FROM feed_message
        WHERE topic IN ('green_tripdata', 'fhv_tripdata')))
SELECT topic,
       CASE WHEN pickup IS NULL THEN 'no_pickup'
            WHEN date_diff('second', pickup, published) < 0 THEN 'before_pickup'
            WHEN date_diff('second', pickup, published) < 3600 THEN 'under_1h'
            WHEN date_diff('second', pickup, published) < 86400 THEN 'under_1d'
            WHEN date_diff('second', pickup, published) < 604800 THEN 'under_7d'
            ELSE 'over_7d' END AS delay_bucket,
       count(*) AS messages
FROM m GROUP BY 1, 2
"""

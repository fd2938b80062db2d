"""Load a message feed into the declared trip table, each record once.

Feeds deliver some messages more than once, and a load may be run again over
messages that it has already seen.  The trip table therefore has a hidden folder,
``_messages``, with the digest, place and outcome of every record judged so far.
Only records that are not in it are judged and written.  Messages that the table
cannot hold are kept whole in a table of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tripflow.functions.text import split_fields, utf8_text
from tripflow.functions.time import parse_timestamp
from tripflow.operators.joins import broadcast_if_small
from tripflow.operators.messages import message_digest
from tripflow.schemas import GREEN_TOPIC, TRIP_TABLE, TRIP_TEXT_LIMITS
from tripflow.sources import warehouse
from tripflow.sources.tables import read_table
from tripflow.workspace import fresh_path

_JUDGED = "load bigint, digest string, partition int, offset bigint, status string"
_INTEGER = r"^ *[+-]?[0-9]+ *$"
_DECIMAL = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$"
_PLACE = ("partition", "offset")


def declared_field(text: Column, field: T.StructField) -> tuple[Column, Column]:
    """A message field as its column's value, and whether it fits; an empty field is NULL and fits.

    Numbers are plain decimal text, with blanks around them allowed; integers have
    no fraction.
    """
    present = F.when(text != "", text)
    kind = field.dataType
    if isinstance(kind, T.StringType):
        return present, present.isNull() | (F.length(present) <= TRIP_TEXT_LIMITS.get(field.name, 1 << 30))
    if isinstance(kind, T.TimestampNTZType):
        value = parse_timestamp(present)
    elif isinstance(kind, (T.FloatType, T.DoubleType)):
        number = F.trim(present).try_cast(kind)
        value = F.when(present.rlike(_DECIMAL) & (F.abs(number) != float("inf")), number)
    else:
        value = F.when(present.rlike(_INTEGER), F.trim(present).try_cast(kind))
    return value, present.isNull() | value.isNotNull()


def judged_records(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the trip table's columns and ``fits``: UTF-8, one field per column, all values and zones valid."""
    text = utf8_text("value")
    split = records.withColumn("_fields", F.when(F.is_valid_utf8(text), split_fields(text)))
    columns = [declared_field(F.get("_fields", F.lit(i)), field) for i, field in enumerate(TRIP_TABLE.fields)]
    fits = F.size("_fields") == len(columns)
    for _, valid in columns:
        fits = fits & valid
    typed = split.select(*records.columns, F.coalesce(fits, F.lit(False)).alias("fits"),
                         *(value.alias(field.name) for field, (value, _) in zip(TRIP_TABLE.fields, columns)))
    known = broadcast_if_small(zones.select("location_id").where("location_id IS NOT NULL").distinct())
    for name in ("pu_location_id", "do_location_id"):
        zone = known.select(F.col("location_id").alias(f"_{name}"))
        typed = typed.join(zone, F.col(name) == F.col(f"_{name}"), "left")
        typed = typed.withColumn("fits", F.col("fits") & (F.col(name).isNull() | F.col(f"_{name}").isNotNull())).drop(f"_{name}")
    return typed


def load_green_feed(spark: SparkSession, messages: DataFrame, zones: DataFrame, trip_table: str, rejected_table: str) -> DataFrame:
    """Append the green messages' records to the trip table; one row per message with its status.

    Messages with equal key and value are one record.  The earliest, by timestamp,
    partition and offset, is 'loaded', or 'rejected' if the trip table cannot hold
    it; the others are 'repeated'.  Running the load again over the same messages
    returns the same and adds no row.  A load that stopped between its writes raises
    an error in the next one, as some of its rows may be in the table already.
    """
    warehouse.create_if_absent(spark, trip_table, TRIP_TABLE)
    seen_at, loads_at = f"{trip_table}/_messages", f"{trip_table}/_feed_loads"
    seen = warehouse.read_at(spark, seen_at, T._parse_datatype_string(_JUDGED))
    loads = warehouse.read_at(spark, loads_at, T._parse_datatype_string("load bigint, done boolean"))
    load = 1
    if loads is not None:
        last, finished = loads.agg(F.max("load"), F.max(F.when(F.col("done"), F.col("load")))).first()
        if last != finished:
            raise RuntimeError(f"load {last} of messages into {trip_table} did not finish; restore the table and remove what it wrote")
        load = last + 1

    marked = messages.where(F.col("topic") == GREEN_TOPIC).withColumn("digest", message_digest())
    # Copies are equal but for where and when they were delivered, so each task keeps one of them.
    records = (marked.groupBy("digest").agg(F.min(F.struct("timestamp", *_PLACE, "timestamp_type")).alias("at"),
                                            F.first("key").alias("key"), F.first("value").alias("value"))
               .select("digest", "key", "value", F.lit(GREEN_TOPIC).alias("topic"), "at.partition", "at.offset", "at.timestamp", "at.timestamp_type"))
    if seen is not None:
        records = records.join(seen.select("digest"), "digest", "left_anti")
    judged = judged_records(records, zones).checkpoint()

    def mark(done: bool) -> None:
        warehouse.append(spark.createDataFrame([(load, done)], "load bigint, done boolean").coalesce(1), loads_at)

    if not judged.isEmpty():
        mark(False)
        warehouse.append(judged.where("fits").select(*TRIP_TABLE.fieldNames()), trip_table)
        warehouse.append(judged.where("NOT fits").select("key", "value", "topic", *_PLACE, "timestamp", "timestamp_type"), rejected_table)
        status = F.when(F.col("fits"), "loaded").otherwise("rejected").alias("status")
        warehouse.append(judged.select(F.lit(load).cast("bigint").alias("load"), "digest", *_PLACE, status), seen_at)
        mark(True)
    outcome = warehouse.read_at(spark, seen_at, T._parse_datatype_string(_JUDGED))
    if outcome is None:
        return spark.createDataFrame([], "partition int, offset bigint, status string")
    # The place is part of the key, so copies of one message do not meet in one task.
    outcome = outcome.select(*(F.col(c).alias(f"_{c}") for c in ("digest", *_PLACE)), "status")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("digest", *_PLACE)]
    return marked.select("digest", *_PLACE).join(outcome, same, "left").select(*_PLACE, F.coalesce("status", F.lit("repeated")).alias("status"))


def green_feed_to_trip_table(spark: SparkSession, tables_dir: str, trip_table: str | None = None, rejected_table: str | None = None) -> DataFrame:
    """Load the green feed of a folder of tables; without targets, into new tables of the checkpoint folder."""
    trip_table = trip_table or fresh_path(spark, "trip")
    return load_green_feed(spark, read_table(spark, tables_dir, "feed_message"), read_table(spark, tables_dir, "taxi_zone"),
                           trip_table, rejected_table or f"{trip_table}-rejected")

"""Delimited trip messages: encode typed rows, decode values by position.

A message value is one record with its fields joined by ``", "`` and no
quoting.  Decoding splits on that separator and binds field i to column i;
missing fields are NULL and surplus fields are ignored.  All functions are
plain projections, so they work unchanged on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from tripflow.functions.text import (field_at, field_bytes_at, field_text, join_fields, lenient_cast,
                                     split_fields, utf8_bytes, utf8_text)
from tripflow.functions.time import parse_timestamp
from tripflow.schemas import FHV_MESSAGE, GREEN_MESSAGE, MESSAGE_SEPARATOR

FIELDS = "_fields"


def value_fields(value: Column | str = "value") -> Column:
    """The message value as UTF-8 text split into its fields."""
    return split_fields(utf8_text(value))


def message_digest() -> Column:
    """One text per distinct key and value; NULL and empty are different."""
    parts = [F.coalesce(F.sha2(name, 256), F.lit("-")) for name in ("key", "value")]
    return F.sha2(F.concat_ws("/", *parts), 256)


def decode_columns(fields: Column, schema: T.StructType) -> list[Column]:
    """One column per schema field, taken from ``fields`` by position."""
    return [lenient_cast(field_at(fields, i), f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)]


def decode_messages(messages: DataFrame, schema: T.StructType,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message value into ``schema``'s columns; the key is ignored.

    ``keep`` names source columns (e.g. partition, offset) carried along.
    """
    with_fields = messages.select(*keep, value_fields().alias(FIELDS))
    return with_fields.select(*keep, *decode_columns(F.col(FIELDS), schema))


def location_fields(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """Pickup and drop-off location text of one feed, by its schema's positions.

    The fields keep their exact bytes, so counts group values that are not
    valid UTF-8 by those bytes.
    """
    names = schema.fieldNames()
    text = utf8_text("value")
    return messages.select(field_bytes_at(text, names.index("PULocationID")).alias("PULocationID"),
                           field_bytes_at(text, names.index("DOLocationID")).alias("DOLocationID"))


def feed_locations(messages: DataFrame, schemas: dict[str, T.StructType],
                   keep: Sequence[str] = ()) -> DataFrame:
    """Pickup and drop-off text of several topics read together, in one pass.

    Each message's fields are taken at its own topic's positions; the result
    equals stacking the per-topic :func:`location_fields`, without reading
    the messages once per topic.
    """
    text = utf8_text("value")

    def by_topic(field: str) -> Column:
        out = F.lit(None).cast("string")
        for topic, schema in schemas.items():
            out = F.when(F.col("topic") == topic,
                         field_bytes_at(text, schema.fieldNames().index(field))).otherwise(out)
        return out
    return (messages.where(F.col("topic").isin(list(schemas)))
            .select(*keep, by_topic("PULocationID").alias("PULocationID"),
                    by_topic("DOLocationID").alias("DOLocationID")))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Stack feeds cut to the same columns, keeping duplicates (UNION ALL)."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def merged_locations(green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Pickup and drop-off text of both trip feeds, stacked."""
    return union_feeds(location_fields(green, GREEN_MESSAGE), location_fields(fhv, FHV_MESSAGE))


def encode_messages(rows: DataFrame, topic: str, key_field: int = 0,
                    separator: str = MESSAGE_SEPARATOR) -> tuple[DataFrame, DataFrame]:
    """Typed rows to ``(topic, key, value)`` messages, plus the rows refused.

    Every column becomes a text field (timestamps as ``YYYY-MM-DD HH:MM:SS``,
    NULL as an empty field); the key is field ``key_field``.  A row with a
    field containing the separator is refused: its decoded fields would
    shift.  Returns ``(messages, rejected)``; rejected rows keep their
    columns plus ``reason``.
    """
    texts = [field_text(F.col(f.name), f.dataType) for f in rows.schema.fields]
    bad = F.lit(False)
    for t in texts:
        bad = bad | F.coalesce(F.instr(t, separator) > 0, F.lit(False))
    flagged = rows.withColumn("_refused", bad)
    messages = (flagged.where(~F.col("_refused"))
                .select(F.lit(topic).alias("topic"),
                        utf8_bytes(F.coalesce(texts[key_field], F.lit(""))).alias("key"),
                        utf8_bytes(join_fields(texts, separator)).alias("value")))
    rejected = (flagged.where(F.col("_refused")).drop("_refused")
                .withColumn("reason", F.lit("field contains the separator")))
    return messages, rejected


def key_value(fields: Column, separator: str = MESSAGE_SEPARATOR) -> list[Column]:
    """``key`` (field 0) and ``value`` (all fields joined) bytes for an array of text fields."""
    return [utf8_bytes(F.coalesce(F.get(fields, 0), F.lit(""))).alias("key"),
            utf8_bytes(F.array_join(fields, separator)).alias("value")]


def has_separator(fields: Column, separator: str = MESSAGE_SEPARATOR) -> Column:
    """True when any field of the array contains the separator."""
    return F.exists(fields, lambda f: F.instr(f, separator) > 0)


def encode_locations(locations: DataFrame, topic: str) -> DataFrame:
    """Pickup/drop-off text pairs to rides messages: key = pickup, value = both joined."""
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    return locations.select(F.lit(topic).alias("topic"), utf8_bytes(pu).alias("key"),
                            utf8_bytes(join_fields([pu, do])).alias("value"))


def decode_quality(messages: DataFrame, expected_fields: dict[str, int]) -> DataFrame:
    """Per topic: messages, short and long records, invalid UTF-8, redeliveries.

    One shuffle on (topic, key, value): each distinct message is counted
    once with its copies, its field count and UTF-8 validity computed once;
    the per-topic totals then come from those groups.
    """
    expected = F.create_map(*[x for t, n in expected_fields.items() for x in (F.lit(t), F.lit(n))])
    copies = (messages.where(F.col("topic").isin(list(expected_fields)))
              .groupBy("topic", "key", "value").agg(F.count(F.lit(1)).alias("copies")))
    n_fields = F.when(F.col("value").isNull(), 0).otherwise(F.size(value_fields()))
    want = expected[F.col("topic")]
    flagged = copies.select(
        "topic", "copies",
        F.when(n_fields < want, F.col("copies")).otherwise(0).alias("short"),
        F.when(n_fields > want, F.col("copies")).otherwise(0).alias("long"),
        F.when(~F.is_valid_utf8(utf8_text("value")), F.col("copies")).otherwise(0).alias("bad"))
    return (flagged.groupBy("topic")
            .agg(F.sum("copies").alias("messages"),
                 F.sum("short").cast("bigint").alias("short_records"),
                 F.sum("long").cast("bigint").alias("long_records"),
                 F.sum("bad").cast("bigint").alias("invalid_utf8"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("repeated")))


# Publish-delay buckets: upper bounds in seconds, in order, and their labels.
DELAY_BUCKETS = ((3600, "under_1h"), (86400, "under_1d"), (7 * 86400, "under_7d"))


def publish_delay(messages: DataFrame, pickup_field: dict[str, int]) -> DataFrame:
    """Messages per topic by how long after the trip's pickup they were published.

    The pickup time is the message field at ``pickup_field[topic]``, read as
    ``YYYY-MM-DD HH:MM:SS``; the delay is the publish ``timestamp`` minus
    that time.  Buckets: before_pickup, under_1h, under_1d, under_7d,
    over_7d, and no_pickup when the field is missing or not a time.
    """
    fields = value_fields()
    pickup_text = F.lit(None).cast("string")
    for topic, i in pickup_field.items():
        pickup_text = F.when(F.col("topic") == topic, field_at(fields, i)).otherwise(pickup_text)
    pickup = parse_timestamp(pickup_text)
    delay = F.timestamp_diff("SECOND", pickup, F.col("timestamp"))
    bucket = F.when(pickup.isNull(), "no_pickup").when(delay < 0, "before_pickup")
    for bound, label in DELAY_BUCKETS:
        bucket = bucket.when(delay < bound, label)
    bucket = bucket.otherwise("over_7d")
    return (messages.where(F.col("topic").isin(list(pickup_field)))
            .groupBy("topic", bucket.alias("delay_bucket"))
            .agg(F.count(F.lit(1)).alias("messages")))

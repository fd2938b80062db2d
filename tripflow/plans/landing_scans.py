"""Jobs that read landing CSV files: raw records, typed scans, file shapes, publishing.

Every job takes ``(spark, landing_root, ...)``, where ``landing_root`` is
the folder that receives files in this layout (``<batch>`` is any folder):

* ``zones/taxi_zone_lookup.csv``
* ``green/<batch>/green_tripdata_YYYY-MM.csv``
* ``fhv/<batch>/fhv_tripdata_YYYY-MM.csv``
* ``yellow/<batch>/yellow_tripdata_YYYY-MM.csv.gz``

``source_file`` values are paths relative to ``landing_root``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow.functions import csv
from tripflow.operators import csv_records as rec
from tripflow.operators.messages import has_separator, key_value
from tripflow.schemas import MESSAGE_SEPARATOR
from tripflow.sources.landing import file_shapes, list_files, read_lines
from tripflow.streaming.sinks import TopicSink

ZONE_FILE = "zones/taxi_zone_lookup.csv"
DEFAULT_MONTH = "2019-01"
ALL_MONTHS = "*"
YELLOW_NAME = r"yellow_tripdata_([0-9]{4}-[0-9]{2})\.csv\.gz$"
# The two timestamp columns the yellow files name.
YELLOW_TIMESTAMPS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


def green_files(month: str = DEFAULT_MONTH) -> str:
    return f"green/*/green_tripdata_{month}.csv"


def fhv_files(month: str = DEFAULT_MONTH) -> str:
    return f"fhv/*/fhv_tripdata_{month}.csv"


def yellow_files(month: str = "*") -> str:
    return f"yellow/*/yellow_tripdata_{month}.csv.gz"


def trip_files(month: str = DEFAULT_MONTH) -> list[str]:
    """Green and FHV trip files of one month."""
    return [green_files(month), fhv_files(month)]


def ragged_records(spark: SparkSession, landing_root: str,
                   patterns: Sequence[str] | str) -> tuple[DataFrame, DataFrame]:
    """Data lines as text fields of any count, and the lines that do not parse.

    Empty fields are '' (never NULL); short and long records are kept whole.
    Returns ``(records, unparsable)``.
    """
    recs, bad = rec.records(read_lines(spark, landing_root, patterns))
    out = recs.select("source_file", "line_no", F.size("tokens").cast("int").alias("field_count"),
                      csv.texts(F.col("tokens")).alias("fields"))
    return out, bad


def csv_scan_ragged(spark: SparkSession, landing_root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Green and FHV trip files as text records of any length (unparsable lines skipped)."""
    return ragged_records(spark, landing_root, trip_files(month))[0]


def csv_scan_ragged_unparsable(spark: SparkSession, landing_root: str,
                               month: str = DEFAULT_MONTH) -> DataFrame:
    """The green and FHV lines that could not be parsed as CSV."""
    return ragged_records(spark, landing_root, trip_files(month))[1]


@dataclass
class Published:
    """Messages made from trip files, and what was left out and why."""

    messages: DataFrame
    unparsable: DataFrame
    rejected: DataFrame


def _topic_of(source_file) -> F.Column:
    return F.regexp_extract(source_file, r"(green|fhv)_tripdata", 0)


def trip_messages(spark: SparkSession, landing_root: str, month: str = DEFAULT_MONTH) -> Published:
    """Every record of the green and FHV files as a message on its file kind's topic.

    key = field 0, value = all fields joined by ``", "``.  Records with a
    field holding that separator are refused (decoding would shift them).
    """
    recs, bad = ragged_records(spark, landing_root, trip_files(month))
    refused = has_separator(F.col("fields"), MESSAGE_SEPARATOR)
    flagged = recs.withColumn("_refused", refused)
    messages = flagged.where(~F.col("_refused")).select(
        _topic_of(F.col("source_file")).alias("topic"), *key_value(F.col("fields"), MESSAGE_SEPARATOR))
    rejected = flagged.where("_refused").drop("_refused")
    return Published(messages.select("topic", "key", "value"), bad, rejected)


def trip_feed_rejected(spark: SparkSession, landing_root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trip file records refused for publishing because a field holds the ", " separator."""
    return trip_messages(spark, landing_root, month).rejected


def publish(messages: DataFrame, sink: TopicSink) -> None:
    """Write messages to their topics: Kafka acknowledged by all replicas, or file append."""
    if sink.format == "kafka":
        (messages.write.format("kafka").options(**sink.options)
         .option("kafka.acks", "all").save())
    else:
        messages.write.mode("append").format(sink.format).options(**sink.options).save(sink.path)


def trip_feed_publish(spark: SparkSession, landing_root: str, sink: TopicSink,
                      month: str = DEFAULT_MONTH) -> Published:
    """Publish every green and FHV record to its topic; report what was skipped."""
    result = trip_messages(spark, landing_root, month)
    publish(result.messages, sink)
    return result


def feed_head_per_file(spark: SparkSession, landing_root: str, n: int = 5,
                       month: str = DEFAULT_MONTH) -> DataFrame:
    """The first n data lines of each trip file, in file order, as messages (debug run)."""
    lines = read_lines(spark, landing_root, trip_files(month))
    head = lines.where(F.col("line_no") <= n + 1)
    recs, _bad = rec.records(head)
    texts = csv.texts(F.col("tokens"))
    kept = recs.select("source_file", (F.col("line_no") - 2).alias("index"), texts.alias("fields")) \
        .where(~has_separator(F.col("fields")))
    return kept.select("source_file", "index", *key_value(F.col("fields")))


def zone_lookup_scan(spark: SparkSession, landing_root: str) -> DataFrame:
    """The zone lookup by position: typed id and exact texts, one row per data line."""
    recs, _bad = rec.records(read_lines(spark, landing_root, ZONE_FILE))
    v = [csv.value(F.get(F.col("tokens"), F.lit(i))) for i in range(4)]
    return recs.select("line_no", v[0].try_cast("int").alias("location_id"),
                       v[1].alias("borough"), v[2].alias("zone"), v[3].alias("service_zone"))


def gzip_csv_scan(spark: SparkSession, landing_root: str) -> DataFrame:
    """Per compressed yellow file: header field count and data line count."""
    shapes = file_shapes(spark, landing_root, yellow_files())
    return shapes.select("source_file", F.size(csv.tokens(F.col("first_line"))).cast("int").alias("column_count"),
                         (F.col("line_count") - 1).alias("row_count"))


def csv_schema_discovery(spark: SparkSession, landing_root: str) -> DataFrame:
    """Column names and detected types (bigint, double, timestamp, string) of every landing file."""
    lines = read_lines(spark, landing_root, ["*/*.csv", "*/*/*.csv", "*/*/*.csv.gz"])
    return rec.schema_discovery(lines)


def yellow_lines(spark: SparkSession, landing_root: str, months: Sequence[str] | None = None) -> DataFrame:
    """Lines of the yellow files, of all months or of those given."""
    return read_lines(spark, landing_root, yellow_files("{" + ",".join(months) + "}" if months else "*"))


def yellow_texts(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per data line: ``source_file``, ``line_no`` and a text per column, bound by header.

    A line that leaves a quote open cannot be split, so all its texts are NULL.
    """
    data = rec.parsed_lines(lines).withColumn("tokens", F.when(F.col("_ok"), F.col("tokens")))
    return rec.named_texts(data, lines, names, keep=("source_file", "line_no"))


def yellow_rows(texts: DataFrame, types: dict[str, str]) -> DataFrame:
    """Typed rows with ``source_month`` (from the file name), ``source_file`` and 0-based ``index``."""
    return texts.select(
        F.regexp_extract("source_file", YELLOW_NAME, 1).alias("source_month"),
        "source_file", (F.col("line_no") - 2).alias("index"),
        *rec.typed_columns(types, YELLOW_TIMESTAMPS))


def yellow_scan(spark: SparkSession, landing_root: str, months: Sequence[str] | None = None,
                types: dict[str, str] | None = None) -> DataFrame:
    """Yellow files bound by header, typed by inference, with file, month and row index.

    Timestamp columns are parsed; other columns are bigint when all values are
    integers, double when all are decimal numbers, else text.  Empty and ``NA``
    fields are NULL, and so is every field of a line that cannot be split: such
    lines stay rows, and :func:`yellow_unparsable_lines` lists them.

    ``types`` declares the columns and their types outright (a report that
    needs only a few columns): no inference pass is made.
    """
    lines = yellow_lines(spark, landing_root, months)
    texts = yellow_texts(lines, list(types) if types is not None else rec.column_names(rec.headers(lines)))
    if types is None:
        masks = rec.type_masks(texts, texts.columns[2:])
        types = {name: "timestamp" if name in YELLOW_TIMESTAMPS else rec.detected_type(mask) for name, mask in masks.items()}
    return yellow_rows(texts, types)


def yellow_unparsable_lines(spark: SparkSession, landing_root: str, months: Sequence[str] | None = None) -> DataFrame:
    """Yellow lines that leave a quote open: file, line number and text."""
    return rec.records(yellow_lines(spark, landing_root, months))[1]


def yellow_csv_scan_inferred(spark: SparkSession, landing_root: str,
                             month: str = DEFAULT_MONTH) -> DataFrame:
    """One month's yellow files by header with inferred types and parsed timestamps."""
    return yellow_scan(spark, landing_root, [month]).drop("source_month", "source_file", "index")


def file_row_ordinal(spark: SparkSession, landing_root: str) -> DataFrame:
    """Each yellow data row with its exact 0-based position in its file."""
    types = {"tpep_pickup_datetime": "timestamp", "total_amount": "double"}
    return yellow_scan(spark, landing_root, types=types).select(
        "source_file", "index", "tpep_pickup_datetime", "total_amount")


def yellow_file_months(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every yellow file with the month its name gives and its size in bytes."""
    files = list_files(spark, landing_root, yellow_files())
    return (files.select(F.regexp_extract("source_file", YELLOW_NAME, 1).alias("month"), "source_file", "length")
            .where(F.col("month") != ""))


def month_file_select(spark: SparkSession, landing_root: str,
                      months: Sequence[str] = ("2019-01", "2019-02", "2019-03",
                                               "2019-04", "2019-05", "2019-06")) -> DataFrame:
    """The yellow files of the wanted months, matched by file name."""
    return yellow_file_months(spark, landing_root).where(F.col("month").isin(list(months))).drop("length")


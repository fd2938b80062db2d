"""Warehouse loads from landing CSV files, each checked before anything is written.

A load validates every line on raw text (declared types and lengths, keys,
zone references) and writes all rows in one Spark write only when no
violation exists; otherwise the table is left as it was and the violations
are returned.  Tables are Parquet folders created with their declared
schema when absent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow.operators import checks
from tripflow.operators import csv_records as rec
from tripflow.operators.joins import broadcast_if_small
from tripflow.plans.landing_scans import ALL_MONTHS, ZONE_FILE, green_files
from tripflow.schemas import TRIP_TABLE, TRIP_TEXT_LIMITS, ZONE_TABLE, ZONE_TEXT_LIMIT
from tripflow.sources import warehouse
from tripflow.sources.landing import list_files, read_lines

ZONE_LIMITS = {"borough": ZONE_TEXT_LIMIT, "zone": ZONE_TEXT_LIMIT, "service_zone": ZONE_TEXT_LIMIT}
LOCATION_FIELDS = {"pu_location_id": 5, "do_location_id": 6}


@dataclass
class LoadResult:
    """Outcome of one checked load."""

    violations: DataFrame
    rows_written: int


def zone_lines(spark: SparkSession, landing_root: str) -> DataFrame:
    """All zone lookup data lines parsed once, with field values, checkpointed for the checks and the write."""
    return rec.parsed_lines(read_lines(spark, landing_root, ZONE_FILE), with_values=True).checkpoint()


def _zone_records(spark: SparkSession, landing_root: str) -> DataFrame:
    return rec.split_parsed(zone_lines(spark, landing_root))[0]


def zone_key_rows(recs: DataFrame) -> DataFrame:
    """Key text and parsed key of each zone record."""
    key = checks.field_value(0)
    return recs.select("source_file", "line_no", key.alias("key_text"),
                       F.when(key != "", key).try_cast("int").alias("location_id"))


def zone_violations(parsed: DataFrame, existing: DataFrame | None) -> DataFrame:
    """All zone lookup violations: field count, key (null, duplicate), type and length.

    A line that leaves a quote open or lacks one field per column is reported
    once as ``field_count``, with no column, and not checked further.
    """
    whole = parsed.where(F.col("_ok") & (F.size("tokens") == len(ZONE_TABLE.fields)))
    key_v = checks.key_violations(zone_key_rows(whole), existing).select(
        "source_file", "line_no", F.lit("location_id").alias("column_name"), "violation")
    return key_v.unionByName(checks.line_violations(parsed, ZONE_TABLE, ZONE_LIMITS))


def load_zone_lookup(spark: SparkSession, landing_root: str, zone_table: str) -> LoadResult:
    """Create the zone table if absent, then load the lookup file all or nothing."""
    warehouse.create_if_absent(spark, zone_table, ZONE_TABLE)
    existing = warehouse.read_at(spark, zone_table, ZONE_TABLE)
    parsed = zone_lines(spark, landing_root)
    found = zone_violations(parsed, existing).checkpoint()
    if not found.isEmpty():
        return LoadResult(found, 0)
    recs, _bad = rec.split_parsed(parsed)
    n = warehouse.append_counted(recs.select(*checks.declared_values(ZONE_TABLE)), zone_table)
    return LoadResult(found, n)


def zone_lookup_load(spark: SparkSession, landing_root: str, zone_table: str) -> DataFrame:
    """Load the zone lookup; returns the violations (line, column, kind), empty if loaded."""
    return load_zone_lookup(spark, landing_root, zone_table).violations.select(
        "line_no", "column_name", "violation")


def zone_key_violations(spark: SparkSession, landing_root: str) -> DataFrame:
    """Zone lookup lines whose id is missing or repeated."""
    keys = zone_key_rows(_zone_records(spark, landing_root))
    return checks.key_violations(keys).select("line_no", "location_id", "violation")


def trip_domain_violations(spark: SparkSession, landing_root: str, month: str = ALL_MONTHS) -> DataFrame:
    """Raw values of the zone and green files that do not fit their declared types."""
    zone = checks.domain_violations(_zone_records(spark, landing_root), ZONE_TABLE, ZONE_LIMITS)
    green_recs, _bad = _green_records(spark, landing_root, month)
    green = checks.domain_violations(green_recs, TRIP_TABLE, TRIP_TEXT_LIMITS)
    return zone.unionByName(green)


def green_violations(parsed: DataFrame, zone_keys: DataFrame) -> DataFrame:
    """Green trip line violations: field count, type, length and unknown zones.

    ``parsed`` is every data line with its tokens and values (see
    :func:`green_lines`).  A line without exactly one field per column is
    reported once as ``field_count``; its fields are not bound to columns,
    so they get no further checks.  Width, type and length come from one
    pass over the lines; zone references from one anti join.
    """
    width = len(TRIP_TABLE.fields)
    lines = checks.line_violations(parsed, TRIP_TABLE, TRIP_TEXT_LIMITS)
    whole = parsed.where(F.col("_ok") & (F.size("tokens") == width))
    refs = checks.reference_violations(whole, LOCATION_FIELDS, zone_keys)
    return lines.unionByName(refs)


def green_lines(spark: SparkSession, landing_root: str, month: str) -> DataFrame:
    """All green data lines parsed once, with field values, checkpointed for the checks and the write."""
    return rec.parsed_lines(read_lines(spark, landing_root, green_files(month)), with_values=True).checkpoint()


def _green_records(spark: SparkSession, landing_root: str, month: str) -> tuple[DataFrame, DataFrame]:
    """Green records with their field values, and unparsable lines."""
    return rec.split_parsed(green_lines(spark, landing_root, month))


def load_green_trips(spark: SparkSession, landing_root: str, zones: DataFrame, trip_table: str,
                     month: str = "2019-01") -> LoadResult:
    """Create the trip table if absent, then append all green files only if none has a violation."""
    warehouse.create_if_absent(spark, trip_table, TRIP_TABLE)
    parsed = green_lines(spark, landing_root, month)
    found = green_violations(parsed, zones).checkpoint()
    if not found.isEmpty():
        return LoadResult(found, 0)
    recs, _bad = rec.split_parsed(parsed)
    n = warehouse.append_counted(recs.select(*checks.declared_values(TRIP_TABLE)), trip_table)
    return LoadResult(found, n)


def green_trip_bulk_load(spark: SparkSession, landing_root: str, zones: DataFrame, trip_table: str,
                         month: str = "2019-01") -> DataFrame:
    """Checked append of the green trip files; returns the violations."""
    return load_green_trips(spark, landing_root, zones, trip_table, month).violations


def green_csv_scan_declared(spark: SparkSession, landing_root: str, month: str = "2019-01") -> DataFrame:
    """Green trip files by position in the declared trip types, minus lines with bad values."""
    recs, _bad = _green_records(spark, landing_root, month)
    return recs.where(checks.in_domain(TRIP_TABLE, TRIP_TEXT_LIMITS)).select(*checks.declared_values(TRIP_TABLE))


def create_warehouse_tables(spark: SparkSession, warehouse_dir: str) -> dict[str, bool]:
    """Create the zone and trip tables with their declared types where absent.

    Returns, per table, whether it was created now.
    """
    return {"taxi_zone": warehouse.create_if_absent(spark, f"{warehouse_dir}/taxi_zone", ZONE_TABLE),
            "trip": warehouse.create_if_absent(spark, f"{warehouse_dir}/trip", TRIP_TABLE)}


@dataclass
class InitialLoad:
    """Per-file outcome of the initial load, and every violation of the rejected files."""

    files: DataFrame
    violations: DataFrame


def warehouse_initial_load(spark: SparkSession, landing_root: str, warehouse_dir: str,
                           month: str = ALL_MONTHS) -> DataFrame:
    """Set up the warehouse; one row per input file with status, rows written and violations."""
    return initial_load(spark, landing_root, warehouse_dir, month).files


def initial_load(spark: SparkSession, landing_root: str, warehouse_dir: str,
                 month: str = ALL_MONTHS) -> InitialLoad:
    """Create both tables, load the zone lookup, then each green file all or nothing.

    Green files are checked together but decided one by one: only the rows of
    files without violations are appended, in one write.  Files without data
    lines count as loaded with no rows.
    """
    zone_table, trip_table = f"{warehouse_dir}/taxi_zone", f"{warehouse_dir}/trip"
    create_warehouse_tables(spark, warehouse_dir)
    zone = load_zone_lookup(spark, landing_root, zone_table)
    zones = warehouse.read_at(spark, zone_table, ZONE_TABLE)
    parsed = green_lines(spark, landing_root, month)
    recs, _bad = rec.split_parsed(parsed)
    found = green_violations(parsed, zones).checkpoint()
    per_file = found.groupBy("source_file").agg(F.count(F.lit(1)).alias("violation_count")).checkpoint()
    # One row per file: broadcast, so a file holding most rows is not one task.
    clean = recs.join(broadcast_if_small(per_file), "source_file", "left_anti")
    written = clean.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_written")).checkpoint()
    if not written.isEmpty():
        warehouse.append(clean.select(*checks.declared_values(TRIP_TABLE)), trip_table)
    files = list_files(spark, landing_root, green_files(month)).select("source_file")
    green = (files.join(per_file, "source_file", "left").join(written, "source_file", "left")
             .select("source_file",
                     F.when(F.col("violation_count").isNull(), "loaded").otherwise("rejected").alias("status"),
                     F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
                     F.coalesce("violation_count", F.lit(0)).cast("bigint").alias("violation_count")))
    zone_count = zone.violations.count()
    zone_row = spark.createDataFrame(
        [(ZONE_FILE, "loaded" if zone_count == 0 else "rejected", zone.rows_written, zone_count)],
        "source_file string, status string, rows_written bigint, violation_count bigint")
    return InitialLoad(zone_row.unionByName(green), zone.violations.unionByName(found))

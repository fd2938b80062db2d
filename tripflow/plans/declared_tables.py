"""The warehouse as catalog tables whose text columns keep their declared lengths.

The zone and trip tables live in a catalog database.  Spark refuses a row whose text
is longer than its column, so a load that goes wrong cannot store it.
:func:`load_setting_aside` fills the tables from dirty files: good lines are loaded,
and each bad one is kept whole, with the reasons, in the table ``set_aside``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tripflow.operators import checks
from tripflow.operators.trips import amount, sum_cents
from tripflow.plans.landing_scans import ALL_MONTHS, ZONE_FILE, green_files
from tripflow.plans.warehouse_loads import ZONE_LIMITS, green_lines, green_violations, zone_lines, zone_violations
from tripflow.schemas import TRIP_TABLE, TRIP_TEXT_LIMITS, ZONE_TABLE
from tripflow.sources import warehouse
from tripflow.sources.landing import list_files
from tripflow.sources.tables import read_table
from tripflow.workspace import fresh_path

ZONES, TRIPS, SET_ASIDE = "taxi_zone", "trip", "set_aside"
SET_ASIDE_TABLE = (T.StructType().add("source_file", T.StringType()).add("line_no", T.LongType()).add("line", T.StringType())
                   .add("violations", T.ArrayType(T.StructType().add("column_name", T.StringType()).add("violation", T.StringType()))))


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and its tables below ``location`` where absent; what exists is left alone."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    warehouse.create_catalog_table(spark, f"{database}.{ZONES}", ZONE_TABLE, f"{location}/{ZONES}", lengths=ZONE_LIMITS)
    warehouse.create_catalog_table(spark, f"{database}.{TRIPS}", TRIP_TABLE, f"{location}/{TRIPS}", fixed=TRIP_TEXT_LIMITS)
    warehouse.create_catalog_table(spark, f"{database}.{SET_ASIDE}", SET_ASIDE_TABLE, f"{location}/{SET_ASIDE}")


def described_columns(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of the zone and trip tables: declared type, text length and the table's rows."""
    columns = []
    for table in (ZONES, TRIPS):
        for position, column in enumerate(spark.sql(f"DESCRIBE TABLE {database}.{table}").collect()):
            kind, length = re.fullmatch(r"(\w+)(?:\((\d+)\))?", column.data_type).groups()
            columns.append((table, position, column.col_name, kind, length and int(length)))
    described = spark.createDataFrame(columns, "table_name string, position int, column_name string, data_type string, max_length int")
    counts = [spark.table(f"{database}.{table}").agg(F.lit(table).alias("table_name"), F.count("*").alias("row_count")) for table in (ZONES, TRIPS)]
    return described.join(F.broadcast(counts[0].unionByName(counts[1])), "table_name")


def new_database(spark: SparkSession) -> tuple[str, str]:
    """An unused database name and its folder below the shared root."""
    location = fresh_path(spark, "warehouse")
    return location.rsplit("/", 1)[1].replace("-", "_"), location


def trip_table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set up a new warehouse, fill its zone table from ``taxi_zone``, and describe both tables.

    Zones that the declared columns cannot hold are left out.  Creating the tables
    again afterwards changes nothing.
    """
    database, location = new_database(spark)
    create_tables(spark, database, location)
    zones = read_table(spark, tables_dir, "taxi_zone")
    fits = F.col("location_id").try_cast("int").isNotNull()
    for name, limit in ZONE_LIMITS.items():
        fits = fits & F.coalesce(F.length(name) <= limit, F.lit(True))
    (zones.where(fits).select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in ZONE_TABLE.fields))
     .write.insertInto(f"{database}.{ZONES}"))
    create_tables(spark, database, location)
    return described_columns(spark, database)


def _load_good(lines: DataFrame, violations: DataFrame, schema: T.StructType, database: str, table: str) -> DataFrame:
    """Insert the lines without violations, set the others aside, and count both per file."""
    reasons = violations.groupBy("source_file", "line_no").agg(F.collect_list(F.struct("column_name", "violation")).alias("violations"))
    judged = lines.join(reasons, ["source_file", "line_no"], "left").checkpoint()
    good, bad = F.col("violations").isNull(), F.col("violations").isNotNull()
    judged.where(good).select(*checks.declared_values(schema)).write.insertInto(f"{database}.{table}")
    judged.where(bad).select(*SET_ASIDE_TABLE.fieldNames()).write.insertInto(f"{database}.{SET_ASIDE}")
    total = F.lit(None).cast("double")
    if "total_amount" in schema.fieldNames():
        value = checks.declared_values(schema)[schema.fieldNames().index("total_amount")]
        total = amount(sum_cents(F.when(good, value)))
    return judged.groupBy("source_file").agg(F.count("*").alias("data_lines"), F.count_if(good).alias("loaded_rows"),
                                             F.count_if(bad).alias("set_aside"), total.alias("total_amount"))


def load_setting_aside(spark: SparkSession, database: str, location: str, landing_root: str, month: str = ALL_MONTHS) -> DataFrame:
    """Load every good line of the zone file, then of the green files; one row per file with what became of its lines.

    Trips are checked against the zones that the table then holds, so trips from or
    to a zone that was set aside are set aside too.
    """
    create_tables(spark, database, location)
    lines = zone_lines(spark, landing_root)
    zones = _load_good(lines, zone_violations(lines, spark.table(f"{database}.{ZONES}")), ZONE_TABLE, database, ZONES)
    lines = green_lines(spark, landing_root, month)
    trips = _load_good(lines, green_violations(lines, spark.table(f"{database}.{ZONES}")), TRIP_TABLE, database, TRIPS)
    files = list_files(spark, landing_root, [ZONE_FILE, green_files(month)]).select("source_file")
    return files.join(zones.unionByName(trips), "source_file", "left").select(
        "source_file", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("data_lines", "loaded_rows", "set_aside")), "total_amount")


def warehouse_load_set_aside(spark: SparkSession, landing_root: str) -> DataFrame:
    """Fill a new warehouse from the zone file and all green files (see :func:`load_setting_aside`)."""
    return load_setting_aside(spark, *new_database(spark), landing_root)

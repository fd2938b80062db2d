"""Integrity checks that return the violating rows instead of failing a load.

Checks run on raw CSV text before anything is written: declared types and
lengths (domain), key uniqueness, and references to the zone lookup.  Each
returns one row per violation; a load writes only when all are empty.
Domain checks are one projection that builds a (usually empty) array of
violations per record, so only violating records are expanded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from tripflow.functions import csv
from tripflow.functions.time import parse_timestamp
from tripflow.operators.joins import broadcast_if_small

VIOLATIONS = T.StructType([T.StructField("source_file", T.StringType()),
                           T.StructField("line_no", T.LongType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("violation", T.StringType())])

_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_declared(raw: Column, data_type: T.DataType) -> Column:
    """Raw field text to its declared type; NULL when it does not parse or fit."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return parse_timestamp(raw)
    if isinstance(data_type, T.StringType):
        return raw
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        # A cast alone also takes 7d, NaN and numbers beyond the type's range.
        number = raw.try_cast(data_type)
        return F.when(raw.rlike(_DECIMAL) & (F.abs(number) != float("inf")), number)
    return raw.try_cast(data_type)


VALUES = "field_values"


def with_values(recs: DataFrame) -> DataFrame:
    """Add each record's field values once (unquoted empty fields are NULL).

    Checks and typed projections index this array instead of re-deriving a
    field from its raw token for every use, which keeps the generated code
    small.
    """
    if VALUES in recs.columns:
        return recs
    return recs.withColumn(VALUES, csv.values(F.col("tokens")))


def field_value(i: int) -> Column:
    """Field i of a record as a load reads it (needs :func:`with_values`)."""
    return F.get(F.col(VALUES), F.lit(i))


def declared_values(schema: T.StructType) -> list[Column]:
    """Typed columns bound by position (needs :func:`with_values`); '' is NULL for non-text columns."""
    out = []
    for i, f in enumerate(schema.fields):
        raw = field_value(i)
        if not isinstance(f.dataType, T.StringType):
            raw = F.when(raw != "", raw)
        out.append(parse_declared(raw, f.dataType).alias(f.name))
    return out


def _domain_found(schema: T.StructType, limits: dict[str, int], skip: Sequence[str]) -> list[Column]:
    """One optional violation struct per checked column (needs :func:`with_values`)."""
    found = []
    for i, f in enumerate(schema.fields):
        if f.name in skip:
            continue
        raw = field_value(i)
        if f.name in limits:
            bad, kind = F.length(raw) > limits[f.name], "too_long"
        elif isinstance(f.dataType, T.StringType):
            continue
        else:
            bad, kind = raw.isNotNull() & parse_declared(raw, f.dataType).isNull(), "bad_value"
        found.append(F.when(bad, F.struct(F.lit(f.name).alias("column_name"), F.lit(kind).alias("violation"))))
    return found


def _explode_found(frame: DataFrame, violations: Column) -> DataFrame:
    # Exploding drops records without violations; a separate filter on the
    # array would be pushed below this projection and evaluate every check
    # twice.
    flagged = frame.select("source_file", "line_no", violations.alias("_v"))
    return (flagged.select("source_file", "line_no", F.explode("_v").alias("v"))
            .select("source_file", "line_no", "v.column_name", "v.violation"))


def domain_violations(recs: DataFrame, schema: T.StructType, limits: dict[str, int],
                      skip: Sequence[str] = ()) -> DataFrame:
    """Fields that do not parse as their declared type, or exceed its length.

    NULL (unquoted empty) passes; '' (quoted empty) is text only.  ``skip`` names columns checked
    elsewhere (e.g. keys).
    """
    found = _domain_found(schema, limits, skip)
    if not found:
        return recs.sparkSession.createDataFrame([], VIOLATIONS)
    return _explode_found(with_values(recs), F.filter(F.array(*found), lambda v: v.isNotNull()))


def in_domain(schema: T.StructType, limits: dict[str, int]) -> Column:
    """Whether all fields of a record fit their declared types and lengths (needs :func:`with_values`)."""
    return F.forall(F.array(*_domain_found(schema, limits, ())), lambda v: v.isNull())


def line_violations(parsed: DataFrame, schema: T.StructType, limits: dict[str, int]) -> DataFrame:
    """Width and domain violations of every parsed line in one projection.

    ``parsed`` holds all data lines with ``_ok``, ``tokens`` and field
    values.  A line that does not parse or lacks one field per column is
    reported once as ``field_count`` (column NULL) and not checked further;
    other lines get their domain violations.
    """
    width_ok = F.col("_ok") & (F.size("tokens") == len(schema.fields))
    field_count = F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                                   F.lit("field_count").alias("violation")))
    domain = F.filter(F.array(*_domain_found(schema, limits, ())), lambda v: v.isNotNull())
    return _explode_found(parsed, F.when(width_ok, domain).otherwise(field_count))


def key_violations(keys: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Lines whose key is NULL or appears more than once (or already in the table).

    ``keys`` has ``source_file``, ``line_no``, ``key_text`` (NULL when the
    field is missing) and ``location_id`` (the parsed key).  Counting per key
    is a partial aggregate; only keys seen twice meet the lines again.
    """
    nulls = (keys.where(F.col("key_text").isNull())
             .select("source_file", "line_no", "location_id", F.lit("null_key").alias("violation")))
    ids = keys.where(F.col("location_id").isNotNull())
    counted = ids.groupBy("location_id").agg(F.count(F.lit(1)).alias("_n"))
    if existing is not None:
        held = existing.select("location_id").where(F.col("location_id").isNotNull()).distinct() \
            .select("location_id", F.lit(2).cast("bigint").alias("_n"))
        counted = counted.unionByName(held).groupBy("location_id").agg(F.sum("_n").alias("_n"))
    repeated = counted.where(F.col("_n") > 1).select("location_id")
    dups = (ids.join(repeated, "location_id", "left_semi")
            .select("source_file", "line_no", "location_id", F.lit("duplicate_key").alias("violation")))
    return nulls.unionByName(dups)


def reference_violations(recs: DataFrame, columns: dict[str, int], keys: DataFrame) -> DataFrame:
    """Non-NULL ids in the given field positions that ``keys.location_id`` lacks."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 F.when(field_value(i) != "", field_value(i)).try_cast("int").alias("id"))
        for name, i in columns.items()]))
    ids = with_values(recs).select("source_file", "line_no", stacked.alias("r")).select(
        "source_file", "line_no", "r.column_name", "r.id").where(F.col("id").isNotNull())
    known = broadcast_if_small(keys.select(F.col("location_id").alias("_key")))
    return (ids.join(known, F.col("id") == F.col("_key"), "left_anti")
            .select("source_file", "line_no", "column_name", F.lit("unknown_zone").alias("violation")))

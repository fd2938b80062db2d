"""Warehouse tables kept as Parquet folders, addressed by path.

Writes go through Spark's job commit: a write that fails leaves no rows, while one
that succeeds moves its files into the table one after another, so read a table
between loads.  Parquet has no transactions: check-then-write assumes one writer per
table at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql import types as T


#: Spark's conditions for a path that does not exist or holds no files.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_at(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None when there is none; other errors are raised."""
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolves the files now, so a missing table fails here
        return df
    except AnalysisException as error:
        if error.getCondition() not in NO_TABLE:
            raise
        return None


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` unless one exists; True if created."""
    if read_at(spark, path) is not None:
        return False
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return True


def _save(writer, path: str | None) -> None:
    if path is None:
        writer.save()
    else:
        writer.save(path)


def append(df: DataFrame, path: str | None, fmt: str = "parquet", **options) -> None:
    """Add rows, keeping what is there and removing no duplicates.

    ``fmt`` and ``options`` select another data source, e.g. ``fmt="jdbc"``
    with ``url``, ``dbtable`` and ``batchsize`` (then ``path`` is None).
    """
    _save(df.write.mode("append").format(fmt).options(**options), path)


def replace(df: DataFrame, path: str | None, fmt: str = "parquet", **options) -> None:
    """Replace the table's rows and schema with ``df``."""
    _save(df.write.mode("overwrite").format(fmt).options(**options), path)


def create_empty_like(df: DataFrame, path: str | None, fmt: str = "parquet", **options) -> None:
    """Replace the table with an empty one shaped like ``df``."""
    _save(df.limit(0).write.mode("overwrite").format(fmt).options(**options), path)


def append_counted(df: DataFrame, path: str | None, fmt: str = "parquet", **options) -> int:
    """Append rows and return how many were written, counted during the write itself."""
    written = Observation("rows_written")
    append(df.observe(written, F.count(F.lit(1)).alias("rows")), path, fmt, **options)
    return written.get["rows"]


def column_ddl(schema: T.StructType, lengths: dict[str, int] | None = None,
               fixed: dict[str, int] | None = None) -> str:
    """Column definitions for ``schema``; text columns with a length become VARCHAR(n) or CHAR(n)."""
    lengths, fixed = lengths or {}, fixed or {}
    cols = []
    for f in schema.fields:
        if f.name in fixed:
            sql_type = f"CHAR({fixed[f.name]})"
        elif f.name in lengths:
            sql_type = f"VARCHAR({lengths[f.name]})"
        else:
            sql_type = f.dataType.simpleString()
        cols.append(f"`{f.name}` {sql_type}")
    return ", ".join(cols)


def create_catalog_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                         lengths: dict[str, int] | None = None, fixed: dict[str, int] | None = None) -> None:
    """Register a Parquet table in the session catalog unless it exists.

    Declared text lengths are kept as VARCHAR/CHAR types, which Spark
    enforces when rows are inserted into the table.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({column_ddl(schema, lengths, fixed)}) "
              f"USING parquet LOCATION '{location}'")

"""Timestamp and calendar expressions used by trip reports and loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# Zoneless timestamp text accepted by loads: date and time to the second,
# or a bare date meaning midnight.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
# Timestamp text as schema discovery recognises it (date and time).
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD[ HH:MM:SS]`` to a zoneless timestamp, else NULL."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def format_month(c: Column) -> Column:
    """``yyyy-MM`` label of a date or timestamp."""
    return F.date_format(c, "yyyy-MM")


def day_bounds(day: str | dt.date) -> tuple[Column, Column]:
    """Half-open wall-clock bounds [day 00:00, next day 00:00) as literals."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    nxt = d + dt.timedelta(days=1)
    # Text literals cast to timestamp_ntz do not depend on any time zone.
    return (F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz"),
            F.lit(f"{nxt.isoformat()} 00:00:00").cast("timestamp_ntz"))


def months_frame(spark, start: str, end: str, name: str = "month"):
    """One row per ``yyyy-MM`` month from start to end, inclusive."""
    return spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(f"{start}-01")), F.to_date(F.lit(f"{end}-01")),
        F.expr("interval 1 month"))).alias("d")).select(format_month(F.col("d")).alias(name))

"""Joins against small dimension tables.

A dimension is broadcast only after a bounded check proves it small: the
check reads at most ``max_rows + 1`` rows.  A larger table is joined as is,
so Catalyst and adaptive execution pick a shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Zone-like dimension rows are at most a few KB (a key and three texts of at
# most 255 characters), so this many rows stays well under 200 MB.
DIMENSION_BROADCAST_ROWS = 50_000


def broadcast_if_small(dim: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when it holds at most ``max_rows`` rows."""
    if dim.isStreaming:
        return dim
    small = dim.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(dim) if small else dim


def zone_role(zones: DataFrame, prefix: str, columns=("borough", "zone")) -> DataFrame:
    """Zone columns renamed for one role, e.g. ``pu_`` or ``do_``."""
    return zones.select(F.col("location_id").alias(f"{prefix}location_key"),
                        *[F.col(c).alias(f"{prefix}{c}") for c in columns])

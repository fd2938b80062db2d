"""Column expressions for delimited trip messages.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on batch and streaming frames alike.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

from tripflow.schemas import MESSAGE_SEPARATOR

# Integer text as a lenient numeric cast reads it: sign, digits, and an
# optional fraction that is dropped (so '1.9' reads as 1).
_LENIENT_INT = r"^[+-]?[0-9]+(\.[0-9]*)?$"
# Plain decimal number text.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def utf8_text(c: Column | str) -> Column:
    """Bytes to text without validation; bad bytes are kept as they are."""
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")


def utf8_bytes(c: Column | str) -> Column:
    """Text to its UTF-8 bytes."""
    return F.col(c).cast("binary") if isinstance(c, str) else c.cast("binary")


def split_fields(text: Column, separator: str = MESSAGE_SEPARATOR) -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    return F.split(text, re.escape(separator), -1)


def field_at(fields: Column, index: int) -> Column:
    """0-based field access; NULL past the end instead of an error."""
    return F.get(fields, F.lit(index))


def field_bytes_at(text: Column, index: int, separator: str = MESSAGE_SEPARATOR) -> Column:
    """0-based field of undecoded text, keeping its exact bytes; NULL past the end.

    ``split`` decodes the text and replaces bytes that are not UTF-8, so two
    different bad byte sequences could look alike; ``substring_index`` cuts
    the raw bytes instead.  The field count comes from ``split``: decoding
    never adds or removes a separator.
    """
    count = F.size(split_fields(text, separator))
    inner = F.substring_index(F.substring_index(text, separator, index + 1), separator, -1)
    return F.when(count > index, inner)


def lenient_int(text: Column) -> Column:
    """Text to int the way a lenient cast reads it.

    Blanks are trimmed, a fraction is dropped ('1.9' -> 1), and anything
    else - '', 'x', or a value outside the int range - gives NULL.
    """
    t = F.trim(text)
    return F.when(t.rlike(_LENIENT_INT),
                  F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast(T.IntegerType()))


def lenient_float(text: Column) -> Column:
    """Text to float when it is a plain decimal number after trimming."""
    t = F.trim(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast(T.FloatType()))


def lenient_cast(text: Column, data_type: T.DataType) -> Column:
    """Decode one message field into the declared type of its column."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.IntegerType, T.ShortType, T.LongType)):
        return lenient_int(text).cast(data_type)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return lenient_float(text).cast(data_type)
    return text.try_cast(data_type)


def field_text(c: Column, data_type: T.DataType) -> Column:
    """Render a typed value as message text; NULL stays NULL here.

    Timestamps use ``YYYY-MM-DD HH:MM:SS``; numbers use Spark's plain
    decimal rendering; strings are unchanged.
    """
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        # Spark writes very large and very small numbers as 1.0E7 and 1.0E-7;
        # spell those out as plain decimals instead.
        size, text = F.abs(c), c.cast("string")
        large = F.regexp_replace(F.format_string("%.10f", c), r"\.?0+$", "")
        digits = F.regexp_replace(F.regexp_replace(text, r"E.*|[-.]", ""), "0+$", "")
        zeros = F.repeat(F.lit("0"), F.regexp_extract(text, r"E-([0-9]+)", 1).try_cast("int") - 1)
        small = F.concat(F.when(c < 0, "-0.").otherwise("0."), zeros, digits)
        return F.when(size >= 1e7, large).when((size < 1e-3) & (c != 0), small).otherwise(text)
    return c.cast("string")


def join_fields(fields: Sequence[Column], separator: str = MESSAGE_SEPARATOR) -> Column:
    """Join fields with the separator, writing NULL as an empty field.

    ``concat_ws`` alone would skip NULLs and shift every later field.
    """
    return F.concat_ws(separator, *[F.coalesce(f, F.lit("")) for f in fields])

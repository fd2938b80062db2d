"""CSV records as column expressions over raw text lines.

A line is split into raw tokens with one JVM regular expression, keeping
quotes so that callers can tell an unquoted empty field (missing) from a
quoted one (the empty string).  Rules: fields are separated by commas; a
field that starts with a double quote runs to the matching closing quote, and
``""`` inside it stands for one quote; any other field runs to the next
comma.  A line that does not follow these rules (e.g. an unclosed quote) does
not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Possessive repeats keep the matcher's stack flat however long a field is.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^",][^,]*+|)'
# Every field is preceded by one comma once a comma is put in front of the
# line, so each match is non-empty and no field is skipped.
_TOKEN = r"," + "(" + _FIELD + ")"
_RECORD = r"^(?:," + _FIELD + r")++$"


def _guarded(line: Column) -> Column:
    return F.concat(F.lit(","), line)


def _unquoted(line: Column) -> Column:
    return F.instr(line, '"') == 0


def parses(line: Column) -> Column:
    """True when the line is a well-formed CSV record (always, without quotes)."""
    return _unquoted(line) | _guarded(line).rlike(_RECORD)


def tokens(line: Column) -> Column:
    """Raw fields of a line, quotes kept (an empty line is one empty field).

    A line without quotes is split on commas directly; only lines with
    quotes take the slower regular expression.
    """
    return F.when(_unquoted(line), F.split(line, ",", -1)).otherwise(
        F.regexp_extract_all(_guarded(line), F.lit(_TOKEN), 1))


def unquote(token: Column) -> Column:
    """Field text: outer quotes removed and doubled quotes undone."""
    inner = F.regexp_replace(token.substr(F.lit(2), F.length(token) - 2), '""', '"')
    return F.when(token.startswith('"'), inner).otherwise(token)


def texts(raw: Column) -> Column:
    """Array of field texts; empty fields are '' whether quoted or not."""
    return F.transform(raw, unquote)


def value(token: Column) -> Column:
    """Field value as a bulk load reads it: unquoted empty is NULL, ``""`` is ''."""
    return F.when(token == "", F.lit(None).cast("string")).otherwise(unquote(token))


def values(raw: Column) -> Column:
    """Array of field values (NULL for unquoted empty fields)."""
    return F.transform(raw, value)

"""CSV records from landing lines: split, bind by position or by header, infer types.

Input frames have ``source_file``, ``line_no`` (1-based, line 1 the header)
and ``line``.  Binding by header keeps one projection for all files: each
file's header is joined to its lines (one small row per file), and a column
is the field at that name's position in the file's own header, so files
whose headers differ line up by name without a union per header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tripflow.functions import csv
from tripflow.functions.time import DATETIME_TEXT, parse_timestamp
from tripflow.operators.joins import broadcast_if_small

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Text that counts as a missing value in inferred scans, besides empty fields.
MISSING_TOKENS = ("NA",)


def parsed_lines(lines: DataFrame, with_values: bool = False) -> DataFrame:
    """Data lines (header excluded) with ``_ok`` (the line parses) and raw ``tokens``.

    ``with_values`` adds ``field_values`` (unquoted; unquoted empty is
    NULL).  Checkpoint the result when several checks read it: each then
    indexes stored arrays instead of splitting the line again.
    """
    data = (lines.where(F.col("line_no") > 1)
            .select("source_file", "line_no", "line", csv.parses(F.col("line")).alias("_ok"),
                    csv.tokens(F.col("line")).alias("tokens")))
    if with_values:
        data = data.withColumn("field_values", csv.values(F.col("tokens")))
    return data


def split_parsed(data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, unparsable)`` from :func:`parsed_lines` output."""
    good = data.where("_ok").drop("_ok", "line")
    bad = data.where(~F.col("_ok")).select("source_file", "line_no", "line")
    return good, bad


def records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Data lines (header excluded) split into raw tokens, and the lines that do not parse.

    Returns ``(records, unparsable)``; records carry ``tokens`` (quotes
    kept, see :mod:`tripflow.functions.csv`).
    """
    return split_parsed(parsed_lines(lines))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header field names."""
    return (lines.where(F.col("line_no") == 1)
            .select("source_file", csv.texts(csv.tokens(F.col("line"))).alias("header")))


def column_names(hdrs: DataFrame) -> list[str]:
    """Union of header names in first-seen order (files in name order)."""
    names: list[str] = []
    for row in hdrs.select("header").distinct().orderBy(F.col("header")).collect():
        for n in row.header:
            if n not in names:
                names.append(n)
    return names


def missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Empty, NULL or a missing-value token."""
    return text.isNull() | (text == "") | text.isin(list(tokens))


# What a text can be read as.  Texts combine with a bitwise AND: what is left fits them all.
LONG, NUMBER, DATETIME, NARROW = 1, 2, 4, 8
ANYTHING = LONG | NUMBER | DATETIME | NARROW


def type_mask(text: Column) -> Column:
    """The types a text fits; NULL when it is missing.

    ``NARROW`` is left out for integers that a double might not hold exactly.
    """
    whole = text.rlike(INTEGER_TEXT)
    narrow = F.when(~whole | (F.length(text) <= 15), NARROW).otherwise(0)
    fits = (F.when(whole & text.try_cast("bigint").isNotNull(), narrow + LONG + NUMBER)
            .when(text.rlike(DECIMAL_TEXT), narrow + NUMBER)
            .when(text.rlike(DATETIME_TEXT), DATETIME + NARROW).otherwise(0))
    return F.when(~missing(text), fits)


def detected_type(mask: int | None, timestamps: bool = False, empty: str = "string") -> str:
    """The type of a column whose texts combine to ``mask`` (None or ``ANYTHING``: it has no value)."""
    if mask is None or mask == ANYTHING:
        return empty
    if mask & LONG:
        return "bigint"
    if mask & NUMBER:
        return "double"
    return "timestamp" if timestamps and mask & DATETIME else "string"


def common_type(mask: int) -> str:
    """The type that holds, without loss, all columns whose masks combine to ``mask``.

    Like :func:`detected_type`, but integers too long for a double stay text
    where other values have a fraction.
    """
    exact = mask & LONG or mask & NARROW
    return detected_type(mask, timestamps=True) if exact else "string"


def named_texts(recs: DataFrame, lines: DataFrame, names: Sequence[str],
                keep: Sequence[str] = ()) -> DataFrame:
    """One text column per name (missing values NULL), bound by each file's header.

    Each file's header positions are resolved once in the small header table
    (broadcast), so every column is an array lookup plus unquoting of that
    one field, all in generated code; the generated code stays small however
    many columns there are.
    """
    positions = headers(lines).select(
        "source_file", *[(F.array_position("header", F.lit(n)) - 1).cast("int").alias(f"_p{i}")
                         for i, n in enumerate(names)])
    joined = recs.join(broadcast_if_small(positions), "source_file")

    def present(i: int) -> Column:
        text = csv.unquote(F.get(F.col("tokens"), F.col(f"_p{i}")))
        return F.when(~missing(text), text)
    return joined.select(*keep, *[present(i).alias(n) for i, n in enumerate(names)])


def type_masks(texts: DataFrame, names: Sequence[str]) -> dict[str, int | None]:
    """Types that all values of each column fit (None: no value), in one aggregate over :func:`named_texts`."""
    if not names:
        return {}
    masks = texts.select(F.transform(F.array(*names), type_mask).alias("masks"))
    return dict(zip(names, masks.agg(*[F.bit_and(F.get("masks", F.lit(i))).alias(f"m{i}") for i in range(len(names))]).first()))


def typed(text: Column, type_name: str) -> Column:
    """Text to the detected type; missing values are NULL."""
    t = F.when(~missing(text), text)
    if type_name == "bigint":
        return t.try_cast("bigint")
    if type_name == "double":
        return t.try_cast("double")
    if type_name in ("timestamp", "timestamp_ntz"):
        return parse_timestamp(t)
    return t


def typed_columns(types: dict[str, str], timestamp_columns: Sequence[str] = ()) -> list[Column]:
    """One typed column per :func:`named_texts` column; ``timestamp_columns`` are parsed as timestamps."""
    return [typed(F.col(n), "timestamp" if n in timestamp_columns else t).alias(n)
            for n, t in types.items()]


def schema_discovery(lines: DataFrame) -> DataFrame:
    """Per file and header position: column name and detected type.

    A line becomes one array of type masks, which a partial aggregate combines
    by position, so the shuffle carries one row per task and file.
    """
    recs, _bad = records(lines)
    hdr = headers(lines)
    width = hdr.agg(F.max(F.size("header"))).first()[0] or 0
    masks = (recs.select("source_file", F.transform("tokens", lambda t: type_mask(csv.unquote(t))).alias("masks"))
             .groupBy("source_file").agg(F.array(*[F.bit_and(F.get("masks", F.lit(i))) for i in range(width)]).alias("masks")))
    mask = F.get("masks", F.col("position"))
    detected = (F.when(mask.isNull(), "string").when(mask.bitwiseAND(F.lit(LONG)) > 0, "bigint")
                .when(mask.bitwiseAND(F.lit(NUMBER)) > 0, "double")
                .when(mask.bitwiseAND(F.lit(DATETIME)) > 0, "timestamp").otherwise("string"))
    return (hdr.select("source_file", F.posexplode("header").alias("position", "column_name"))
            .join(masks, "source_file", "left")
            .select("source_file", F.col("position").cast("int"), "column_name", detected.alias("data_type")))

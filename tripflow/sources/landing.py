"""Landing files: list them and read their lines with exact line numbers.

Text files are read in parallel splits.  Each line gets its 1-based position
in its file, exact however the file is split: rows are tagged with their file,
the start of their split and a per-partition increasing id; a small
per-split table (row count and first id) gives each split's offset in its
file by a running sum, and the offset plus the id's distance from the
split's first id is the line's position.  Only that per-split table is
shuffled to number the lines.  File names are also resolved
once per split in that table, not once per line.  The tagged lines are stored
once, and both the counts and the result come from the stored rows, so numbers
cannot differ between two reads that split the files in another way.

A compressed file can only be read by one task, however long it is, so its lines
are spread over all tasks before they are stored.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"

LINES = T.StructType([T.StructField("source_file", T.StringType()),
                      T.StructField("line_no", T.LongType()),
                      T.StructField("line", T.StringType())])
FILES = T.StructType([T.StructField("source_file", T.StringType()),
                      T.StructField("length", T.LongType())])

# The per-split offset table is broadcast when it has at most this many rows
# (about 40 bytes each).
SPLIT_BROADCAST_ROWS = 2_000_000

#: Endings of compressed files that cannot be read in splits.
UNSPLIT = (".gz", ".deflate", ".snappy", ".lz4", ".zst")
#: Lines of such a file that stay together when they are spread over tasks.
BLOCK_LINES = 10_000


def _root_path(root: str) -> str:
    return re.sub(_SCHEME, "", root).rstrip("/")


def relative_path(path: Column, root: str) -> Column:
    """A file path relative to ``root`` (scheme and authority ignored).

    File paths from Spark are URIs, so escapes such as ``%20`` are undone
    first; a literal ``+`` is protected from the form-style decoding.
    """
    base = _root_path(root) + "/"
    bare = F.regexp_replace(path, _SCHEME, "")
    plain = F.url_decode(F.replace(bare, F.lit("+"), F.lit("%2B")))
    return F.when(plain.startswith(base), plain.substr(F.lit(len(base) + 1), F.lit(1 << 30))).otherwise(plain)


def _globs(root: str, patterns: Sequence[str] | str) -> list[str]:
    if isinstance(patterns, str):
        patterns = [patterns]
    return [f"{root.rstrip('/')}/{p}" for p in patterns]


def _matching(spark: SparkSession, globs: list[str]) -> list[str]:
    """The globs that match at least one file (listing only, nothing is read)."""
    try:
        spark.read.format("binaryFile").load(globs)
        return globs
    except AnalysisException:
        pass
    found = []
    for g in globs:
        try:
            spark.read.format("binaryFile").load(g)
            found.append(g)
        except AnalysisException:
            pass
    return found


def list_files(spark: SparkSession, root: str, patterns: Sequence[str] | str) -> DataFrame:
    """Files matching the glob patterns below ``root``: relative name and byte length.

    File contents are not read: only the listing is.
    """
    globs = _matching(spark, _globs(root, patterns))
    if not globs:
        return spark.createDataFrame([], FILES)
    df = spark.read.format("binaryFile").load(globs)
    return df.select(relative_path(F.col("path"), root).alias("source_file"), "length")


def read_lines(spark: SparkSession, root: str, patterns: Sequence[str] | str) -> DataFrame:
    """Every line of the matching files as ``(source_file, line_no, line)``.

    ``line_no`` is 1-based and exact.  Compressed files (e.g. ``.gz``) are
    decompressed once, into the checkpoint folder.  Patterns without a match
    are skipped.
    """
    globs = _matching(spark, _globs(root, patterns))
    if not globs:
        return spark.createDataFrame([], LINES)
    raw = spark.read.text(globs)
    tagged = raw.select(F.col("value").alias("line"),
                        F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_rid"))
    files = raw.inputFiles()
    if any(file.endswith(UNSPLIT) for file in files):
        tagged = tagged.repartition(F.floor(F.col("_rid") / BLOCK_LINES))
    tagged = tagged.checkpoint()
    splits = (tagged.groupBy("_file", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                            relative_path(F.col("_file"), root).alias("source_file")).checkpoint()
    # Splits number at most files + scan partitions, both known from planning
    # alone (the scheduler holds that task list anyway); no data is read here.
    bound = len(files) + raw.rdd.getNumPartitions()
    if bound <= SPLIT_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    return (tagged.join(offsets, ["_file", "_block"])
            .select("source_file",
                    (F.col("_before") + F.col("_rid") - F.col("_first") + 1).alias("line_no"),
                    "line"))


SHAPES = T.StructType([T.StructField("source_file", T.StringType()),
                       T.StructField("first_line", T.StringType()),
                       T.StructField("line_count", T.LongType())])


def file_shapes(spark: SparkSession, root: str, patterns: Sequence[str] | str) -> DataFrame:
    """Per matching file: its first line and its number of lines, in one pass.

    Lines are counted per input split and the first line of each split is
    kept, so only one small row per split is shuffled; the file's first line
    is the first line of its split that starts at byte 0.
    """
    globs = _matching(spark, _globs(root, patterns))
    if not globs:
        return spark.createDataFrame([], SHAPES)
    raw = spark.read.text(globs).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_rid"))
    splits = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                F.min_by("line", "_rid").alias("_first"))
    return (splits.groupBy("_file")
            .agg(F.min_by("_first", "_block").alias("first_line"), F.sum("_n").alias("line_count"))
            .select(relative_path(F.col("_file"), root).alias("source_file"), "first_line", "line_count"))

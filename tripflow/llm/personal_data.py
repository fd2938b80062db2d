"""Find personal data: fixed patterns, and candidates that boosted trees judge.

Four patterns (e-mail and IP addresses, card and phone numbers) always count.
Beyond them, generators with high recall propose credentials, phone numbers
without a country code, social security and account numbers, names people give
for themselves and street addresses.  Proposals that a cue word or their own
form marks always count.  For the others, gradient-boosted trees over a span's
format and context score the proposals, and a threshold for each kind decides.
Trees and thresholds come from all proposals.  Accepted proposals that overlap
become one span.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .blocks import text_blocks

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = "A-Za-z0-9._%+-"
_EMAIL = rf"[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: A match can only begin where a run of its first characters does, or where
#: the last match ended; looking nowhere else keeps long runs linear.
_EMAIL_RUN, _EMAIL_HERE = re.compile(rf"(?<![{_LOCAL}]){_EMAIL}"), re.compile(_EMAIL)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Proposed spans.  Secrets are an assigned value with its name, and any long run of letters
#: that holds a digit.  The first group, if any, is the span.  Possessive repeats from the
#: start of a run keep the search linear in texts of any length, and patterns that begin
#: with a character, not with a look behind it, skip quickly to where they can match.
_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}+")
_PROPOSALS = [
    ("secret", re.compile(r"(?<![A-Za-z0-9_])[A-Za-z_]{2,}+ ?[=:] ?\"?[A-Za-z0-9+/_-]{8,}+\"?")),
    ("secret", re.compile(r"(?i)(?<![a-z0-9])(?:password|passwd|secret|token|api_?key)\"? ?[=:] ?\"?[!#-~]{8,}(?<![.,;:)])\"?")),
    ("secret", _RUN),
    ("phone", re.compile(r"[(0-9](?<![0-9+.-][(0-9])(?:(?<=\()[0-9]{2,4}\) ?|(?<=[0-9])[0-9]{2}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9]|[.-][0-9])")),
    ("id", re.compile(r"[0-8](?<![0-9-][0-8])[0-9]{2}(?<!000)(?<!666)-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9]|-[0-9])")),
    ("account", re.compile(r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")),
    ("account", re.compile(r"[0-9](?<![0-9.,-][0-9])[0-9]{1,5}+(?:[ -][0-9]{2,6}+(?![0-9])){2,}+")),
    ("name", re.compile(r"ame(?<![A-Za-z][Nn]ame)(?<=[Nn]ame)(?:(?<=[Mm]y name) is|:) ([A-Z][a-z]+(?:[ -][A-Z][a-z]+){0,3})")),
    ("address", re.compile(r"[0-9](?<![0-9.,][0-9])[0-9]{0,4} (?:[A-Z][a-z]+ ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct)\b")),
]
_DIGIT = re.compile("[0-9]")
_NAME_PART = re.compile(r"[A-Za-z_]++\"? ?[=:] ?\"?")
#: Words right before a value that mark it.  Kinds without an entry are marked by their form.
_CUES = {
    "secret": re.compile(r"(?i)(password|passwd|secret|token|api_?key)\"? ?[=:] ?\"?$"),
    "phone": re.compile(r"(?i)\b(phone|telephone|tel|call|mobile|cell|fax)\b[^0-9]{0,8}$"),
    "account": re.compile(r"(?i)\b(account|acct|iban|routing|sort code)\b[^0-9]{0,8}$"),
}
_KEY_PREFIX = "AKIA"
_CONTEXT = 24

FEATURES = ["kind_number", "length", "digits", "upper", "lower", "entropy", "hex", "changes", "groups",
            "context_letters", "context_digits"]
JUDGED_KINDS = ["secret", "phone", "account"]
MIN_PRECISION = 0.98
#: Steps between 0 and 1 at which a threshold may lie.
SCORE_LEVELS = 10_000


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers: every second digit from the right counts double."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while found := (at and _EMAIL_HERE.match(text, at)) or _EMAIL_RUN.search(text, at):
        yield found.span()
        at = found.end()


def _is_byte(digits: str) -> bool:
    return len(digits) <= 3 and int(digits or "0") <= 255


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """The spans that always count, by kind and then by start."""
    spans = []
    if "@" in text:
        spans += [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_byte(part.lstrip("0")) for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def _value(kind: str, span: str) -> str:
    """A span without an assigned name and quotes."""
    named = kind == "secret" and _NAME_PART.match(span)
    return (span[named.end():] if named else span).rstrip('"') or span


def _has_account_checksum(value: str) -> bool:
    """The checksum of international account numbers: letters count from 10, the first four characters come last."""
    plain = value.replace(" ", "")
    return plain[:2].isalpha() and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _is_marked(kind: str, text: str, start: int, end: int) -> bool:
    """Whether a cue word or the span's own form shows that it is personal data."""
    if kind not in _CUES:
        return True
    span = text[start:end]
    value = _value(kind, span)
    if (kind == "secret" and value.startswith(_KEY_PREFIX) or kind == "phone" and value.startswith("(")
            or kind == "account" and _has_account_checksum(value)):
        return True
    at = start + span.rindex(value)
    return bool(_CUES[kind].search(text[max(0, at - _CONTEXT):at]))


def _features(kind: str, text: str, start: int, end: int) -> list[float]:
    """The values of ``FEATURES``; shares are taken of the length.

    An assigned name and quotes are left out of the measured text: the name
    gives the training label, so it must not be visible here.
    """
    value = _value(kind, text[start:end])
    size = len(value)
    kinds = ["0" if c.isdigit() else "a" if c.isalpha() else "-" for c in value]
    around = text[max(0, start - _CONTEXT):start] + text[end:end + _CONTEXT]
    return [float(v) for v in (
        JUDGED_KINDS.index(kind) if kind in JUDGED_KINDS else -1, size, kinds.count("0") / size, sum(map(str.isupper, value)) / size, sum(map(str.islower, value)) / size,
        -sum(n / size * math.log2(n / size) for n in Counter(value).values()), sum(c in "0123456789abcdefABCDEF" for c in value) / size,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / size, len(re.findall("[0-9]+", value)),
        sum(map(str.isalpha, around)), sum(map(str.isdigit, around)))]


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: certain spans and proposals.

    ``found`` holds (kind, start, end); ``proposed`` also ``features`` and
    ``marked``, whether a cue word or its form marks the span.  Proposals
    never overlap certain spans.  Positions count characters, end exclusive.
    Null and empty texts give empty arrays.
    """
    span = "kind: string, start: int, end: int"
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, found array<struct<{span}>>, "
              f"proposed array<struct<{span}, marked: boolean, features: array<double>>>")
    found_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    proposed_type = pa.list_(pa.struct([*found_type.value_type, ("marked", pa.bool_()), ("features", pa.list_(pa.float64()))]))

    def propose(text: str, certain: list[tuple[str, int, int]]) -> Iterator[dict]:
        taken = sorted((start, end) for _, start, end in certain)
        starts, ends = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
        for kind, pattern in _PROPOSALS:
            for match in pattern.finditer(text):
                start, end = match.span(pattern.groups)
                if pattern is _RUN and not _DIGIT.search(text, start, end):
                    continue
                before = bisect_left(starts, end)
                if not before or ends[before - 1] <= start:
                    yield {"kind": kind, "start": start, "end": end, "marked": _is_marked(kind, text, start, end),
                           "features": _features(kind, text, start, end)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                part = batch.slice(block.first, len(block))
                found, proposed = [], []
                for text in part.column(1).to_pylist():
                    spans = pattern_spans(text or "")
                    found.append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
                    proposed.append(list(propose(text or "", spans)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, found_type), pa.array(proposed, proposed_type)],
                                                 [id_col, "found", "proposed"])

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _one_per_span(spans: DataFrame, id_col: str) -> DataFrame:
    """The proposals of all documents, one row each, with the features as a vector."""
    exploded = spans.select(id_col, F.explode("proposed").alias("span")).select(id_col, "span.*")
    return exploded.select("*", *(F.col("features")[i].alias(name) for i, name in enumerate(FEATURES))).drop("features")


def fit_judge(spans: DataFrame, id_col: str = "doc_id") -> tuple[PipelineModel, dict[str, float]] | None:
    """Trees that tell personal data from other spans by form, and a threshold for each kind.

    Cue words and telling forms provide the labels; cue words are not features, so
    the trees also recognise spans that nothing marks.  All proposals of the judged
    kinds take part.  Those with equal features are counted, not repeated, and
    marked and other ones of each kind weigh the same in all, so that rare ones are
    learned too.  For the thresholds, each half of the proposals is scored by trees
    that were fitted to the other half; a kind's threshold lies just below the lowest
    score from which on ``MIN_PRECISION`` of its proposals are marked.  Kinds that do
    not hold both classes, or reach that precision nowhere, have no threshold.
    Returns None when no kind has one, or when a half lacks a class.
    """
    pool = (_one_per_span(spans, id_col).filter(F.col("kind").isin(JUDGED_KINDS))
            .groupBy("kind", F.col("marked").cast("double").alias("label"), *FEATURES).agg(F.count("*").alias("size"))
            .withColumn("half", F.pmod(F.xxhash64(*FEATURES), F.lit(2))).checkpoint())
    sizes = {(row.kind, row.label): row.total for row in pool.groupBy("kind", "label").agg(F.sum("size").alias("total")).collect()}
    sizes = {(kind, label): size for (kind, label), size in sizes.items() if (kind, 1 - label) in sizes}
    if not sizes:
        return None
    each = sum(sizes.values()) / len(sizes)
    balance = F.coalesce(*(F.when((F.col("kind") == kind) & (F.col("label") == label), each / size) for (kind, label), size in sorted(sizes.items())))
    pool = pool.withColumn("weight", F.col("size") * balance).filter("weight IS NOT NULL")
    if pool.select("half", "label").distinct().count() < 4:
        return None
    # Leaves of some weight keep the trees from learning single unmarked credentials by heart.
    trees = GBTClassifier(maxIter=10, maxDepth=3, seed=7, labelCol="label", featuresCol="vector", weightCol="weight", minWeightFractionPerNode=0.01)
    judge = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="vector"), trees])
    scored = reduce(DataFrame.unionByName, (
        judge.fit(pool.filter(F.col("half") != half)).transform(pool.filter(F.col("half") == half))
        .select("kind", "label", "size", vector_to_array("probability")[1].alias("score")) for half in (0, 1)))
    # At most SCORE_LEVELS + 1 rows per kind, however many proposals there are.
    levels = (scored.groupBy("kind", F.floor(F.col("score") * SCORE_LEVELS).alias("level"))
              .agg(F.min("score").alias("lowest"), F.max("score").alias("highest"), F.sum("size").alias("size"),
                   F.sum(F.col("size") * F.col("label")).alias("marked")).toPandas().sort_values("level", ascending=False))
    thresholds = {}
    for kind, rows in levels.groupby("kind"):
        precise = rows.marked.cumsum() / rows["size"].cumsum() >= MIN_PRECISION
        accepted = rows.lowest[precise & (rows.lowest > 0.5)]
        if len(accepted):
            below = rows.highest[rows.highest < accepted.min()]
            thresholds[kind] = max(0.5, float(accepted.min() + below.max()) / 2 if len(below) else 0.5)
    return (judge.fit(pool), thresholds) if thresholds else None


def personal_data(spans: DataFrame, judge: tuple[PipelineModel, dict[str, float]] | None, id_col: str = "doc_id") -> DataFrame:
    """One row per document of ``spans``: certain spans and all accepted ones.

    ``found`` stays as it is; ``spans`` adds the accepted proposals, ordered by
    start: marked ones and, given a judge, those it accepts.  Accepted proposals
    that overlap become one span, under the kind of the longest and then the
    earliest.  Ids must be unique.
    """
    accepted = _one_per_span(spans, id_col)
    if judge is None:
        accepted = accepted.filter("marked")
    else:
        model, thresholds = judge
        enough = reduce(lambda rest, kind: F.when(F.col("kind") == kind, thresholds[kind]).otherwise(rest), thresholds, F.lit(2.0))
        accepted = model.transform(accepted).filter(F.col("marked") | (vector_to_array("probability")[1] >= enough))
    in_order = Window.partitionBy("id").orderBy("start", "end", "kind")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    merged = (accepted.select(F.col(id_col).alias("id"), "kind", "start", "end")
              .withColumn("is_new", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
              .withColumn("number", F.sum("is_new").over(in_order))
              .groupBy("id", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                           F.max_by("kind", F.struct(F.expr("end - start"), F.expr("-start"), "kind")).alias("kind")))
    chosen = merged.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("chosen"))
    chosen = chosen.select(F.col("id").alias("_accepted_id"), F.transform(
        "chosen", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("_chosen"))
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    return (spans.join(chosen, F.col(id_col) == F.col("_accepted_id"), "left")
            .select(id_col, "found", F.concat("found", F.coalesce("_chosen", none)).alias("spans")))


def _without_spans(text: str, spans: list[dict]) -> str:
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] >= at:
            parts += [text[at:span["start"]], "<", span["kind"], ">"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


@F.arrow_udf(StringType())
def _redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([text if text is None or not found else _without_spans(text, found)
                     for text, found in zip(texts.to_pylist(), spans.to_pylist())], pa.string())


def redact(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace every span in a document's text by its kind in angle brackets.

    ``spans`` is the result of ``personal_data``.  Overlapping spans are
    replaced once, under the kind of the first.  Other columns stay; a document
    without spans, or with a null text, is unchanged.
    """
    found = spans.filter(F.size("spans") > 0).select(F.col(id_col).alias("_span_id"), F.col("spans").alias("_spans"))
    joined = docs.join(found, F.col(id_col) == F.col("_span_id"), "left")
    return joined.withColumn(text_col, _redacted(text_col, "_spans")).select(docs.columns)

"""Mix document sources to target weights by repeating or leaving out documents.

Each source gets a mean repetition rate that brings it to its weight.  A hash
of the seed and the document's id picks a quantile of the Poisson distribution
with that mean, and the document appears that many times.  Counts thus depend
on no other document, and running the job again gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .blocks import free_name

#: More sources than this are joined with a shuffle instead of a broadcast.
MAX_BROADCAST_SOURCES = 10_000


def flattened_weights(docs: DataFrame, exponent: float = 0.5, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """A weight per source: its characters to a power, so that small sources gain.

    Columns ``source``, ``chars`` and ``weight``.  Documents without a source
    form one source; null texts have no characters.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(F.coalesce(F.length(text_col), F.lit(0))).alias("chars"))
    return sizes.withColumn("weight", F.pow(F.col("chars").cast("double"), F.lit(exponent)))


def repetition_rates(weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """Mean repetitions per source so that the mixture has ``epochs`` times all characters.

    Adds ``rate`` and ``cdf``, the Poisson distribution function from 0 on up
    to where its tail cannot be told from nothing.
    """
    total = weights.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    wanted = F.lit(epochs * (total["chars"] or 0) / (total["weight"] or 1.0)) * F.col("weight")
    rate = F.when(F.col("chars") > 0, wanted / F.col("chars")).otherwise(F.lit(0.0))
    top = (F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    start = F.struct((-F.col("rate")).alias("log_p"), F.array(F.exp(-F.col("rate"))).alias("cdf"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log("rate") - F.log(k)
        return F.struct(log_p.alias("log_p"), F.concat(state["cdf"], F.array(F.element_at(state["cdf"], -1) + F.exp(log_p))).alias("cdf"))

    cdf = F.when(F.col("rate") > 0, F.aggregate(F.sequence(F.lit(1), top), start, step, lambda state: state["cdf"]))
    return (weights.withColumn("rate", rate)
            .withColumn("cdf", F.coalesce(cdf, F.array(F.lit(1.0)))).select("source", "chars", "weight", "rate", "cdf"))


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 0, id_col: str = "doc_id",
                source_col: str = "source") -> DataFrame:
    """Repeat every document by its drawn count and shuffle the result globally.

    ``weights`` has one row per source with ``source``, ``chars`` and
    ``weight``.  Returns the columns of ``docs`` and ``copy``, from 1 (``copy_``
    where ``docs`` has a column of that name).  A source
    without a row in ``weights`` is left out.  Documents with equal ids draw
    the same count.  Copies are dealt to partitions, and ordered within them,
    by a hash of id, copy and seed, so no source or group of copies stays together.
    """
    rates = repetition_rates(weights.checkpoint(), epochs).select(F.col("source").alias("_mix_source"), F.col("cdf").alias("_mix_cdf"))
    rates = broadcast_if_small(rates, MAX_BROADCAST_SOURCES)
    quantile = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11)) / F.lit(float(1 << 53))
    copy = free_name(docs.columns, "copy")
    count = F.size(F.filter("_mix_cdf", lambda c: c <= quantile))
    deal = F.xxhash64(F.lit(seed), F.col(id_col), F.col(copy), F.lit("deal"))
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.col(copy), F.lit("place"))
    return (docs.join(rates, F.col(source_col).eqNullSafe(F.col("_mix_source")))
            .withColumn("_mix_count", count).filter(F.col("_mix_count") > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("_mix_count"))))
            .drop("_mix_source", "_mix_cdf", "_mix_count")
            .repartition(deal).sortWithinPartitions(place))

"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate.  A hash of the document and the seed
gives a uniform number, which the inverse of the source's Poisson distribution
turns into the document's number of copies; all copies are then shuffled over
the whole output.  The same seed and rows always give the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.frames import saved, saved_side

#: Largest mean of one draw.  A higher rate is the sum of several draws, so that no source needs a long table.
MOST_MEAN = 16.0


def source_rates(docs: DataFrame, exponent: float = 0.5, weights: dict[str, float] | None = None) -> DataFrame:
    """Characters and mean repetition rate of each source: ``source, chars, rate``.

    The target share of a source is ``weights[source]`` if given (sources not
    named get none), else ``chars ** exponent``; exponent 1 keeps the corpus as
    it is and 0 makes all sources equal.  Rates keep the expected number of
    characters at the input's.  A null source is a source of its own; a source
    without any text has rate 0.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("chars"))
    if weights is None:
        share = F.when(F.col("chars") > 0, F.pow("chars", F.lit(exponent))).otherwise(0.0)
    else:
        share = F.lit(0.0)
        for source, weight in weights.items():
            share = F.when(F.col("source") == source, float(weight)).otherwise(share)
        share = F.when(F.col("chars") > 0, share).otherwise(0.0)
    sizes = saved(sizes.withColumn("share", share), "source_sizes")
    all_chars, all_shares = sizes.agg(F.sum("chars"), F.sum("share")).first()
    scale = all_chars / all_shares if all_shares else 0.0
    return sizes.select("source", "chars", F.when(F.col("share") > 0, scale * F.col("share") / F.col("chars")).otherwise(0.0).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2, ... for ``mean``, up to a negligible tail."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")
    first = F.exp(-mean)
    start = F.struct(first.alias("chance"), F.array(first).alias("upto"))

    def step(state, k):
        chance = state["chance"] * mean / k
        return F.struct(chance.alias("chance"), F.concat(state["upto"], F.array(F.element_at(state["upto"], -1) + chance)).alias("upto"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step)["upto"]


def mix_sources(docs: DataFrame, seed: int = 0, exponent: float = 0.5, weights: dict[str, float] | None = None) -> DataFrame:
    """The columns of ``docs``, then ``rate`` and ``copy``, of all copies that :func:`mixed_copies` makes.

    Input columns of the added names are replaced.
    """
    return mixed_copies(docs.drop("rate", "copy"), seed, exponent, weights).select("doc.*", "rate", "copy")


def mixed_copies(docs: DataFrame, seed: int = 0, exponent: float = 0.5, weights: dict[str, float] | None = None) -> DataFrame:
    """Repeat documents so that sources reach their target weights, and shuffle all copies.

    Returns each copy's row as ``doc``, with ``rate`` and ``copy`` (from 1).  A document may get no copy;
    documents without text take part with their source's rate.  Repeated rows
    with one id and text get equal numbers of copies.  An empty table gives an
    empty one.
    """
    draws = F.ceil(F.col("rate") / MOST_MEAN).cast("int")
    rates = source_rates(docs, exponent, weights).where("rate > 0").withColumn("_draws", draws)
    rates = rates.select(F.col("source").alias("_source"), "rate", "_draws", _cumulative(F.col("rate") / F.col("_draws")).alias("_upto"))

    def drawn(draw: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_row", draw), 11) + 0.5) / float(1 << 53)
        return F.size(F.filter("_upto", lambda upto: upto < uniform))

    dealt = (
        docs.select(F.struct("*").alias("doc"), "source", F.xxhash64("doc_id", "text").alias("_row"))
        .join(saved_side(rates, "source_rates"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), lambda n, draw: n + drawn(draw)))
        .where("_copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("_place", F.xxhash64(F.lit(seed + 1), "_row", "copy"))
    )
    shuffled = dealt.repartition(F.col("_place")).sortWithinPartitions("_place")
    return shuffled.select("doc", "rate", "copy")

"""Mixing sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

LARGEST_MEAN = 8.0  # larger means are split into draws whose distribution fits the table below
TABLE_SIZE = 56  # a draw of mean 8 exceeds it with a chance below 2 ** -60

BROADCAST_BYTES = 32 * 2**20  # larger tables of sources are joined by a shuffle


def poisson_table(mean: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... as an array."""
    first = F.exp(-mean)
    start = F.struct(first.alias("chance"), F.array(first).alias("table"))

    def extend(state: Column, k: Column) -> Column:
        chance = state["chance"] * mean / k
        total = F.element_at(state["table"], -1) + chance
        return F.struct(chance.alias("chance"), F.concat(state["table"], F.array(total)).alias("table"))

    steps = F.transform(F.sequence(F.lit(1), F.lit(TABLE_SIZE)), lambda k: k.cast("double"))
    return F.aggregate(steps, start, extend, lambda state: state["table"])


def repeat_rates(
    docs: DataFrame, by: str, weights: Mapping[str, float] | None, exponent: float
) -> DataFrame:
    """One row per source: how often each of its documents should appear on average.

    Marked for broadcast if the sources' names and tables are measured to be small.
    """
    sizes = docs.groupBy(F.col(by).alias("origin")).agg(F.count("*").alias("size"))
    if weights is None:
        weight = F.pow(F.col("size").cast("double"), F.lit(exponent))
    else:
        pairs = [F.lit(x) for pair in weights.items() for x in pair]
        weight = F.coalesce(F.create_map(*pairs)[F.col("origin")], F.lit(0.0)) if pairs else F.lit(0.0)
    sizes = sizes.withColumn("weight", weight.cast("double"))
    name_bytes = F.coalesce(F.octet_length(F.col("origin").cast("string")), F.lit(0))
    totals = sizes.agg(
        F.sum("size").alias("all"), F.sum("weight").alias("weights"),
        F.sum(name_bytes + 8 * (TABLE_SIZE + 8)).alias("bytes")).first()
    share = F.col("weight") / F.lit(totals["weights"] or 1.0)
    rates = sizes.select("origin", (share * F.lit(totals["all"] or 0) / F.col("size")).alias("rate"))
    return rates.hint("broadcast") if (totals["bytes"] or 0) <= BROADCAST_BYTES else rates


def mix_sources(
    docs: DataFrame,
    by: str = "source",
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares, then shuffle.

    A document of a source with target rate r appears n times, n drawn from a Poisson
    distribution with mean r by inverting a hash of the document and the seed: the same input
    gives the same output, however it is partitioned. Shares follow ``weights`` (a source that
    it lacks gets none), or else the source's size to the power ``exponent``; the expected total
    is the number of documents. A null source is a source of its own without a named weight.
    Returns the columns of ``docs``; equal rows are drawn alike.
    """
    rates = repeat_rates(docs, by, weights, exponent)
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN))
    rates = rates.withColumn("draws", draws).withColumn("table", poisson_table(F.col("rate") / draws))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    identity = F.xxhash64("doc.doc_id", "doc.text")

    def draw(number: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(identity, number, F.lit(seed)), 11) / F.lit(2.0**53)
        return F.size(F.filter("table", lambda below: below <= chance))

    times = F.aggregate(F.sequence(F.lit(1), F.col("draws").cast("int")), F.lit(0), lambda n, i: n + draw(i))
    return (
        packed.join(rates, F.col(f"doc.`{by}`").eqNullSafe(F.col("origin")))
        .select("doc", times.alias("times"))
        .where("times > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), "times")).alias("copy"))
        .withColumn("place", F.xxhash64(identity, "copy", F.lit(seed + 1)))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("doc.*")
    )

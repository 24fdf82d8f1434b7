"""Mix sources to target shares by repeating each document a Poisson number of times."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.session import checkpoint_root

# The rates of this many sources may be sent to every executor (some 100 bytes each).
BROADCAST_SOURCES = 50_000
# Largest mean of one draw: a greater rate is the sum of several draws.
DRAW_MEAN = 8.0
# Values after which a draw with that mean has less than 2^-53 of its probability left.
DRAW_VALUES = 45


def repetition_rates(docs: DataFrame, targets: dict[str, float] | None = None,
                     source_column: str = "source", text_column: str = "text") -> DataFrame:
    """(source, rate): how often each source's documents repeat so that its characters make up its target share.

    The mix is as long as the input. Without ``targets`` all sources get equal
    shares; otherwise sources that are not named get none. A null source is a
    source of its own; one without any text has rate 0.
    """
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(
        F.sum(F.coalesce(F.length(text_column), F.lit(0))).alias("size"))
    checkpoint_root(docs.sparkSession)
    weight = F.lit(1.0)
    if targets is not None:
        weight = F.coalesce(F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])[F.col("source")]
                            if targets else F.lit(None), F.lit(0.0)).cast("double")
    sizes = sizes.select("source", "size", F.when(F.col("size") > 0, weight).otherwise(0.0).alias("weight"))
    sizes = sizes.checkpoint()
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.try_divide(F.col("weight") * float(total["size"] or 0), F.col("size") * float(total["weight"] or 0))
    return sizes.select("source", F.coalesce(share, F.lit(0.0)).alias("rate"))


def poisson_draws(rate: Column) -> tuple[Column, Column]:
    """How many draws make up a Poisson number of mean ``rate``, and the cumulative distribution of one.

    Rates over 8 are the sum of several draws with equal shares of the rate.
    """
    draws = F.greatest(F.ceil(rate / DRAW_MEAN).cast("int"), F.lit(1))
    mean = rate / draws
    factors = F.array(*[F.lit(1.0 / math.factorial(k)) for k in range(DRAW_VALUES)])
    start = F.struct(F.exp(-mean).alias("power"), F.lit(0.0).alias("below"),
                     F.array().cast("array<double>").alias("all"))

    def add(so_far, factor):
        below = so_far["below"] + so_far["power"] * factor
        return F.struct((so_far["power"] * mean).alias("power"), below.alias("below"),
                        F.concat(so_far["all"], F.array(below)).alias("all"))

    return draws, F.aggregate(factors, start, add, lambda so_far: so_far["all"])


def poisson_count(draws: Column, below: Column, *keys: Column, seed: int = 0) -> Column:
    """A Poisson number that the keys and the seed fix, by inverting the distribution.

    A hash of the keys gives a number between 0 and 1 for each draw; the draw
    is how many values of the cumulative distribution lie below it.
    """
    def chance(draw):
        return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), draw, *keys), 11) + 0.5) / 2.0**53

    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0),
                       lambda count, draw: count + F.size(F.filter(below, lambda value: value < chance(draw))))


def mix_sources(docs: DataFrame, targets: dict[str, float] | None = None, seed: int = 0,
                id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """``docs`` repeated so that sources reach their target shares, in a random order.

    Every document appears a Poisson number of times with its source's rate as
    the mean, so no source has to be counted out or sorted; ``copy`` numbers
    the appearances from 1. The same seed gives the same mix. Rows that are
    equal in id and text are repeated equally. A column named copy is replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("copy")
    rates = repetition_rates(docs, targets, source_column, text_column)
    draws, below = poisson_draws(F.col("rate"))
    rates = rates.select(F.col("source").alias("_source"), "rate", draws.alias("_draws"), below.alias("_below")).where(
        "rate > 0").drop("rate").checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    joined = docs.join(rates, docs[source_column].eqNullSafe(F.col("_source")))
    times = poisson_count(F.col("_draws"), F.col("_below"), F.col(id_column), F.col(text_column), seed=seed)
    copies = joined.withColumn("_copies", times).where("_copies > 0").select(
        *docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), F.col("copy"), F.col(id_column), F.col(text_column))
    mixed = copies.withColumn("_place", place)
    return mixed.repartition("_place").sortWithinPartitions("_place").drop("_place")

"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate: the rows it should give to the mix
over the rows it has. A document appears as often as a Poisson variable with
that mean says, drawn by inverting the distribution at a hash of the document,
so the same seed always gives the same mix and no task needs to know another's
rows. A high rate is split into several draws with small means, whose sum has
the same distribution.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEAN_PER_DRAW = 8
DRAWS_PER_ROW = 1000


def poisson_steps(mean: float) -> list[float]:
    """Cumulative Poisson probabilities of 0, 1, 2, ... until they reach 1 in double precision."""
    if mean <= 0:
        return []
    k = np.arange(int(mean + 12 * math.sqrt(mean) + 24))
    log_factorial = np.concatenate(([0.0], np.cumsum(np.log(k[1:]))))
    return np.cumsum(np.exp(k * math.log(mean) - mean - log_factorial)).tolist()


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, *,
                rows: int | None = None, seed: int = 1, broadcast_sources: int = 100_000) -> DataFrame:
    """Repeat or leave out documents so that each source's share follows ``weights``, in random order.

    ``weights`` maps sources to relative weights (any scale; a source without
    one gives nothing); None weighs all sources alike. ``rows`` is the expected
    size of the mix, by default the number of documents. NULL is a source of
    its own. Returns the input's columns and ``copy``, a number from 1 that
    tells the copies of a document apart (with gaps where a source repeats its
    documents more than eight times; an input column of that name is replaced).
    Other input columns may not start with ``_mix_``. Equal rows share their
    draws. The rates are a table of one row per source, which is sent to every
    executor if there are at most ``broadcast_sources``, and joined otherwise.
    """
    if weights and min(weights.values()) < 0:
        raise ValueError("weights must not be negative")
    spark = documents.sparkSession
    sizes = documents.groupBy(F.col("source").alias("_mix_source")).agg(F.count("*").alias("_mix_n"))
    if weights is None:
        sizes = sizes.withColumn("_mix_weight", F.lit(1.0))
    else:
        wanted = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "_mix_name string, _mix_weight double")
        sizes = sizes.join(wanted, F.col("_mix_source").eqNullSafe(F.col("_mix_name"))).drop("_mix_name")
    sizes = sizes.where("_mix_weight > 0")
    whole = sizes.agg(F.count("*").alias("sources"), F.sum("_mix_weight").alias("weight"),
                      F.max(F.col("_mix_weight") / F.col("_mix_n")).alias("highest")).first()
    total = documents.count() if rows is None else rows
    unit = total / whole.weight if whole.sources else 0.0

    @F.pandas_udf("array<double>")
    def steps(means: pd.Series) -> pd.Series:
        return means.map(poisson_steps)

    rate = F.col("_mix_weight") / F.col("_mix_n") * F.lit(unit)
    rates = (sizes.withColumn("_mix_draws", F.greatest(F.ceil(rate / MEAN_PER_DRAW), F.lit(1)))
             .select("_mix_source", "_mix_draws", steps(rate / F.col("_mix_draws")).alias("_mix_steps")))
    if whole.sources <= broadcast_sources:
        rates = F.broadcast(rates)
    drawn = documents.drop("copy").join(rates, F.col("source").eqNullSafe(F.col("_mix_source")))

    identity = [F.col(c) for c in ("doc_id", "text")]
    first, last = F.lit(1), F.col("_mix_draws")
    if (whole.highest or 0) * unit > MEAN_PER_DRAW * DRAWS_PER_ROW:
        # Documents repeated very often are dealt to several tasks before they are.
        drawn = (drawn.withColumn("_mix_first", F.explode(F.sequence(first, last, F.lit(DRAWS_PER_ROW))))
                 .repartition(F.xxhash64(*identity, "_mix_first")))
        first, last = F.col("_mix_first"), F.least(last, F.col("_mix_first") + DRAWS_PER_ROW - 1)
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity, "_mix_draw"), 11) / float(1 << 53)
    most = len(poisson_steps(MEAN_PER_DRAW))
    repeated = (drawn.withColumn("_mix_draw", F.explode(F.sequence(first, last)))
                .withColumn("_mix_at", uniform)
                .withColumn("_mix_n", F.size(F.filter("_mix_steps", lambda step: step <= F.col("_mix_at"))))
                .where("_mix_n > 0")
                .withColumn("_mix_before", (F.col("_mix_draw") - 1) * most)
                .withColumn("copy", F.explode(F.sequence(F.col("_mix_before") + 1, F.col("_mix_before") + F.col("_mix_n"))))
                .withColumn("_mix_order", F.xxhash64(F.lit(~seed), *identity, "copy")))
    # A hash deals the rows to random tasks and orders them there: a full shuffle that reads its input once.
    return (repeated.repartition("_mix_order").sortWithinPartitions("_mix_order")
            .select(*(F.col(f"`{c}`") for c in documents.columns if c != "copy"), "copy"))

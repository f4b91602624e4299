"""Mix data sources using weights that change over the course of training.

A source's schedule gives its weight at evenly spaced knots from the start of training to the end,
with linear interpolation between them. Its integral sets the source's share of all words, and its
cumulative integral (the demand) how many are due at each point. A source's documents are ordered
by a seeded hash, repeated each epoch, and scheduled by inverting the demand at their word offset.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import flag
from tallyhouse.llm.words import word_count
from tallyhouse.operators.joins import join_on, join_dimension
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.sources.scratch import materialize

_DRAW_COLUMNS = ("epoch", "words", "progress", "position")


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan that specifies which documents are drawn and when.

    ``plan`` has one row per draw, plus a row with null draw columns for each unsampled document. A
    draw has its ``epoch``, the number of ``words`` taken, its scheduled training ``progress`` from
    0 to 1, and its ``position``: the cumulative word demand of all sources at that point. Each row
    also has the ``document`` key, its ``size`` in words, its row count (``copies``), and its
    ``source`` with ``source_size`` and ``target``.
    """

    documents: DataFrame
    plan: DataFrame

    def stream(self) -> DataFrame:
        """Return the documents joined to their draws, range-partitioned and sorted by position."""
        draws = materialize(
            self.plan.dropna(subset=["epoch"]).select("document", *_DRAW_COLUMNS)
        )
        return (
            self.documents.drop(*_DRAW_COLUMNS)
            .select(_document_key().alias("document"), F.struct("*").alias("row"))
            .join(draws, "document")
            .select("row.*", *_DRAW_COLUMNS)
            .orderBy("position", "source", "doc_id")
        )


def mix_sources(
    documents: DataFrame,
    schedules: DataFrame,
    sample_ratio: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixturePlan:
    """Plan a training stream of ``sample_ratio`` times the total word count of ``documents``.

    ``schedules`` has one row per ``source`` with an array of ``weights``; all arrays must have the
    same length, at least 2. Each source is capped at ``max_epochs`` times its size, and any
    shortfall is redistributed to the others by weight. A source's last draw is truncated to its
    remaining word budget. The plan is deterministic for a given input and ``seed``.

    A null source is treated like any other. Sources without a schedule or weight, and null or blank
    texts, are never drawn. Duplicate rows all count and are drawn together. IDs may be null.
    """
    num_knots = _count_knots(schedules)
    unique_docs = materialize(
        documents.select(
            _document_key().alias("document"), word_count("text").alias("size")
        )
        .groupBy("document", "size")
        .agg(F.count("*").alias("copies"))
        .select("*", "document.source")
        .withColumn("volume", F.col("size") * F.col("copies"))
        .withColumn("lot", F.xxhash64(F.lit(seed), "document"))
    )
    source_sizes = unique_docs.groupBy("source").agg(
        F.sum("volume").alias("source_size")
    )
    weights = schedules.select("source", F.col("weights").cast("array<double>"))
    sources = _with_targets(
        join_on(source_sizes, weights, ["source"], "left"),
        num_knots,
        sample_ratio,
        max_epochs,
    )
    total_rates = sources.select(
        *[F.sum(F.col("rates")[knot]) for knot in range(num_knots)]
    ).first()
    # Round so that floating-point summation order does not affect the positions.
    total_rates = F.array(*[F.lit(round(rate or 0.0, 3)) for rate in total_rates])

    ordered_docs = with_running_totals(
        unique_docs, ["source"], ["lot", "document"], {"upto": F.col("volume")}
    )
    # Wrap the join key in a struct to make the join null-safe.
    ordered_docs, sources = (
        df.withColumn("of", F.struct("source")) for df in (ordered_docs, sources)
    )
    ordered_docs = join_dimension(ordered_docs, sources.drop("source"), ["of"])
    epochs = F.sequence(F.lit(0), F.lit(math.ceil(max_epochs) - 1))
    draw_epoch = F.explode_outer(
        F.filter(epochs, lambda epoch: _words_taken(epoch) > 0)
    )
    draws = _schedule_draws(
        ordered_docs.withColumn("epoch", draw_epoch), total_rates, num_knots
    )
    metadata_columns = "document", "size", "copies", "source", "source_size", "target"
    return MixturePlan(documents, draws.select(*metadata_columns, *_DRAW_COLUMNS))


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate IDs."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text"))


def _count_knots(schedules: DataFrame) -> int:
    is_valid = F.forall("weights", lambda weight: (weight >= 0) & (weight < math.inf))
    lengths = (
        schedules.select(F.when(is_valid, F.size("weights")).otherwise(0))
        .distinct()
        .take(2)
    )
    if len(lengths) > 1 or any(length < 2 for (length,) in lengths):
        raise ValueError(
            "schedules need equally many finite weights, at least 2 and none negative"
        )
    return lengths[0][0] if lengths else 2


def _with_targets(
    sources: DataFrame, num_knots: int, sample_ratio: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` word count and ``rates``, its weights scaled to integrate to it.

    Uses water-filling: each target is a common scale times the source's weight, capped at its
    limit. Sources saturate in order of limit / weight, and the scale is the maximum required at
    any of those breakpoints.
    """
    weight = F.coalesce(
        _cumulative_demand(F.col("weights"), num_knots)[num_knots - 1], F.lit(0.0)
    )
    limit = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0.0)
    sources = materialize(sources.withColumns({"weight": weight, "limit": limit}))
    total_words, total_limit = sources.select(
        F.sum("source_size"), F.sum("limit")
    ).first()
    uncapped_totals = with_running_totals(
        sources.filter(F.col("weight") > 0),
        [],
        [F.try_divide("limit", "weight").desc(), "source"],
        {"open_weight": F.col("weight"), "open_limit": F.col("limit")},
    )
    remaining_budget = sample_ratio * (total_words or 0) - (
        (total_limit or 0) - F.col("open_limit")
    )
    scale = (
        uncapped_totals.select(F.max(remaining_budget / F.col("open_weight"))).first()[
            0
        ]
        or 0.0
    )
    target = F.least("limit", scale * F.col("weight"))
    rates = F.transform(
        "weights", lambda knot_weight: F.try_divide(knot_weight * target, "weight")
    )
    return materialize(
        sources.select(
            "source", "source_size", target.alias("target"), rates.alias("rates")
        )
    )


def _cumulative_demand(rates: Column, num_knots: int) -> Column:
    """Integrate a schedule up to each knot, using the trapezoidal rule with unit spacing."""
    integrals = [F.lit(0.0)]
    for knot in range(1, num_knots):
        integrals.append(integrals[-1] + (rates[knot - 1] + rates[knot]) / 2)
    return F.array(*integrals)


def _words_before(epoch: Column) -> Column:
    return epoch * F.col("source_size") + F.col("upto") - F.col("volume")


def _words_taken(epoch: Column) -> Column:
    remaining_words = F.round("target").cast("long") - _words_before(epoch)
    return F.least("size", F.floor(remaining_words / F.col("copies")))


def _schedule_draws(draws: DataFrame, total_rates: Column, num_knots: int) -> DataFrame:
    """Schedule each draw where its source's piecewise quadratic demand reaches the draw's midpoint.

    The ``piece`` column is the segment between two knots; ``part`` is the fraction (0 to 1) into it.
    """
    epoch, midpoint, rates, segment, fraction = map(
        F.col, ["epoch", "middle", "rates", "piece", "part"]
    )
    demand = _cumulative_demand(rates, num_knots)
    raw_midpoint = _words_before(epoch) + F.col("words") * F.col("copies") / 2
    knots_passed = [flag(demand[knot] < midpoint) for knot in range(1, num_knots - 1)]
    remainder = midpoint - demand[segment]
    rate = rates[segment]
    slope = rates[segment + 1] - rates[segment]
    sqrt_discriminant = F.sqrt(
        F.greatest(rate * rate + 2 * slope * remainder, F.lit(0.0))
    )
    segment_demand = fraction * (
        total_rates[segment]
        + fraction * (total_rates[segment + 1] - total_rates[segment]) / 2
    )
    return (
        draws.withColumn("words", F.when(epoch.isNotNull(), _words_taken(epoch)))
        .withColumn(
            "middle",
            F.when(epoch.isNotNull(), F.least(raw_midpoint, demand[num_knots - 1])),
        )
        .withColumn("piece", sum(knots_passed, F.lit(0)))
        .withColumn("part", F.try_divide(2 * remainder, rate + sqrt_discriminant))
        .withColumn("progress", (segment + fraction) / (num_knots - 1))
        .withColumn(
            "position",
            _cumulative_demand(total_rates, num_knots)[segment] + segment_demand,
        )
    )

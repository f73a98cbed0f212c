"""Mixing sources to target weights that change over the course of training.

A source's schedule is a list of weights at evenly spaced times from the start of training to its
end, linearly interpolated. Its integral is the source's overall weight, and its cumulative
integral determines how many words the source should have contributed by each time. Inverting that
curve assigns a time to each use of a document. The cumulative demand of all sources at that time
is the position of that use in the mix.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.arrays import prefix_scan
from tillmart.llm.columns import deterministic_uniform, split_words
from tillmart.llm.documents import broadcast_join_if_small, row_key, attach_document
from tillmart.operators.ordered import GroupOrder
from tillmart.operators.rows import evaluate_once
from tillmart.session import materialize_as_files


def _deterministic_sum(values: Column) -> Column:
    """Sum doubles as decimals so that the result does not depend on task completion order."""
    return F.coalesce(F.sum(values.cast("decimal(38,15)")).cast("double"), F.lit(0.0))


def _cumulative_integrals(weights: Column) -> Column:
    """Integrate a schedule up to each point, using the trapezoidal rule with unit time steps."""
    areas = F.transform(
        weights,
        lambda weight, i: F.coalesce((F.get(weights, i - 1) + weight) / 2, F.lit(0.0)),
    )
    return prefix_scan(areas, operator.add)


def _time_at_area(area: Column, weights: Column, integrals: Column) -> Column:
    """Return the time at which a schedule's cumulative integral reaches `area`."""
    i = (
        F.least(F.size(F.filter(integrals, lambda x: x < area)), F.size(weights) - 1)
        - 1
    )
    residual = area - integrals[i]
    weight = weights[i]
    slope = weights[i + 1] - weights[i]
    return i + 2 * residual / (
        weight + F.sqrt(F.greatest(weight**2 + 2 * slope * residual, F.lit(0.0)))
    )


def _area_at(time: Column, weights: Column, integrals: Column) -> Column:
    """Return a schedule's cumulative integral at `time`. The inverse of `_time_at_area`."""
    i = F.least(F.floor(time).cast("int"), F.size(weights) - 2)
    elapsed = time - i
    slope = weights[i + 1] - weights[i]
    return integrals[i] + elapsed * (weights[i] + slope * elapsed / 2)


def _solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of `weight` that fill `budget`, capping each source at `capacity`."""
    weighted = sources.filter(F.col("weight") > 0)
    level = 0.0
    while True:
        is_capped = F.col("capacity") <= level * F.col("weight")
        capped_words, uncapped_weight = weighted.agg(
            _deterministic_sum(F.when(is_capped, F.col("capacity"))),
            _deterministic_sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or (budget - capped_words) / uncapped_weight <= level:
            return level
        level = (budget - capped_words) / uncapped_weight


@dataclass(frozen=True)
class Curriculum:
    """A data mix of `share` times the total word count, with up to `max_epochs` uses per document.

    `schedules` has one row per `source`, which may be null, with its `weights`. All weight arrays
    must have the same length (at least two) and no negative values. Sources without a schedule are
    excluded. A source's shortfall is redistributed to the others in proportion to their weights.
    """

    schedules: DataFrame
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def plan(self, documents: DataFrame) -> DataFrame:
        """Return the sampling plan: one row per input row, ordered by first use, unused rows last.

        The columns are `doc_id`, its `size` in words, its source's `source_size` and `target`, the
        words `taken` from it, and the `positions` of its uses as word offsets in the mix. Documents
        are never truncated; those with null text or no words have size 0 and are not used. A null
        source forms its own group, duplicate rows count as separate documents, and position ties
        are broken by `doc_id`. Other columns are ignored, and empty input returns no rows.
        """
        words_taken = (F.col("size") * F.size("positions")).alias("taken")
        return (
            self._place(documents)
            .orderBy(F.get("positions", 0).asc_nulls_last(), "key")
            .select(
                "key.doc_id", "size", "source_size", "target", words_taken, "positions"
            )
        )

    def arrange(self, documents: DataFrame) -> DataFrame:
        """Return the mix in training order: one row per use in the `plan`, with all columns."""
        uses = self._place(documents).select(
            "key", F.explode("positions").alias("position")
        )
        with_documents = attach_document(uses, documents, row_key("text", "source"))
        return with_documents.orderBy("position", "key").select("document.*")

    def _place(self, documents: DataFrame) -> DataFrame:
        doc_sizes = materialize_as_files(
            documents.select(
                row_key("text", "source"),
                F.struct("source").alias("source"),
                F.size(split_words(F.col("text"))).cast("long").alias("size"),
            ).withColumn("draw", deterministic_uniform(self.seed, "key"))
        )
        sources = self._targets(doc_sizes)
        order = GroupOrder.of(doc_sizes, ["source"], ["draw", "key"])
        ordered = order.with_totals_before(doc_sizes, before=F.col("size"))
        offsets = self._with_offsets(
            broadcast_join_if_small(ordered, sources, ["source"], "inner")
        )

        rates = self._total_rates(sources)
        curves = {
            "integrals": _cumulative_integrals(F.col("weights")),
            "demand": _cumulative_integrals(rates),
        }

        def get_scheduled_time(offset: Column) -> Column:
            target_fraction = (offset + F.col("size") / 2) / F.col("target")
            area = target_fraction * F.element_at("integrals", -1)
            return _time_at_area(area, F.col("weights"), F.col("integrals"))

        positions = F.transform(
            F.transform("offsets", get_scheduled_time),
            lambda time: F.floor(_area_at(time, rates, F.col("demand"))),
        )
        return evaluate_once(offsets, curves).select(
            "key", "size", "source_size", "target", positions.alias("positions")
        )

    def _targets(self, doc_sizes: DataFrame) -> DataFrame:
        """Return each `source` with its `source_size`, `weights`, mean `weight` and `target`."""
        weights = F.col("weights").cast("array<double>")
        is_valid = F.forall(
            weights, lambda weight: F.coalesce(weight >= 0, F.lit(False))
        )
        lengths = self.schedules.select(
            F.when(is_valid, F.size(weights)).otherwise(0)
        ).distinct()
        lengths = [length for (length,) in lengths.limit(2).collect()]
        if len(lengths) > 1 or min(lengths, default=2) < 2:
            raise ValueError(
                "schedules need equally many weights, two at least and none negative"
            )

        schedules = self.schedules.select(F.struct("source").alias("source"), weights)
        mean = F.element_at(_cumulative_integrals(F.col("weights")), -1) / (
            F.size("weights") - 1
        )
        sources = materialize_as_files(
            doc_sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .join(schedules, "source", "left")
            .withColumn("weight", F.coalesce(mean, F.lit(0.0)))
            .withColumn("capacity", self.max_epochs * F.col("source_size"))
        )
        (total_words,) = sources.agg(F.sum("source_size")).first()
        level = _solve_water_filling(sources, self.share * (total_words or 0))
        return sources.withColumn(
            "target", F.least(level * F.col("weight"), "capacity")
        )

    @staticmethod
    def _total_rates(sources: DataFrame) -> Column:
        """Return the combined schedule of all sources, in words per unit of time."""
        scale = F.try_divide("target", F.col("weight") * (F.size("weights") - 1))
        points = sources.select("*", F.posexplode("weights").alias("point", "rate"))
        totals = (
            points.groupBy("point")
            .agg(_deterministic_sum(scale * F.col("rate")))
            .collect()
        )
        return F.lit([rate for _, rate in sorted(totals)] or [0.0, 0.0])

    @staticmethod
    def _with_offsets(ordered: DataFrame) -> DataFrame:
        """Add `offsets`: for each use of a document, its word offset within its source's output.

        Each source is repeated for as many full epochs as its target allows, followed by a partial
        epoch of the leading documents that fit. One best-fit document is then added if it brings
        the total closer to the target.
        """
        size = F.col("size")
        before = F.col("before")
        source_size = F.col("source_size")
        epochs = F.coalesce(F.floor(F.try_divide("target", source_size)), F.lit(0))
        remainder = F.col("target") - epochs * source_size
        fits = before + size <= remainder

        ordered = materialize_as_files(ordered)
        overflow = ordered.filter(~fits & (size > 0))
        cutoffs = overflow.filter(before <= remainder).select(
            "source", before.alias("filled")
        )
        gap = remainder - F.col("filled")
        best_fits = (
            broadcast_join_if_small(overflow, cutoffs, ["source"], "inner")
            .filter(size < 2 * gap)
            .groupBy("source", "filled")
            .agg(F.min_by(before, F.struct(F.abs(size - gap), before)).alias("closer"))
        )

        full_starts = F.array_repeat(before, epochs.cast("int"))
        partial_start = F.when(fits, before).when(
            before == F.col("closer"), F.col("filled")
        )
        starts = F.filter(
            F.array_append(full_starts, partial_start),
            lambda x: x.isNotNull() & (size > 0),
        )
        offsets = F.transform(starts, lambda start, epoch: epoch * source_size + start)
        return broadcast_join_if_small(
            ordered, best_fits, ["source"], "left"
        ).withColumn("offsets", offsets)

"""As-of join: match each event to the history version in effect at its timestamp.

Versions may overlap, so they are first split into disjoint intervals, each mapped to the version
that takes precedence. An event matches at most one interval and is never duplicated or dropped.
Keys with few versions use a range join. For hot keys with many versions, that would compare every
event with every interval, so each distinct event timestamp is resolved once and equi-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.operators.history import VERSION_ORDER
from tillmart.operators.joins import fits_broadcast, lookup_join, clear_partitioning
from tillmart.operators.ordered import GroupOrder
from tillmart.operators.rows import union_all
from tillmart.session import materialize

MAX_ARRAY_VERSIONS = 128

# Intervals for this many versions take about 10 MB, Spark's default broadcast threshold.
_SMALL_HISTORY = 50_000

# Sentinel values for a null `valid_from` and a null `valid_to`.
_MIN_TIMESTAMP = "-99999-01-01"
_MAX_TIMESTAMP = "+99999-01-01"


class AsOfLookup:
    """Point-in-time lookup of `history` versions for `events`, by `key` and `time_col`.

    `time_col` must have the same type as the history's validity bounds. `max_array_versions`
    selects between two exact join strategies and never affects the result.
    """

    def __init__(
        self,
        events: DataFrame,
        history: DataFrame,
        key: str,
        time_col: str,
        values: Sequence[str],
        max_array_versions: int = MAX_ARRAY_VERSIONS,
    ):
        self.key = key
        self.at = time_col
        self.busy_keys = None
        time_type = history.schema["valid_from"].dataType
        intervals = history.select(
            F.col(key).alias("owner"),
            F.coalesce("valid_from", F.lit(_MIN_TIMESTAMP).cast(time_type)).alias(
                "since"
            ),
            F.coalesce("valid_to", F.lit(_MAX_TIMESTAMP).cast(time_type)).alias(
                "until"
            ),
            F.struct(*VERSION_ORDER, *values).alias("version"),
        ).filter(F.col("since") < F.col("until"))

        version_counts = intervals.groupBy("owner").count()
        total_versions, max_versions_per_key = version_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        self.is_large = (total_versions or 0) > _SMALL_HISTORY
        if (max_versions_per_key or 0) <= max_array_versions:
            self.periods = _build_disjoint_intervals(intervals)
            return
        hot_keys = version_counts.filter(F.col("count") > max_array_versions)
        hot_keys = materialize(hot_keys.select("owner", F.lit(True).alias("is_busy")))
        if fits_broadcast(hot_keys):
            hot_keys = F.broadcast(hot_keys)
        event_times = lookup_join(
            events.select(key, time_col).toDF("owner", "moment"),
            hot_keys,
            ["owner"],
            "semi",
        )
        self.busy_keys = hot_keys.withColumnRenamed("owner", key)
        self.periods = union_all(
            _build_disjoint_intervals(
                lookup_join(intervals, hot_keys, ["owner"], "anti")
            ),
            _resolve_versions_at_timestamps(
                lookup_join(intervals, hot_keys, ["owner"], "semi"),
                event_times.distinct(),
            ),
        )

    def attach(self, events: DataFrame, output_col: str) -> DataFrame:
        """Add a struct `output_col` with the `record_id` and `values` of each event's version.

        `events` must be the events this lookup was built for. The struct is null if the event
        time is null or no version covers it.
        """
        interval = F.col("period")
        event_time = F.col(self.at)
        time_condition = (interval.since <= event_time) & (event_time < interval.until)
        if self.busy_keys is not None:
            events = lookup_join(events, self.busy_keys, [self.key])
            is_hot_key = F.col("is_busy")
            time_condition = interval.moment.eqNullSafe(
                F.when(is_hot_key, event_time)
            ) & (is_hot_key | time_condition)
        intervals = self.periods.select(F.struct("*").alias("period"))
        if self.is_large:
            # A shuffle hash join streams the events; a sort-merge join would sort and spill them.
            intervals = intervals.hint("shuffle_hash")
        joined = clear_partitioning(events, [self.key]).join(
            intervals, (interval.owner == F.col(self.key)) & time_condition, "left"
        )
        return (
            clear_partitioning(joined, [self.key])
            .withColumn(output_col, interval.version)
            .drop("period", "is_busy")
        )


def _build_disjoint_intervals(intervals: DataFrame) -> DataFrame:
    """Build disjoint intervals for keys whose versions are known to fit in one small array."""

    def get_version_at(timestamp: Column) -> Column:
        covering = F.filter(
            "spans",
            lambda interval: (interval.since <= timestamp)
            & (timestamp < interval.until),
        )
        return F.array_max(covering.version)

    disjoint_intervals = F.transform(
        "bounds",
        lambda timestamp, index: F.struct(
            "owner",
            timestamp.alias("since"),
            F.get("bounds", index + 1).alias("until"),
            get_version_at(timestamp).alias("version"),
        ),
    )
    return (
        intervals.groupBy("owner")
        .agg(F.collect_list(F.struct("since", "until", "version")).alias("spans"))
        .withColumn("bounds", F.array_sort(F.array_union("spans.since", "spans.until")))
        .select(F.inline(disjoint_intervals))
        .filter(F.isnotnull("version"))
    )


def _resolve_versions_at_timestamps(
    intervals: DataFrame, event_times: DataFrame
) -> DataFrame:
    """Resolve each covered `moment` to its `version`, using O(n log n) rows for any overlap.

    Interval bounds are indexed chronologically, and each event takes the index of the last bound
    at or before it. The indices also rank overlapping versions: the later start takes precedence.
    """
    record_id = F.col("version.record_id").alias("record_id")
    timeline = materialize(
        union_all(
            intervals.select(
                "owner", F.col("since").alias("moment"), record_id, "version"
            ),
            intervals.select("owner", F.col("until").alias("moment"), record_id),
            event_times,
        ).withColumn("is_event", F.isnull("record_id"))
    )
    is_bound = ~F.col("is_event")
    order = GroupOrder.of(timeline, ["owner"], ["moment", "is_event", "record_id"])
    timeline = materialize(
        order.with_totals_before(timeline, number=is_bound.cast("int"))
    )

    bounds = timeline.filter(is_bound)
    ranges = bounds.groupBy("owner", "record_id").agg(
        F.min("number").alias("first"), F.max("number").alias("end")
    )
    events = timeline.filter("is_event and number > 0").select(
        "owner", "moment", (F.col("number") - 1).alias("number")
    )
    matches = _find_latest_covering_range(
        events.select("owner", "number").distinct(), materialize(ranges)
    )
    version_starts = bounds.select("owner", F.col("number").alias("first"), "version")
    matches = lookup_join(matches, version_starts, ["owner", "first"], "inner")
    resolved = lookup_join(events, matches, ["owner", "number"], "inner")
    return resolved.select("owner", "moment", "version")


def _find_latest_covering_range(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each covered `number`, find the max `first` of the ranges [first, end) containing it.

    As in a segment tree, indices are grouped into cells of size 1, 2, 4, ... At each size, a range
    maps to the outermost cells it fully covers. A point takes the max over the cells containing it.
    """
    (max_length,) = ranges.agg(F.max(F.col("end") - F.col("first"))).first()
    cell_sizes = F.explode(
        F.lit([2**power for power in range(max_length.bit_length())])
    )
    first_cell = F.expr("(first + size - 1) div size")
    last_cell = F.expr("end div size - 1")
    max_start_per_cell = (
        ranges.withColumn("size", cell_sizes)
        .filter(first_cell <= last_cell)
        .withColumn("cell", F.explode(F.array(first_cell, last_cell)))
        .groupBy("owner", "size", "cell")
        .agg(F.max("first").alias("first"))
    )
    point_cells = points.withColumn("size", cell_sizes).withColumn(
        "cell", F.expr("number div size")
    )
    return (
        lookup_join(point_cells, max_start_per_cell, ["owner", "size", "cell"], "inner")
        .groupBy("owner", "number")
        .agg(F.max("first").alias("first"))
    )

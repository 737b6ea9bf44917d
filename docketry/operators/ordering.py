"""Window functions and ordered string aggregation for groups that may be too large for one task.

A window partitioned by key sends each group to a single task. ``Ordering`` range-partitions large groups into
slices at sampled boundaries and evaluates the window per slice. Values needed from the group's other slices come
from a summary with one row per slice. Sampling affects only the partitioning, never the result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    equal_null,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from docketry.functions.literals import JSON_OPTIONS, array_literal
from docketry.operators.skew import HotKeys, fingerprint

SAMPLE_ROWS_PER_SLICE = 16

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice and then merged."""

    # Computes the partial result within the row's own slice.
    within: Callable[[WindowSpec], Column]
    # Aggregates a slice into a summary value, given the sort key.
    summary: Callable[[Column], Column]
    # Computes the value carried into a slice from the summaries of the group's other slices.
    carry: Callable[[Column, WindowSpec], Column]
    # Merges the ``within`` and ``carry`` values. The carry is null for groups that were not split.
    combine: Callable[[Column, Column], Column] = coalesce


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within each group."""
    return WindowMeasure(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda _: F.count("*"),
        carry=lambda slice_count, window: F.sum(slice_count).over(
            _preceding_frame(window)
        ),
        combine=lambda local_number, offset: local_number + coalesce(offset, lit(0)),
    )


def group_size() -> WindowMeasure:
    """Return a measure for the row count of each group."""
    return WindowMeasure(
        within=lambda window: F.count("*").over(_unbounded_frame(window)),
        summary=lambda _: F.count("*"),
        carry=lambda slice_count, window: F.sum(slice_count).over(
            _unbounded_frame(window)
        ),
        combine=lambda slice_count, total_count: coalesce(total_count, slice_count),
    )


def previous_row(*columns: Column | str) -> WindowMeasure:
    """Return a lag measure: the previous row's columns as a struct, or null for a group's first row."""
    value = struct(*columns)
    return WindowMeasure(
        within=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        carry=lambda last_value, window: lag(last_value).over(window),
    )


def next_row(*columns: Column | str) -> WindowMeasure:
    """Return a lead measure: the next row's columns as a struct, or null for a group's last row."""
    value = struct(*columns)
    return WindowMeasure(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda first_value, window: lead(first_value).over(window),
    )


def last_non_null(value: Column) -> WindowMeasure:
    """Return a forward-fill measure for as-of joins: the last non-null ``value`` at or before the current row."""
    return WindowMeasure(
        within=lambda window: last(value, True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda last_value, window: last(last_value, True).over(
            _preceding_frame(window)
        ),
    )


def _sample_range_bounds(positions: DataFrame, hot_keys: HotKeys) -> list[dict]:
    """Sample sorted, evenly spaced range boundaries from ``position``: about one per split, and at most two."""
    fraction = min(1.0, SAMPLE_ROWS_PER_SLICE / hot_keys.rows_per_piece)
    stride = max(1, round(fraction * hot_keys.rows_per_piece))
    sample_df = positions.sample(fraction, seed=0).limit(
        2 * stride * sum(hot_keys.pieces.values())
    )
    bounds = F.filter(
        sort_array(collect_list("position")), lambda _, index: (index + 1) % stride == 0
    )
    return json.loads(sample_df.agg(to_json(bounds, JSON_OPTIONS)).first()[0])


def _bisect_right(value: Column, sorted_values: Column, length: int) -> Column:
    """Count the sorted values less than or equal to ``value`` using binary search."""
    steps = lit([1 << bit for bit in reversed(range(length.bit_length() or 1))])

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_values, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def _joined(entries: Column, separator: str) -> Column:
    """Sort an array of structs and concatenate the non-null ``_text`` fields. Return null if there are none."""
    has_text = array_max(entries["_text"]).isNotNull()
    return when(has_text, array_join(sort_array(entries)["_text"], separator))


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and sorted by ``order`` (ascending, nulls first). Null keys form a group."""

    keys: Sequence[str]
    order: Sequence[str]
    slice_no: Column
    is_cut: Column | None

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Ordering":
        """Detect skewed groups and compute their slice boundaries.

        ``df`` is read up to twice, so pass a plain scan with the same distribution as the rows to be ordered.
        """
        hot_keys = HotKeys.find(df, keys)
        if hot_keys is None:
            return cls(keys, order, slice_no=lit(0), is_cut=None)
        position = struct(fingerprint(keys).alias("_group"), *order)
        positions = df.filter(hot_keys.is_hot).select(position.alias("position"))
        bounds = _sample_range_bounds(positions, hot_keys)
        slice_index = _bisect_right(
            position,
            array_literal(bounds, positions.schema["position"].dataType),
            len(bounds),
        )
        return cls(
            keys,
            order,
            slice_no=when(hot_keys.is_hot, slice_index).otherwise(0),
            is_cut=hot_keys.is_hot,
        )

    def annotate(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure. ``order`` should uniquely identify each row within its group."""
        window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        result = df.withColumn(_SLICE, self.slice_no)
        result = result.withColumns(
            {name: measure.within(window) for name, measure in measures.items()}
        )
        if self.is_cut is not None:
            # There is one row per slice of a split group, so MAX_SPLITS and MAX_HOT_KEYS bound the broadcast size.
            carry_df = broadcast(
                self._carried(df, measures).select(struct("*").alias("_carried"))
            )
            join_conditions = [
                equal_null(name, col("_carried")[name]) for name in (*self.keys, _SLICE)
            ]
            combined_cols = {
                name: m.combine(col(name), col("_carried")[name])
                for name, m in measures.items()
            }
            result = result.join(carry_df, join_conditions, "left").withColumns(
                combined_cols
            )
        return result.drop(_SLICE, "_carried")

    def _carried(self, df: DataFrame, measures: dict[str, WindowMeasure]) -> DataFrame:
        slices = (
            df.filter(self.is_cut)
            .withColumn(_SLICE, self.slice_no)
            .groupBy(*self.keys, _SLICE)
        )
        sort_key = struct(*self.order)
        summaries = slices.agg(
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        return summaries.withColumns(
            {
                name: measure.carry(col(name), window)
                for name, measure in measures.items()
            }
        )

    def concat(
        self, df: DataFrame, value: Column, separator: str, distinct: bool = False
    ) -> DataFrame:
        """Return each group's row count as ``members`` and its non-null values, concatenated in order, as ``text``.

        ``text`` is null if all values are null. With ``distinct``, rows are deduplicated on sort key and value.
        Slices are sorted and concatenated in parallel, so the final task for a large group receives only the
        partial strings that make up its output.
        """
        entries = (collect_set if distinct else collect_list)(
            struct(*self.order, value.alias("_text"))
        )
        slices = df.withColumn(_SLICE, self.slice_no).groupBy(*self.keys, _SLICE)
        partials = slices.agg(
            size(entries).cast("bigint").alias("members"),
            _joined(entries, separator).alias("text"),
        )
        if self.is_cut is None:
            return partials.drop(_SLICE)
        text = _joined(
            collect_list(struct(_SLICE, col("text").alias("_text"))), separator
        )
        return partials.groupBy(*self.keys).agg(
            F.sum("members").alias("members"), text.alias("text")
        )

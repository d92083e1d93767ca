"""Skew-resistant window functions.

A standard window sorts each group in a single task, which becomes a straggler when one account has a
third of all postings. :class:`OrderedGroups` splits such groups into contiguous slices and evaluates the
window within each slice. A one-row summary per slice then carries values across slice boundaries. Only
hot keys are sliced, and input without hot keys uses a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.operators.skew import Slicing, get_hot_key_threshold

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into steps so that it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the partial result within one slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice to a single value, given each row's sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice from the slice summaries of its group."""
    combine: Callable[[Column, Column], Column] = coalesce
    """Merges the results of ``within`` and ``carry`` into the final value."""
    backward: bool = False


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        within=lambda row_window: F.sum(value).over(_cumulative_frame(row_window)),
        summary=lambda _: F.sum(value),
        carry=lambda subtotal, slice_window: F.sum(subtotal).over(
            _preceding_frame(slice_window)
        ),
        combine=lambda partial, carried: coalesce(partial + carried, partial),
    )


def running_count() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the sum over the entire group."""
    return WindowMeasure(
        within=lambda row_window: F.sum(value).over(_unbounded_frame(row_window)),
        summary=lambda _: F.sum(value),
        carry=lambda subtotal, slice_window: F.sum(subtotal).over(
            _unbounded_frame(slice_window)
        ),
        combine=lambda partial, carried: coalesce(carried, partial),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return the previous row's ``columns`` as a struct, or null for the first row of a group."""
    return WindowMeasure(
        within=lambda row_window: lag(struct(*columns)).over(row_window),
        summary=lambda sort_key: max_by(struct(*columns), sort_key),
        carry=lambda last_row, slice_window: lag(last_row).over(slice_window),
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return the next row's ``columns`` as a struct, or null for the last row of a group."""
    return WindowMeasure(
        within=lambda row_window: lead(struct(*columns)).over(row_window),
        summary=lambda sort_key: min_by(struct(*columns), sort_key),
        carry=lambda first_row, slice_window: lead(first_row).over(slice_window),
    )


def last_non_null(value: ColumnOrName) -> WindowMeasure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        within=lambda row_window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(row_window)
        ),
        summary=lambda sort_key: max_by(
            value, when(as_column(value).isNotNull(), sort_key)
        ),
        carry=lambda last, slice_window: F.last(last, ignorenulls=True).over(
            _preceding_frame(slice_window)
        ),
    )


def min_following(value: ColumnOrName) -> WindowMeasure:
    """Return the minimum over all following rows, or null for the last row of a group."""
    return WindowMeasure(
        within=lambda row_window: F.min(value).over(_preceding_frame(row_window)),
        summary=lambda _: F.min(value),
        carry=lambda slice_min, slice_window: F.min(slice_min).over(
            _preceding_frame(slice_window)
        ),
        combine=least,
        backward=True,
    )


class OrderedGroups:
    """A skew-resistant window partitioned by ``key`` and sorted by ``order_by``, ascending with nulls first.

    ``like`` is sampled once to detect hot keys. It can be the input itself or a cheaper DataFrame with a
    similar distribution of key and sort columns, such as the source table. Sampling is skipped if
    ``row_count`` is below the hot key threshold.
    """

    def __init__(
        self,
        like: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> None:
        self._key = list(key)
        self._order = list(order_by)
        is_small = row_count is not None and row_count < get_hot_key_threshold(
            like.sparkSession
        )
        self._slicing = None if is_small else Slicing.find(like, key, order_by)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``. If there are no hot keys, a subsequent :meth:`annotate` reuses the shuffle."""
        return (df if self._slicing else df.repartition(*self._key)).distinct()

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the slice id column if needed, so that multiple :meth:`annotate` calls share one shuffle."""
        return (
            df
            if self._slicing is None or _SLICE in df.columns
            else self._slicing.numbered(df, _SLICE)
        )

    def annotate(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column to ``df`` for each measure."""
        if self._slicing is None:
            return df.withColumns(self._within(self._key, measures))
        sliced = self.placed(df)
        partition_by = [*self._key, _SLICE]
        # The broadcast is bounded: it has one row per slice of a hot key, and both counts are capped.
        carries = broadcast(self._carries(sliced, measures))
        joined = sliced.withColumns(self._within(partition_by, measures)).join(
            carries, struct(*partition_by) == col("_part"), "left"
        )
        results = (
            m.combine(col(name), col("_carry")[name]).alias(name)
            for name, m in measures.items()
        )
        return joined.select(*df.columns, *results)

    def _within(
        self, partition_by: Sequence[str], measures: dict[str, WindowMeasure]
    ) -> dict[str, Column]:
        return {
            name: m.within(_build_window_spec(partition_by, self._order, m))
            for name, m in measures.items()
        }

    def _carries(
        self, sliced: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        sort_key = struct(*self._order)
        summaries = (
            sliced.where(self._slicing.is_hot)
            .groupBy(*self._key, _SLICE)
            .agg(*(m.summary(sort_key).alias(name) for name, m in measures.items()))
        )
        carry_exprs = (
            m.carry(col(name), _build_window_spec(self._key, [_SLICE], m)).alias(name)
            for name, m in measures.items()
        )
        return summaries.select(
            struct(*self._key, _SLICE).alias("_part"),
            struct(*carry_exprs).alias("_carry"),
        )


def _build_window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], measure: WindowMeasure
) -> WindowSpec:
    direction = desc if measure.backward else asc
    return Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))

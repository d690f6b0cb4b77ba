"""Skew-resistant window functions (lag, lead, running sum) over ordered groups of any size.

A window processes each group in one task, so only small groups use a standard window. Hot groups
are range-partitioned by (group, position) into equal *slices*, so each spans many slices. The
window then runs within each slice and is combined with an aggregate carried over from the
preceding or following slices. Only one group can cross each slice boundary, so there are at most
two carried aggregates per slice, regardless of data size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, spark_partition_id, struct

from casemart.operators import skew
from casemart.storage.scratch import materialize

_SLICE_KEY = ["_group", "_slice"]


@dataclass(frozen=True)
class RunningColumn:
    """A window column computed from the SQL expression ``value`` over a group's other rows.

    The other fields are SQL templates. ``window`` computes the result within a slice, ``total``
    is the aggregate carried to other slices, and ``combine`` merges the local and carried results.
    """

    value: str
    window: str
    total: str
    combine: str = "coalesce({own}, {carried})"

    def over(
        self, value_expr: str, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> str:
        """Render the standard window expression as SQL."""
        partition_clause = (
            f"partition by {', '.join(group_cols)} " if group_cols else ""
        )
        return self.window.format(
            value=value_expr, rows=f"{partition_clause}order by {', '.join(order_cols)}"
        )


def sum_preceding(value_expr: str) -> RunningColumn:
    """Return the running sum of the preceding rows, or 0 for the first row."""
    frame = "rows between unbounded preceding and 1 preceding"
    window_template = "zeroifnull(sum({value}) over ({rows} " + frame + "))"
    return RunningColumn(
        value_expr, window_template, "sum({value})", "{own} + zeroifnull({carried})"
    )


def lag_non_null(value_expr: str) -> RunningColumn:
    """Return the nearest preceding non-null value."""
    agg_template = "max_by({value}, {position}) filter (where {value} is not null)"
    return RunningColumn(
        value_expr, "lag({value}) ignore nulls over ({rows})", agg_template
    )


def lead_non_null(value_expr: str) -> RunningColumn:
    """Return the nearest following non-null value."""
    agg_template = "min_by({value}, {position}) filter (where {value} is not null)"
    return RunningColumn(
        value_expr, "lead({value}) ignore nulls over ({rows})", agg_template
    )


@dataclass(frozen=True)
class Ordered:
    """Result of :func:`prepare_ordered_groups`: small groups in ``whole``, hot ones in ``sliced``.

    ``at_cuts`` holds the boundary groups: the first and last group of each slice.
    """

    group: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None
    at_cuts: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added so far."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(*_SLICE_KEY))

    def where(self, condition: Column | str) -> "Ordered":
        """Filter the rows, reusing the existing slices for subsequent operations."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced_df)

    def adding(self, **columns: RunningColumn) -> "Ordered":
        """Add running columns."""
        window_exprs = (
            f"{spec.over(spec.value, self.group, self.order)} as {name}"
            for name, spec in columns.items()
        )
        sliced_df = None if self.sliced is None else self._across_slices(columns)
        return replace(
            self, whole=self.whole.selectExpr("*", *window_exprs), sliced=sliced_df
        )

    def _across_slices(self, columns: dict[str, RunningColumn]) -> DataFrame:
        sort_key = f"struct({', '.join(self.order)})"
        slice_aggs, carry_exprs, result_exprs = [], [], []
        for name, spec in columns.items():
            local_expr = spec.over(spec.value, _SLICE_KEY, self.order)
            carry_col = f"_carried_{name}"
            agg_expr = spec.total.format(value=spec.value, position=sort_key)
            slice_aggs.append(expr(f"{agg_expr} as {carry_col}"))
            carry_exprs.append(
                f"{spec.over(carry_col, ['_group'], ['_slice'])} as {carry_col}"
            )
            result_exprs.append(
                f"{spec.combine.format(own=local_expr, carried=carry_col)} as {name}"
            )

        carry_df = (
            self.sliced.join(broadcast(self.at_cuts), _SLICE_KEY, "left_semi")
            .groupBy(*_SLICE_KEY)
            .agg(*slice_aggs)
            .selectExpr(*_SLICE_KEY, *carry_exprs)
        )
        # Hash partitioning would assign several slices to some tasks and none to others.
        num_partitions = int(
            self.sliced.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned_df = self.sliced.repartitionById(num_partitions, "_slice")
        joined_df = repartitioned_df.join(broadcast(carry_df), _SLICE_KEY, "left")
        return joined_df.selectExpr(*self.sliced.columns, *result_exprs)


def prepare_ordered_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    sized_by: DataFrame | None = None,
) -> Ordered:
    """Prepare ``df`` for running columns. ``order_cols`` must have no ties within a group.

    Estimating group sizes evaluates ``df`` an extra time. If that is expensive, pass ``sized_by``
    as a proxy: a cheap DataFrame with a subset of the group columns and at least as many rows.
    If ``group_cols`` is empty, all rows are treated as a single hot group.
    """
    is_hot = lit(True)
    if group_cols:
        keys = df.select(*group_cols) if sized_by is None else sized_by
        hot_keys = skew.find_hot_keys(keys)
        if not hot_keys:
            return Ordered(group_cols, order_cols, df)
        if len(hot_keys) < skew.MAX_HOT_KEYS:
            is_hot = skew.is_hot_key(keys.columns, hot_keys)

    partitioned_df = df.where(is_hot).repartitionByRange(*group_cols, *order_cols)
    sliced_df = materialize(
        partitioned_df.withColumn("_slice", spark_partition_id()), "slices"
    )
    sliced_df = sliced_df.withColumn("_group", struct(*group_cols))
    boundary_groups = (
        sliced_df.groupBy("_slice")
        .agg(expr("array(min(_group), max(_group)) as ends"))
        .selectExpr("_slice", "explode(ends) as _group")
    )
    return Ordered(
        group_cols, order_cols, df.where(~is_hot), sliced_df, boundary_groups
    )

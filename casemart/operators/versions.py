"""Deduplicate source records to one version per case.

Deduplication uses an aggregate rather than a window function: partial aggregation reduces each
task's rows before the shuffle, so a heavily skewed case costs no more than as many distinct cases.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from casemart.operators.key_sets import KeySet
from casemart.schemas import REQUEST_SCHEMA
from casemart.storage.scratch import materialize

# Versions are ordered by update time, then by the remaining columns, nulls first. Including every
# column makes the result deterministic regardless of the order in which rows are read.
VERSION_ORDER_COLUMNS = [
    "last_update_datetime",
    *(
        name
        for name in REQUEST_SCHEMA
        if name not in ("case_id", "last_update_datetime")
    ),
]


def get_ordering_columns(output_columns: Sequence[str]) -> list[str]:
    """Return the prefix of :data:`VERSION_ORDER_COLUMNS` needed to resolve ``output_columns``."""
    last_index = max(
        (
            VERSION_ORDER_COLUMNS.index(name)
            for name in output_columns
            if name in VERSION_ORDER_COLUMNS
        ),
        default=0,
    )
    return VERSION_ORDER_COLUMNS[: last_index + 1]


def max_struct(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the maximum struct of ``columns`` in each group."""
    return expr(f"max(struct({', '.join(columns)}))")


def get_latest_per_case(
    df: DataFrame,
    output_columns: Sequence[str] = tuple(REQUEST_SCHEMA),
    *,
    per: Sequence[str] = (),
    by_run: bool = False,
) -> DataFrame:
    """Return the latest row for each non-null ``case_id``, optionally also grouped by ``per``.

    The result has the grouping keys and ``output_columns``. Lower-priority tie-breakers can't
    affect those values and aren't read. With ``by_run``, a later ``run_date`` takes precedence even
    if its version is older, which matches merging the runs sequentially.
    """
    group_keys = ["case_id", *per]
    order_columns = dict.fromkeys(
        [
            *(["run_date"] if by_run else []),
            *get_ordering_columns(output_columns),
            *output_columns,
        ]
    )
    return (
        df.where("case_id is not null")
        .groupBy(*group_keys)
        .agg(
            max_struct(
                [name for name in order_columns if name not in group_keys]
            ).alias("winner")
        )
        .selectExpr(
            *group_keys,
            *(f"winner.{name}" for name in output_columns if name not in group_keys),
        )
    )


def find_duplicate_case_keys(df: DataFrame) -> KeySet:
    """Return the case ids that occur more than once, shuffling only the ids."""
    case_counts = df.groupBy("case_id").count()
    return KeySet.of(
        materialize(case_counts.where("count > 1").select("case_id"), "repeated")
    )


def deduplicate_cases(
    df: DataFrame, resolve_duplicates: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize one full row per non-null ``case_id``, using ``resolve_duplicates`` to pick it.

    Rows whose ``case_id`` is already unique pass through without a sort or shuffle.
    """
    keyed_rows = df.where("case_id is not null")
    duplicate_rows, unique_rows = find_duplicate_case_keys(keyed_rows).sift(keyed_rows)
    return materialize(
        unique_rows.unionByName(resolve_duplicates(duplicate_rows)), "cases"
    )

"""Column expressions for building and selecting labels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, nullif, struct, when


def join_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or null if none is true."""
    matched_names = (when(condition, name) for name, condition in conditions.items())
    return nullif(concat_ws(",", *matched_names), lit(""))


def list_differing_fields(left: Column, right: Column, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs (null-safe)."""
    return join_true_condition_names(
        {field: ~left[field].eqNullSafe(right[field]) for field in fields}
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    candidate = struct((-col(count_col)).alias("rank"), value_col)
    return F.min(when(col(value_col).isNotNull(), candidate))[value_col]

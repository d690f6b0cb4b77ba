"""Distribution drift between a run and the runs before it.

A source that starts to drop coordinates or renames a channel still passes the row-level checks.
The change only shows in the run's distribution of values.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date

from casemart.functions.coordinates import has_place
from casemart.models.categories import standardize_names
from casemart.models.report import count_by_raw_names
from casemart.quality.checks import with_is_listed

DRIFT_COLUMNS = ["subject_name", "source", "case_status", "has_place", "is_listed"]


def compute_distribution_drift(
    changes: DataFrame, category_map: DataFrame
) -> DataFrame:
    """Measure each run's drift from all earlier runs, per column in :data:`DRIFT_COLUMNS`.

    The first run has no baseline and is omitted. ``shifted_share`` is the total variation distance:
    the share of the run's rows that would have to change value for the distributions to match.
    ``top_value`` is the value whose share increased the most, and ``top_gain`` is that increase.
    """
    counts = count_by_raw_names(
        changes, col("run_date"), col("case_status"), has_place().alias("has_place")
    )
    standardized = standardize_names(with_is_listed(counts, category_map), category_map)
    string_columns = [col(name).cast("string").alias(name) for name in DRIFT_COLUMNS]
    distributions = (
        standardized.fillna({"is_listed": False})
        .unpivot(["run_date", "rec_count"], string_columns, "aspect", "value")
        .groupBy("run_date", "aspect", "value")
        .agg(F.sum("rec_count").alias("rows"))
    )
    row_count = F.sum("rows")
    baseline_window = Window.orderBy(unix_date("run_date")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    counts_with_baseline = distributions.withColumns(
        {
            "total": row_count.over(Window.partitionBy("aspect", "run_date")),
            "earlier_total": row_count.over(baseline_window.partitionBy("aspect")),
            "earlier_rows": row_count.over(
                baseline_window.partitionBy("aspect", "value")
            ),
        }
    )
    return (
        counts_with_baseline.where("earlier_total is not null")
        .withColumn(
            "gain", expr("rows / total - zeroifnull(earlier_rows) / earlier_total")
        )
        .groupBy("run_date", "aspect")
        .agg(
            row_count.alias("row_count"),
            expr("sum(greatest(gain, 0d)) as shifted_share"),
            expr("min_by(value, struct(-gain, value)) as top_value"),
            F.max("gain").alias("top_gain"),
        )
    )

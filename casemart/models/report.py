"""The monthly category report that dashboards read: requests per opening month and category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from casemart.functions.keys import CATEGORY_KEY
from casemart.functions.times import open_month, open_year
from casemart.models.categories import standardize_names
from casemart.operators.counts import sum_counts_by_key, union_all
from casemart.schemas import CATEGORY_NAME_COLUMNS, request_columns
from casemart.storage.namespace import Table

MONTH_KEY = ["open_year", "open_month"]
REPORT_GROUP = dict.fromkeys(MONTH_KEY, "bigint") | request_columns(
    *CATEGORY_NAME_COLUMNS
)

MONTHLY_REPORT = Table("monthly_report", REPORT_GROUP | {"rec_count": "bigint"})

# Report counts before the name lookup. Keys are stable across renames, so these can be persisted.
_FACT_GROUP = CATEGORY_KEY | dict.fromkeys(MONTH_KEY, "bigint")
FACT_COUNTS = Table("fact_counts", _FACT_GROUP | {"rec_count": "bigint"})


def count_by_raw_names(requests: DataFrame, *group_cols: Column) -> DataFrame:
    """Count requests by raw category names and ``group_cols``, as ``rec_count``.

    Reports aggregate before looking up names, so category skew does not affect any join.
    """
    return requests.groupBy(*CATEGORY_NAME_COLUMNS, *group_cols).agg(
        count("*").alias("rec_count")
    )


def count_monthly_by_raw_names(requests: DataFrame) -> DataFrame:
    """Count requests by raw category names and opening month."""
    return count_by_raw_names(requests, open_year(), open_month())


def build_report_from_raw_counts(
    monthly_counts: DataFrame, category_map: DataFrame, *, listed_only=False
) -> DataFrame:
    """Build the report from :func:`count_monthly_by_raw_names`, merging channel variants."""
    return _sum_by_report_group(
        standardize_names(monthly_counts, category_map, listed_only=listed_only)
    )


def fact_counts(facts: DataFrame) -> DataFrame:
    """Compute :data:`FACT_COUNTS` from a full fact table."""
    return facts.groupBy(*_FACT_GROUP).agg(count("*").alias("rec_count"))


def update_fact_counts(
    counts: DataFrame, removed_facts: DataFrame, added_facts: DataFrame
) -> DataFrame:
    """Incrementally update :data:`FACT_COUNTS` for removed and added facts."""
    deltas = (
        facts.selectExpr(*_FACT_GROUP, f"{sign}L as rec_count")
        for sign, facts in ((-1, removed_facts), (1, added_facts))
    )
    grouped = union_all([counts, *deltas]).groupBy(*_FACT_GROUP)
    return grouped.agg(F.sum("rec_count").alias("rec_count")).where("rec_count > 0")


def build_report_from_fact_counts(
    counts: DataFrame, dim_categories: DataFrame
) -> DataFrame:
    """Build the report from :data:`FACT_COUNTS`, using names from the category dimension."""
    return _sum_by_report_group(counts.join(dim_categories, list(CATEGORY_KEY)))


def compute_report_changes(
    report: DataFrame,
    removed_cases: DataFrame,
    added_cases: DataFrame,
    category_map: DataFrame,
) -> DataFrame:
    """Return each group's ``old_count`` and ``new_count``, given the removed and added cases."""
    signed_counts = union_all(
        cases.select(
            open_year(),
            open_month(),
            *CATEGORY_NAME_COLUMNS,
            lit(sign).alias("rec_count"),
        )
        for sign, cases in ((-1, removed_cases), (1, added_cases))
    )
    deltas = standardize_names(_sum_by_report_group(signed_counts), category_map)
    totals = sum_counts_by_key(
        list(REPORT_GROUP), "rec_count", old_count=report, moved=deltas
    )
    return totals.selectExpr(
        *REPORT_GROUP, "old_count", "old_count + moved as new_count"
    )


def apply_report_changes(changes: DataFrame) -> DataFrame:
    """Build the updated report from :func:`compute_report_changes`, dropping empty groups."""
    return changes.where("new_count > 0").selectExpr(
        *REPORT_GROUP, "new_count as rec_count"
    )


def _sum_by_report_group(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*REPORT_GROUP).agg(F.sum("rec_count").alias("rec_count"))

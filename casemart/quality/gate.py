"""Quality gate that runs all checks on request batches and decides which may be built."""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, expr, lit, struct

from casemart.models.staging import HISTORY, Run
from casemart.quality.checks import ERROR, STAGING_CHECKS, Check, with_is_listed
from casemart.storage.namespace import Draft, Table

CHECK_RESULT_SCHEMA = {
    "batch": "string",
    "check_name": "string",
    "severity": "string",
    "failures": "bigint",
    "outcome": "string",
    "blocked": "boolean",
}
CHECK_RESULTS = Table("check_results", CHECK_RESULT_SCHEMA | {"release": "bigint"})


def with_batch_label(requests: DataFrame) -> DataFrame:
    """Add ``batch``: the run date as a string, or 'history' if it is null."""
    return requests.selectExpr("*", f"coalesce(string(run_date), '{HISTORY}') as batch")


def check_results(
    requests: DataFrame,
    category_map: DataFrame,
    expected_batch: str,
    checks: Sequence[Check] = STAGING_CHECKS,
) -> DataFrame:
    """Return one :data:`CHECK_RESULT_SCHEMA` row per check and ``batch``.

    ``expected_batch`` is included even if it has no requests.
    """
    placeholder_row = requests.sparkSession.sql("select ? as batch", [expected_batch])
    candidate_counts = _count_candidate_failures(
        with_is_listed(requests, category_map), checks
    )

    def build_result_struct(check_index: int, check: Check) -> Column:
        failures_sql = (
            f"bigint(count > {check.tolerated_rows})" if check.per else "count"
        )
        return struct(
            lit(check.name).alias("check_name"),
            lit(check.severity).alias("severity"),
            expr(f"sum(if(check_no = {check_index}, {failures_sql}, 0L)) as failures"),
        )

    return (
        candidate_counts.unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy("batch")
        .agg(array(*starmap(build_result_struct, enumerate(checks))).alias("results"))
        .selectExpr(
            "batch",
            "inline(results)",
            f"exists(results, one -> one.severity = '{ERROR}' and one.failures > 0) as blocked",
        )
        .withColumn("outcome", expr("if(failures = 0, 'pass', severity)"))
        .selectExpr(*CHECK_RESULT_SCHEMA)
    )


def run_quality_gate(
    draft: Draft,
    requests: DataFrame,
    category_map: DataFrame,
    expected_batch: str = HISTORY,
) -> list[str]:
    """Run the checks, append their results to the draft, and return the blocked batch labels."""
    observation = Observation()
    results = check_results(requests, category_map, expected_batch).observe(
        observation, expr("collect_set(if(blocked, batch, null)) as blocked")
    )
    draft.append(CHECK_RESULTS, results.withColumn("release", lit(draft.number + 1)))
    return sorted(observation.get["blocked"])


def passes_gate(draft: Draft, run: Run, category_map: DataFrame) -> bool:
    """Apply :func:`run_quality_gate` to a single run and return whether it passes."""
    requests = run.rows.withColumn("batch", lit(run.name))
    return not run_quality_gate(draft, requests, category_map, run.name)


def _count_candidate_failures(
    requests: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Count the rows matching each check's condition, per batch, ``check_no`` and check group.

    Each row is expanded into one row per check, with the grouping columns that the check does not
    use set to null. This lets all checks and batches share one scan and one aggregation.
    """
    group_columns = list(dict.fromkeys(name for check in checks for name in check.per))

    def build_stack_row(check_index: int, check: Check) -> str:
        group_exprs = (name if name in check.per else "null" for name in group_columns)
        return ", ".join([str(check_index), check.condition, *group_exprs])

    stack_expr = expr(
        f"stack({len(checks)}, {', '.join(starmap(build_stack_row, enumerate(checks)))})"
    )
    return (
        requests.select(
            "batch", stack_expr.alias("check_no", "is_suspect", *group_columns)
        )
        .where("is_suspect")
        .groupBy("batch", "check_no", *group_columns)
        .count()
    )

"""Split incoming rows into a clean table and a quarantine table for rows that fail any check."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from casemart.functions.labels import join_true_condition_names
from casemart.operators.skew import salted_join
from casemart.quality import checks
from casemart.schemas import REQUEST_CHANGE_SCHEMA
from casemart.session import run_concurrently
from casemart.storage.namespace import Namespace, Table
from casemart.storage.scratch import materialize

CLEAN_REQUESTS = Table("clean_requests", REQUEST_CHANGE_SCHEMA)
REQUEST_QUARANTINE = Table(
    "request_quarantine", REQUEST_CHANGE_SCHEMA | {"reasons": "string"}
)


def with_failure_reasons(changes: DataFrame, category_map: DataFrame) -> DataFrame:
    """Add ``reasons``: the checks that each row fails within its run, or null for a clean row."""
    duplicate_ids = materialize(
        checks.find_duplicate_case_ids(changes, "run_date"), "repeated"
    )
    reasons = join_true_condition_names(
        {
            "null_case_id": expr(checks.MISSING_CASE_ID),
            "duplicate_case_id": col("is_repeated"),
            "bad_status": expr(checks.UNKNOWN_STATUS),
            "status_mismatch": expr(checks.STATUS_CLOSED_MISMATCH),
            "open_after_closed": expr(checks.OPENED_AFTER_CLOSING),
            "new_category": expr(checks.UNLISTED_CATEGORY),
        }
    )
    duplicate_flags = duplicate_ids.selectExpr("*", "true as is_repeated")
    joined = salted_join(changes, duplicate_flags, duplicate_ids.columns, "left")
    flagged = checks.with_is_listed(joined, category_map)
    return flagged.select(*changes.columns, reasons.alias("reasons"))


def split_requests(
    warehouse: Namespace, changes: DataFrame, category_map: DataFrame
) -> None:
    """Publish the clean and quarantine tables, or raise if their row counts do not reconcile."""
    spark = warehouse.spark
    with warehouse.publishing() as draft:
        flagged = with_failure_reasons(changes, category_map)
        run_concurrently(
            spark,
            lambda: draft.replace(CLEAN_REQUESTS, flagged.where("reasons is null")),
            lambda: draft.replace(
                REQUEST_QUARANTINE, flagged.where("reasons is not null")
            ),
        )
        tables = [changes, draft.read(CLEAN_REQUESTS), draft.read(REQUEST_QUARANTINE)]
        input_count, clean_count, quarantine_count = run_concurrently(
            spark, *(table.count for table in tables)
        )
        if clean_count + quarantine_count != input_count:
            raise RuntimeError(
                f"{input_count} rows were split into {clean_count} clean and {quarantine_count} bad ones"
            )

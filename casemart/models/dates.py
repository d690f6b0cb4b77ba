"""The date dimension: a request's three timestamps and how long it was open.

A full rebuild stores one row per distinct timestamp combination. The incremental warehouse stores
one row per case instead, so updates are upserted rather than appended.
"""

from pyspark.sql import DataFrame

from casemart.functions.keys import date_id
from casemart.functions.times import divide_to_two_decimals, minutes_open, open_year
from casemart.schemas import TIMESTAMP_COLUMNS, request_columns
from casemart.storage.namespace import Table

_COLUMNS = {
    "date_id": "string",
    "open_year": "bigint",
    **request_columns(*TIMESTAMP_COLUMNS),
    "duration_minutes": "bigint",
    "duration_hours": "double",
    "duration_days": "double",
}
DIM_DATES = Table("dim_dates", _COLUMNS, partition_by=["open_year"])
DIM_CASE_DATES = Table(
    "dim_dates",
    {"case_id": "bigint"} | _COLUMNS | {"run_date": "date"},
    key=["case_id"],
    partition_by=["open_year"],
    compression="zstd",
)


def build_date_dimension(requests: DataFrame) -> DataFrame:
    """Build one row per distinct combination of the three timestamps."""
    return _with_date_attributes(requests.select(*TIMESTAMP_COLUMNS).distinct())


def build_case_dates(cases: DataFrame) -> DataFrame:
    """Build one dimension row per row in ``cases``, including its ingestion ``run_date``."""
    return _with_date_attributes(
        cases.select("case_id", *TIMESTAMP_COLUMNS, "run_date")
    )


def _with_date_attributes(df: DataFrame) -> DataFrame:
    enriched = df.select(
        "*", date_id(), open_year(), minutes_open().alias("duration_minutes")
    )
    return enriched.withColumns(
        {
            "duration_hours": divide_to_two_decimals(enriched["duration_minutes"], 60),
            "duration_days": divide_to_two_decimals(
                enriched["duration_minutes"], 24 * 60
            ),
        }
    )

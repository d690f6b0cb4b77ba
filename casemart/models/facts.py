"""The request fact table.

Facts and dimensions derive their keys from the same rows with the same functions, so each foreign
key matches exactly one dimension row without a lookup join or a shuffle of the facts.
"""

from pyspark.sql import DataFrame

from casemart.functions.keys import CATEGORY_KEY, category_key, date_id, geography_id
from casemart.functions.times import open_month, open_year
from casemart.schemas import CATEGORY_NAME_COLUMNS
from casemart.storage.namespace import Table

# Denormalize the opening month onto the fact table so the monthly report needs only a scan,
# rather than a join of the warehouse's two largest tables.
_COLUMNS = {
    "case_id": "bigint",
    "object_id": "bigint",
    **CATEGORY_KEY,
    "date_id": "string",
    "case_status": "bigint",
    "geography_id": "string",
    "open_year": "bigint",
    "open_month": "bigint",
}
FACT_REQUESTS = Table("fact_requests", _COLUMNS)
# Runs rewrite entire year partitions of mostly hex keys, which zstd compresses by half and Snappy
# cannot compress.
FACT_CASES = Table(
    "fact_requests",
    _COLUMNS | {"run_date": "date"},
    key=["case_id"],
    partition_by=["open_year"],
    compression="zstd",
)


def build_facts(cases: DataFrame) -> DataFrame:
    """Build one fact per input row, including its ingestion ``run_date``."""
    return _with_dimension_keys(cases.select("*", *category_key()), "run_date")


def build_listed_facts(requests: DataFrame, category_map: DataFrame) -> DataFrame:
    """Build the facts for a full rebuild: one per row whose category is in the category map."""
    return _with_dimension_keys(
        requests.join(
            category_map.select(*CATEGORY_NAME_COLUMNS, *category_key()),
            CATEGORY_NAME_COLUMNS,
        )
    )


def _with_dimension_keys(categorized: DataFrame, *extra_columns: str) -> DataFrame:
    keyed = categorized.select(
        "*", date_id(), geography_id(), open_year(), open_month()
    )
    return keyed.selectExpr(*_COLUMNS, *extra_columns)

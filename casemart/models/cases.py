"""Cases prepared for analysis: one row per case, with standardized category names."""

from pyspark.sql import DataFrame

from casemart.models.categories import standardize_names
from casemart.operators.versions import get_latest_per_case
from casemart.schemas import CATEGORY_NAME_COLUMNS


def standardize_cases(
    requests: DataFrame, category_map: DataFrame, *columns: str
) -> DataFrame:
    """Return each case's latest category (standardized if mapped), ``source`` and ``columns``."""
    return standardize_names(
        get_latest_per_case(requests, [*CATEGORY_NAME_COLUMNS, *columns]), category_map
    )

"""The geography dimension: raw request coordinates, neither rounded nor validated."""

from pyspark.sql import DataFrame

from casemart.functions.coordinates import normalize_signed_zeros
from casemart.functions.keys import geography_id
from casemart.schemas import COORDINATE_COLUMNS, request_columns
from casemart.storage.namespace import Table

DIM_GEOGRAPHY = Table(
    "dim_geography",
    {"geography_id": "string"} | request_columns(*COORDINATE_COLUMNS),
    key=["geography_id"],
)


def build_geography_dimension(requests: DataFrame) -> DataFrame:
    """Build one row per distinct combination of the four coordinates, including nulls."""
    locations = (
        requests.select(*COORDINATE_COLUMNS)
        .withColumns(normalize_signed_zeros())
        .distinct()
    )
    return locations.select(geography_id(), "*")

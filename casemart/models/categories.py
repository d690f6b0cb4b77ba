"""The category dimension.

The source classifies requests in a four-level hierarchy, and the spelling of the lower two levels
varies by channel. The manually maintained category map assigns standard names to each known
combination. Names are joined on exact equality, so a null name never matches.

These joins have no broadcast hints: Spark broadcasts the map while its measured size is below the
threshold, and otherwise falls back to a shuffle join and splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from casemart.functions.keys import CATEGORY_KEY, category_key
from casemart.schemas import CATEGORY_NAME_COLUMNS
from casemart.storage.namespace import Table

NEW = "NEW"

DIM_CATEGORIES = Table(
    "dim_categories",
    CATEGORY_KEY
    | dict.fromkeys(
        [*CATEGORY_NAME_COLUMNS, "orig_type_name", "orig_title", "source"], "string"
    ),
    key=list(CATEGORY_KEY),
)


def build_listed_categories(category_map: DataFrame) -> DataFrame:
    """Build dimension rows from the category map.

    Keys are derived from the raw names, so they stay stable when a standard name changes.
    """
    return category_map.select("*", *category_key()).selectExpr(
        *CATEGORY_KEY,
        "subject_name",
        "reason_name",
        "std_type_name as type_name",
        "std_title as title",
        "type_name as orig_type_name",
        "title as orig_title",
        "source",
    )


def find_unlisted_names(
    requests: DataFrame, category_map: DataFrame, *group_by: str
) -> DataFrame:
    """Return the distinct name combinations missing from the map, per ``group_by`` group."""
    return (
        requests.select(*CATEGORY_NAME_COLUMNS, *group_by)
        .distinct()
        .join(category_map, CATEGORY_NAME_COLUMNS, "left_anti")
    )


def build_category_dimension(requests: DataFrame, category_map: DataFrame) -> DataFrame:
    """Build the dimension from the category map and any unmapped categories in ``requests``.

    Unmapped categories keep their raw names and are marked NEW if their subject is not null.
    """
    unmapped = find_unlisted_names(requests, category_map).selectExpr(
        "*",
        "type_name as std_type_name",
        "title as std_title",
        f"if(subject_name is null, null, '{NEW}') as source",
    )
    return build_listed_categories(category_map.unionByName(unmapped))


def standardize_names(
    df: DataFrame, category_map: DataFrame, *, listed_only=False
) -> DataFrame:
    """Standardize ``type_name`` and ``title`` using the category map, and add its ``source``.

    Unmapped rows keep their raw names, or are dropped if ``listed_only`` is set.
    """
    standardized_columns = {
        name: coalesce(f"std_{name}", name) for name in ("type_name", "title")
    }
    return (
        df.join(category_map, CATEGORY_NAME_COLUMNS, "inner" if listed_only else "left")
        .withColumns(standardized_columns)
        .drop("std_type_name", "std_title")
    )

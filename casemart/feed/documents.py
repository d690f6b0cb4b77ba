"""Parse the feed's metadata, count and page responses into typed rows.

Every value is parsed as a string and cast afterwards, so an ``"n/a"`` in a numeric field becomes
a single null instead of invalidating the whole record or page.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, from_json, transform, when

from casemart.functions.documents import parse_double, parse_bigint, with_parsed_json
from casemart.functions.times import from_epoch_millis
from casemart.schemas import REQUEST_SCHEMA

PAGE_KEY = ["pull_id", "result_offset"]
RECORD_KEY = [*PAGE_KEY, "feature_index"]

# Maps each request column to its (section, field) path in the service's feature JSON.
FEATURE_FIELDS = {
    "case_id": ("attributes", "CASEID"),
    "object_id": ("attributes", "OBJECTID"),
    "subject_name": ("attributes", "SUBJECTNAME"),
    "reason_name": ("attributes", "REASONNAME"),
    "type_name": ("attributes", "TYPENAME"),
    "title": ("attributes", "TITLE"),
    "open_datetime": ("attributes", "OPENEDDATETIME"),
    "case_status": ("attributes", "CASESTATUS"),
    "closed_datetime": ("attributes", "CLOSEDDATETIME"),
    "coord_x": ("attributes", "XCOORD"),
    "coord_y": ("attributes", "YCOORD"),
    "last_update_datetime": ("attributes", "LastUpdateDate"),
    "geometry_x": ("geometry", "x"),
    "geometry_y": ("geometry", "y"),
}

METADATA_RESPONSE_SCHEMA = (
    "struct<maxRecordCount:string, editingInfo:struct<dataLastEditDate:string>>"
)
COUNT_RESPONSE_SCHEMA = "struct<count:string>"
PAGE_RESPONSE_SCHEMA = "struct<features:array<{feature}>>"
ERROR_RESPONSE_SCHEMA = "struct<error:struct<code:string>>"


def parse_layer_metadata(layers: DataFrame) -> DataFrame:
    """Return each year's page size and last edit time, or null if no response provides them."""
    metadata_by_year = with_parsed_json(
        layers, "meta_json", METADATA_RESPONSE_SCHEMA
    ).groupBy("feed_year")
    page_size = col("document.maxRecordCount")
    last_edit = col("document.editingInfo.dataLastEditDate")
    return metadata_by_year.agg(
        F.min(parse_bigint(page_size)).alias("max_record_cnt"),
        F.min(parse_bigint(last_edit)).alias("data_last_edit_date"),
    )


def parse_expected_counts(count_responses: DataFrame) -> DataFrame:
    """Parse ``expected_rows`` from each count response, or null if it contains no count."""
    return with_parsed_json(
        count_responses, "count_json", COUNT_RESPONSE_SCHEMA
    ).select(
        "pull_id",
        "feed_year",
        "fetched_at",
        parse_bigint(col("document.count")).alias("expected_rows"),
    )


def get_expected_rows_per_pull(count_responses: DataFrame) -> DataFrame:
    """Return one row per pull with the maximum ``expected_rows`` across its count responses."""
    counts_by_pull = parse_expected_counts(count_responses).groupBy(
        "pull_id", "feed_year"
    )
    return counts_by_pull.agg(F.max("expected_rows").alias("expected_rows"))


def with_features(fetches: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add a ``features`` array with the fields for ``columns``, or null for an invalid page.

    Each page is parsed once, skipping unneeded fields. Only pages that don't match the schema,
    e.g. because a geometry is a string, fall back to per-feature parsing.
    """
    feature_schema = _build_feature_schema(columns)
    parsed = with_parsed_json(
        fetches, "page_json", PAGE_RESPONSE_SCHEMA.format(feature=feature_schema)
    )
    unparsed_json = when(col("document").isNull(), col("page_json"))
    parsed = with_parsed_json(
        parsed, unparsed_json, PAGE_RESPONSE_SCHEMA.format(feature="string"), "texts"
    )
    fallback_features = transform(
        "texts.features", lambda text: from_json(text, feature_schema)
    )
    features = coalesce("document.features", fallback_features).alias("features")
    return parsed.select(*fetches.columns, features)


def with_feature_texts(fetches: DataFrame) -> DataFrame:
    """Add ``features`` like :func:`with_features`, but keep each feature as a full JSON string."""
    parsed = with_parsed_json(
        fetches, "page_json", PAGE_RESPONSE_SCHEMA.format(feature="string")
    )
    return parsed.select(*fetches.columns, "document.features")


def get_latest_valid_fetches(parsed_fetches: DataFrame) -> DataFrame:
    """Return ``feed_year`` and ``features`` from each page's latest successfully parsed fetch."""
    return (
        parsed_fetches.where("features is not null")
        .groupBy(*PAGE_KEY)
        .agg(expr("max_by(struct(feed_year, features), fetch_id) as page"))
        .select(*PAGE_KEY, "page.*")
    )


def flatten_page_records(
    fetches: DataFrame, columns: Sequence[str] = tuple(REQUEST_SCHEMA)
) -> DataFrame:
    """Explode each page's latest valid fetch into one row of typed request columns per feature."""
    pages = get_latest_valid_fetches(with_features(fetches, columns))
    features = pages.selectExpr(
        *PAGE_KEY, "feed_year", "posexplode(features) as (position, feature)"
    )
    return features.select(
        *PAGE_KEY,
        expr("bigint(position) as feature_index"),
        "feed_year",
        *extract_request_columns(columns),
    )


def extract_request_columns(columns: Sequence[str]) -> list[Column]:
    """Extract typed request columns from column ``feature``, a :func:`with_features` element."""
    return [feature_value(col("feature"), name).alias(name) for name in columns]


def feature_value(feature: Column, name: str) -> Column:
    """Extract a request column from a :func:`with_features` element; null if the cast fails."""
    section, field = FEATURE_FIELDS[name]
    raw_value = feature[section][field]
    match REQUEST_SCHEMA[name]:
        case "bigint":
            return parse_bigint(raw_value)
        case "double":
            return parse_double(raw_value)
        case "timestamp_ntz":
            return from_epoch_millis(parse_bigint(raw_value))
        case _:
            return raw_value


def _build_feature_schema(columns: Sequence[str]) -> str:
    sections: dict[str, list[str]] = {"attributes": []}
    for section, field in map(FEATURE_FIELDS.get, columns):
        sections.setdefault(section, []).append(f"{field}:string")
    section_schemas = (
        f"{name}:struct<{', '.join(fields)}>" for name, fields in sections.items()
    )
    return f"struct<{', '.join(section_schemas)}>"

"""Detect schema drift in the source and mismatches between source and stored records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    map_keys,
    struct,
    substring,
    to_json,
    when,
)

from casemart.feed.documents import (
    FEATURE_FIELDS,
    RECORD_KEY,
    get_latest_valid_fetches,
    flatten_page_records,
    with_feature_texts,
)
from casemart.feed.watermarks import is_in_delta, with_watermark
from casemart.functions.documents import with_column_evaluated_once
from casemart.functions.labels import list_differing_fields
from casemart.operators.skew import salted_join
from casemart.operators.upserts import filter_by_keys
from casemart.operators.versions import get_latest_per_case
from casemart.schemas import CATEGORY_NAME_COLUMNS, REQUEST_SCHEMA, TIMESTAMP_COLUMNS
from casemart.storage.scratch import materialize

_ATTRIBUTE_TYPES = {
    field: REQUEST_SCHEMA[column]
    for column, (section, field) in FEATURE_FIELDS.items()
    if section == "attributes"
}
_STATUS_COLUMNS = ["case_status", "closed_datetime"]


def detect_attribute_drift(fetches: DataFrame) -> DataFrame:
    """Count present, absent, null and wrongly typed values per year and feature attribute."""
    pages = get_latest_valid_fetches(with_feature_texts(fetches))
    features = pages.select("feed_year", explode("features").alias("feature"))
    attributes = from_json("feature", "attributes map<string,variant>")["attributes"]
    name = col("attribute_name")
    value = col("attributes")[col("attribute_name")]

    # Emit one extra row with a null name per feature to count the year's features in the same pass.
    names = array_union(coalesce(map_keys("attributes"), array()), array(lit(None)))
    type_counts = (
        with_column_evaluated_once(features, "attributes", attributes)
        .withColumn("attribute_name", explode(names))
        .groupBy("feed_year", name, _infer_json_type(value).alias("json_type"))
        .agg(count("*").alias("features"))
    )
    year_total = F.max(when(name.isNull(), col("features")))
    reported_names = when(name.isNull(), lit(list(_ATTRIBUTE_TYPES))).otherwise(
        array(name)
    )
    attribute_counts = type_counts.select(
        "feed_year",
        "json_type",
        year_total.over(Window.partitionBy("feed_year")).alias("year_total"),
        when(name.isNull(), 0).otherwise(col("features")).alias("features"),
        reported_names.alias("names"),
    ).withColumn("attribute_name", explode("names"))

    def count_features_where(condition: Column) -> Column:
        return F.sum(when(condition, col("features")).otherwise(0))

    is_expected = name.isin(list(_ATTRIBUTE_TYPES))
    expects_string = name.isin(
        [field for field, dtype in _ATTRIBUTE_TYPES.items() if dtype == "string"]
    )
    has_valid_type = col("json_type").isin(
        "null", when(expects_string, "string").otherwise("number")
    )
    return attribute_counts.groupBy(
        "feed_year", name, is_expected.alias("expected")
    ).agg(
        F.sum("features").alias("present_count"),
        (F.max("year_total") - F.sum("features")).alias("absent_count"),
        count_features_where(col("json_type") == "null").alias("null_count"),
        count_features_where(is_expected & ~has_valid_type).alias("wrong_type_count"),
    )


def find_missed_updates(
    fetches: DataFrame, load_log: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return source records before the year's watermark whose stored case is missing or differs."""
    compared_columns = [*_STATUS_COLUMNS, *CATEGORY_NAME_COLUMNS]
    records = flatten_page_records(
        fetches, ["case_id", "case_status", *CATEGORY_NAME_COLUMNS, *TIMESTAMP_COLUMNS]
    )
    skipped_records = with_watermark(records, load_log).where(~is_in_delta())
    source = materialize(
        skipped_records.where("case_id is not null").select(
            *RECORD_KEY, "case_id", struct(*compared_columns).alias("source")
        ),
        "source",
    )
    cases = filter_by_keys(
        get_latest_per_case(requests, compared_columns, by_run=True),
        source.select("case_id"),
    )
    stored = materialize(
        cases.select("case_id", struct(*compared_columns).alias("stored")), "stored"
    )

    def has_mismatch(fields: list[str]) -> Column:
        return list_differing_fields(col("source"), col("stored"), fields).isNotNull()

    drift_type = (
        when(col("stored").isNull(), "not_stored")
        .when(has_mismatch(_STATUS_COLUMNS), "status")
        .when(has_mismatch(CATEGORY_NAME_COLUMNS), "category")
    )
    return (
        salted_join(source, stored, ["case_id"], "left")
        .select(*RECORD_KEY, "case_id", drift_type.alias("drift"))
        .where("drift is not null")
    )


def _infer_json_type(value: Column) -> Column:
    """Classify a value as 'string', 'number', 'null' or 'other' by its first JSON character."""
    first_char = substring(to_json(value), 1, 1)
    return (
        when(first_char == '"', "string")
        .when(first_char == "n", "null")
        .when(first_char.isin(list("-0123456789")), "number")
        .otherwise("other")
    )

"""Read and validate the manually maintained category map CSV, which has one record per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    from_csv,
    lit,
    max_by,
    posexplode,
    regexp_count,
    regexp_replace,
    split,
    struct,
    when,
)

from casemart.schemas import CATEGORY_ENTRY_SCHEMA, CATEGORY_NAME_COLUMNS, to_ddl

# Spark's CSV parser silently repairs stray quotes, so RFC 4180 quoting is validated on raw lines.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_PATTERN = f'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_REQUIRED_COLUMNS = [name for name in CATEGORY_ENTRY_SCHEMA if name != "source"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single small text file as one row per line, numbered from 1."""
    lines = posexplode(split("value", r"\r?\n")).alias("position", "line_text")
    numbered_df = spark.read.text(path, wholetext=True).select(lines)
    return numbered_df.selectExpr("position + 1L as line_no", "line_text")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the non-empty lines after the header, setting a ``reason`` on each rejected line."""
    text = col("line_text")
    header_line_no = lines_df.agg(F.min("line_no")).scalar()
    parsed_df = lines_df.where(
        (col("line_no") > header_line_no) & (text != "")
    ).withColumn(
        "fields", from_csv(text, to_ddl(CATEGORY_ENTRY_SCHEMA), {"escape": '"'})
    )
    field_count = (
        regexp_count(regexp_replace(text, _QUOTED_FIELD_PATTERN, ""), lit(",")) + 1
    )
    reject_reason = (
        when(~text.rlike(_VALID_LINE_PATTERN), "broken_quoting")
        .when(field_count != len(CATEGORY_ENTRY_SCHEMA), "wrong_field_count")
        .when(
            exists(array(*_REQUIRED_COLUMNS), lambda value: value.isNull()),
            "missing_name",
        )
    )
    field_exprs = (
        f"nullif(fields.{name}, '') as {name}" for name in CATEGORY_ENTRY_SCHEMA
    )
    return parsed_df.selectExpr("line_no", "line_text", *field_exprs).withColumn(
        "reason", reject_reason
    )


def get_accepted_entries(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate valid :func:`parse_lines` entries by category names, keeping the last line."""
    return (
        parsed_df.where("reason is null")
        .groupBy(*CATEGORY_NAME_COLUMNS)
        .agg(max_by(struct(*CATEGORY_ENTRY_SCHEMA), "line_no").alias("entry"))
        .select("entry.*")
    )

"""Strict JSON parsing and lenient type conversion of the parsed values."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    floor,
    from_json,
    get,
    lit,
    map_keys,
    size,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Randomized to avoid collisions with field names in the input.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(16)}"


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expression: Column
) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Predicate pushdown through a projection would re-evaluate the expression in every filter.
    Wrapping it in a generator blocks the pushdown.
    """
    return df.withColumn(output_col, explode_outer(array(expression)))


def with_parsed_json(
    df: DataFrame, json_col: Column | str, schema: str, output_col: str = "document"
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, or null if malformed or not matching ``schema``.

    ``from_json`` alone returns partial results for a malformed document and ignores trailing
    content after a complete one. To detect both, the input is wrapped in an envelope that starts
    and ends with a sentinel field, and parses intact only if the input is exactly one valid value.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL_FIELD}":{{"body":['),
        json_col,
        lit(f'],"{_SENTINEL_FIELD}":[]}}}}'),
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL_FIELD} map<string, array<{schema}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )
    envelope = col(output_col)[_SENTINEL_FIELD]
    is_valid_envelope = col(output_col)["damage"].isNull() & (
        map_keys(envelope) == lit(["body", _SENTINEL_FIELD])
    )
    document = when(
        is_valid_envelope & (size(envelope["body"]) == 1), get(envelope["body"], 0)
    )
    return with_column_evaluated_once(df, output_col, parsed).withColumn(
        output_col, document
    )


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double, or null. A plain cast also accepts ``12d`` and ``nan``."""
    return when(text.rlike(r"^[-+.0-9eE\s]+$"), text.try_cast("double"))


def parse_bigint(text: Column) -> Column:
    """Parse a string as a bigint, accepting forms like ``12.0`` or ``1.2e1``; null if invalid."""
    decimal_value = text.try_cast("decimal(38,18)")
    return coalesce(
        text.try_cast("bigint"),
        when(decimal_value == floor(decimal_value), decimal_value.try_cast("bigint")),
    )

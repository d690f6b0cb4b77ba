"""Category list maintenance: load the list, preview and apply edits, and suggest new mappings."""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    levenshtein,
    lit,
    pmod,
    regexp_replace,
    sequence,
    struct,
    transform,
    translate,
    when,
)

from casemart.models.categories import DIM_CATEGORIES, build_listed_categories
from casemart.models.report import (
    MONTHLY_REPORT,
    REPORT_GROUP,
    count_by_raw_names,
    build_report_from_raw_counts,
)
from casemart.operators.counts import sum_counts_by_key
from casemart.operators.upserts import upsert
from casemart.schemas import (
    CATEGORY_ENTRY_SCHEMA,
    CATEGORY_NAME_COLUMNS,
    TEXT_LINE_SCHEMA,
)
from casemart.session import run_concurrently
from casemart.sources.category_csv import get_accepted_entries, parse_lines
from casemart.storage.namespace import Draft, Namespace, Table
from casemart.storage.scratch import materialize

CATEGORY_LIST = Table("category_list", CATEGORY_ENTRY_SCHEMA)
LINE_QUARANTINE = Table(
    "category_line_quarantine", TEXT_LINE_SCHEMA | {"reason": "string"}
)

_EDITABLE_COLUMNS = ["type_name", "title", "source"]
_ENTRIES_PER_CHUNK = 1000


def load_category_list(warehouse: Namespace, lines: DataFrame) -> None:
    """Overwrite the category list with a CSV file's valid lines and quarantine the rejected ones."""
    parsed = parse_lines(lines)
    with warehouse.publishing() as draft:
        run_concurrently(
            warehouse.spark,
            lambda: draft.replace(CATEGORY_LIST, get_accepted_entries(parsed)),
            lambda: draft.replace(LINE_QUARANTINE, parsed.where("reason is not null")),
        )


def apply_category_edits(category_map: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the category list with edits upserted on the four raw name columns."""
    return upsert(category_map, edits, CATEGORY_NAME_COLUMNS)


def restate_categories(draft: Draft, edits: DataFrame) -> DataFrame:
    """Upsert edits into the category dimension and return the changed rows with ``old_`` values.

    Keys are derived from the raw names, which edits can't change, so no facts need rewriting.
    """
    key_columns = list(DIM_CATEGORIES.key)
    old_values = draft.read(DIM_CATEGORIES).select(
        *key_columns, struct(*_EDITABLE_COLUMNS).alias("old")
    )
    draft.upsert(DIM_CATEGORIES, build_listed_categories(edits))
    return (
        draft.read(DIM_CATEGORIES)
        .join(old_values, key_columns, "left")
        .where(~col("old").eqNullSafe(struct(*_EDITABLE_COLUMNS)))
        .withColumns({f"old_{name}": col("old")[name] for name in _EDITABLE_COLUMNS})
        .drop("old")
    )


def publish_report(
    warehouse: Namespace, monthly_counts: DataFrame, category_map: DataFrame
) -> None:
    """Publish only the monthly report, as a full rebuild with ``category_map`` would produce it."""
    report = build_report_from_raw_counts(
        monthly_counts, category_map, listed_only=True
    )
    warehouse.publish(MONTHLY_REPORT, report)


def diff_reports(production: Namespace, development: Namespace) -> DataFrame:
    """The groups whose count differs between the two namespaces' stored reports."""
    counts = sum_counts_by_key(
        list(REPORT_GROUP),
        "rec_count",
        prod_count=production.read(MONTHLY_REPORT),
        dev_count=development.read(MONTHLY_REPORT),
    )
    change_type = (
        when(col("prod_count") == 0, "added")
        .when(col("dev_count") == 0, "removed")
        .otherwise("changed")
    )
    return counts.where("prod_count != dev_count").withColumn("difference", change_type)


def suggest_types(
    requests: DataFrame,
    category_map: DataFrame,
    entries_per_sheet: int = _ENTRIES_PER_CHUNK,
) -> DataFrame:
    """Suggest a standard type for each unmapped subject, reason and type by Levenshtein distance.

    Requests are first aggregated to their distinct unmapped types. The category list is hashed into
    chunks of up to roughly ``entries_per_sheet`` entries, usually just one chunk. Each type is scored
    against a whole chunk in one array expression, which avoids a row per (type, entry) pair.
    """
    parent_columns = ["subject_name", "reason_name"]
    unmapped_types = (
        count_by_raw_names(requests.where("type_name is not null"))
        .join(category_map, CATEGORY_NAME_COLUMNS, "left_anti")
        .groupBy(*parent_columns, "type_name")
        .agg(F.sum("rec_count").alias("row_count"))
    )
    chunk_count = max(math.ceil(category_map.count() / entries_per_sheet), 1)
    entry = struct(
        *parent_columns, "std_type_name", _normalize_name("type_name").alias("spelling")
    )
    chunks = category_map.groupBy(
        pmod(F.hash(*CATEGORY_NAME_COLUMNS), lit(chunk_count)).alias("sheet")
    ).agg(collect_list(entry).alias("entries"))

    def score_candidate(candidate: Column) -> Column:
        has_same_parents = struct(
            *(candidate[name] for name in parent_columns)
        ) == struct(*parent_columns)
        return struct(
            levenshtein(candidate["spelling"], "spelling")
            .cast("bigint")
            .alias("edit_distance"),
            (~has_same_parents).alias("is_foreign"),
            candidate["std_type_name"].alias("suggested_type"),
        )

    return (
        unmapped_types.withColumn("spelling", _normalize_name("type_name"))
        .withColumn("sheet", explode(sequence(lit(0), lit(chunk_count - 1))))
        .join(materialize(chunks, "sheets"), "sheet", "left")
        .groupBy(*unmapped_types.columns)
        .agg(F.min(array_min(transform("entries", score_candidate))).alias("best"))
        .select(*unmapped_types.columns, "best.suggested_type", "best.edit_distance")
    )


def _normalize_name(column_name: str) -> Column:
    """Keep only ASCII alphanumerics, lowercased, so spacing and case don't affect edit distance."""
    alphanumeric = regexp_replace(column_name, "[^A-Za-z0-9]", "")
    return translate(alphanumeric, string.ascii_uppercase, string.ascii_lowercase)

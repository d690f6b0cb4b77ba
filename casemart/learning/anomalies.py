"""Anomaly scoring and ranking of cases relative to other cases of the same type.

The baseline is the frequency distribution of four categorical features (*aspects*) within each
type. A value's score is its surprisal, -ln(relative frequency), in excess of the type's entropy for
that aspect. A snow report in July scores high because snow reports are concentrated in winter; a
type distributed uniformly across the city scores zero in every district.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    month,
    to_json,
    when,
)

from casemart.functions.coordinates import has_place
from casemart.functions.keys import digest
from casemart.functions.times import resolution_minutes
from casemart.models.cases import standardize_cases
from casemart.operators.ordered import prepare_ordered_groups, sum_preceding
from casemart.operators.skew import join_lookup
from casemart.schemas import LOCATION_COLUMNS
from casemart.storage.scratch import materialize

DISTRICT_METERS = 2000.0


def _build_aspect_columns() -> dict[str, Column]:
    """Build a string column for each aspect. Missing values are null and score zero."""
    district_indexes = (floor(col(axis) / DISTRICT_METERS) for axis in LOCATION_COLUMNS)
    return {
        "category": to_json(array("subject_name", "reason_name")),
        "place": when(has_place(), concat_ws(",", *district_indexes)),
        "season": month("open_datetime").cast("string"),
        "duration": floor(log1p(resolution_minutes())).cast("string"),
    }


def score_case_anomalies(
    requests_df: DataFrame, category_map_df: DataFrame
) -> DataFrame:
    """Score every case that has a non-null type.

    The result includes the per-aspect scores, their sum, ``anomaly_rank`` and ``main_aspect``.
    """
    aspects = _build_aspect_columns()
    cases_df = standardize_cases(
        requests_df,
        category_map_df,
        "open_datetime",
        "closed_datetime",
        *LOCATION_COLUMNS,
    )
    cases_df = cases_df.where("type_name is not null").withColumns(aspects)
    cases_df = materialize(
        cases_df.select("case_id", "subject_name", "type_name", *aspects), "cases"
    )

    surprisal_df = materialize(_compute_surprisal(cases_df, list(aspects)), "surprises")
    score_cols = [f"{aspect}_surprise" for aspect in aspects]
    for aspect, score_col in zip(aspects, score_cols):
        lookup_df = surprisal_df.where(col("aspect") == aspect)
        lookup_df = lookup_df.select(digest("type_name", "value"), "surprise").toDF(
            "trait", score_col
        )
        keyed_cases_df = cases_df.withColumn("trait", digest("type_name", aspect))
        cases_df = join_lookup(keyed_cases_df, lookup_df, ["trait"], "left")

    main_aspect_index = array_position(array(*score_cols), greatest(*score_cols)) - 1
    total_score = F.round(sum(map(col, score_cols)), 6)
    scored_df = cases_df.fillna(0.0, score_cols).select(
        *["case_id", "subject_name", "type_name", *score_cols],
        total_score.alias("anomaly_score"),
        when(total_score > 0, lit(list(aspects))[main_aspect_index]).alias(
            "main_aspect"
        ),
        (-total_score).alias("descending"),
    )
    ranked_df = (
        prepare_ordered_groups(scored_df, [], ["descending", "case_id"])
        .adding(above=sum_preceding("1"))
        .rows
    )
    return ranked_df.withColumn("anomaly_rank", col("above") + 1).drop(
        "descending", "above"
    )


def _compute_surprisal(cases_df: DataFrame, aspects: list[str]) -> DataFrame:
    """Compute excess surprisal (``surprise``) per type and aspect value, keeping positive scores."""
    group_cols = ["type_name", "aspect"]
    unpivoted_df = cases_df.unpivot("type_name", aspects, "aspect", "value").dropna()
    counts_df = materialize(
        unpivoted_df.groupBy(*group_cols, "value").count(), "counts"
    )
    mean_log_count = expr("sum(count * ln(count)) / sum(count)")
    baseline_df = counts_df.groupBy(*group_cols).agg(mean_log_count.alias("usual"))
    return (
        counts_df.join(materialize(baseline_df, "usual"), group_cols)
        .selectExpr(*group_cols, "value", "round(usual - ln(count), 6) as surprise")
        .where("surprise > 0")
    )

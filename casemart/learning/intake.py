"""Models that predict resolution time at intake from a case's category, channel and open time.

All features are categorical, so cases with identical features are aggregated into one weighted
example. This leaves the fitted model unchanged, and the training set size depends on the number of
categories rather than the number of cases. Feature hashing requires no vocabulary, and a case with
an unseen value can still be scored from its other features.
"""

import math
import uuid

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    make_dt_interval,
    month,
    percentile_approx,
    weekday,
)

from casemart.functions.times import resolution_minutes, utc_literal
from casemart.learning.metrics import report_metrics
from casemart.models.cases import standardize_cases
from casemart.storage.namespace import Draft, Namespace, Release
from casemart.storage.scratch import materialize

RESOLUTION_MODEL = "resolution_time"
SLOWNESS_MODEL = "slow_closure"

SLOW_AFTER_DAYS = 7

_FEATURES = ["subject_name", "type_name", "source", "month", "weekday"]
_HASHED_FEATURES = 2**14
_SOLVER_PARAMS = {
    "weightCol": "weight",
    "regParam": 1e-4,
    "standardization": False,
    "maxIter": 25,
}


def build_intake_features(
    requests_df: DataFrame, category_map_df: DataFrame
) -> DataFrame:
    """Build the features available at intake for each case with a non-null open time."""
    cases_df = standardize_cases(
        requests_df, category_map_df, "open_datetime", "closed_datetime"
    )
    return (
        cases_df.where("open_datetime is not null")
        .withColumns(
            {"month": month("open_datetime"), "weekday": weekday("open_datetime")}
        )
        .select("case_id", "open_datetime", "closed_datetime", *_FEATURES)
    )


def predict_minutes(release: Release, cases_df: DataFrame) -> DataFrame:
    """Add the published model's ``predicted_minutes`` to :func:`build_intake_features` output."""
    minutes = greatest(expm1("prediction"), lit(0.0))
    return _score(
        release, RESOLUTION_MODEL, cases_df, minutes.alias("predicted_minutes")
    )


def predict_slowness(release: Release, cases_df: DataFrame) -> DataFrame:
    """Add the published model's ``slow_probability`` to :func:`build_intake_features` output."""
    probability = vector_to_array(col("probability"))[1]
    return _score(
        release, SLOWNESS_MODEL, cases_df, probability.alias("slow_probability")
    )


def train_resolution_model(
    warehouse: Namespace,
    requests_df: DataFrame,
    category_map_df: DataFrame,
    split_date: str = "2022-01-01",
) -> DataFrame:
    """Train and publish the resolution time model, and return its test set predictions.

    Cases closed before ``split_date`` form the training set, and those opened on or after it form
    the test set. Durations span five orders of magnitude, so the label and error use a log scale.
    """
    cases_df = build_intake_features(requests_df, category_map_df).withColumn(
        "actual_minutes", resolution_minutes()
    )
    cases_df = materialize(cases_df, "cases").withColumn(
        "label", log1p("actual_minutes")
    )
    train_df = cases_df.where(
        col("label").isNotNull() & (col("closed_datetime") < utc_literal(split_date))
    )
    examples_df = train_df.groupBy(*_FEATURES).agg(
        avg("label").alias("label"), _count_as_weight()
    )
    with warehouse.publishing() as draft:
        one_day_log_minutes = math.log1p(24 * 60)
        _train(
            draft,
            RESOLUTION_MODEL,
            LinearRegression(**_SOLVER_PARAMS),
            examples_df,
            prior=[one_day_log_minutes],
        )
        scored_df = predict_minutes(
            draft, cases_df.where(col("open_datetime") >= utc_literal(split_date))
        )
        median_label = train_df.agg(percentile_approx("label", 0.5)).scalar()
        metrics_df = scored_df.withColumn("median", median_label).selectExpr(
            "avg(abs(log1p(predicted_minutes) - label)) as model_log_error",
            "avg(abs(median - label)) as baseline_log_error",
        )
        report_metrics(draft, RESOLUTION_MODEL, metrics_df)
    return scored_df.select("case_id", "predicted_minutes", "actual_minutes")


def train_slowness_model(
    warehouse: Namespace,
    requests_df: DataFrame,
    category_map_df: DataFrame,
    split_date: str = "2022-01-01",
    as_of: str = "2023-01-01",
) -> DataFrame:
    """Train and publish a classifier for cases that stay open over a week, and score the test set.

    A case's label is only known a week after it opens. The training period therefore ends a week
    before ``split_date``, and the test period runs from ``split_date`` to a week before ``as_of``,
    the end of the data.
    """
    opened_at = col("open_datetime")
    closed_at = col("closed_datetime")
    slow_threshold = make_dt_interval(lit(SLOW_AFTER_DAYS))
    cases_df = build_intake_features(requests_df, category_map_df).where(
        closed_at.isNull() | (closed_at >= opened_at)
    )
    cases_df = cases_df.withColumn(
        "is_slow", closed_at.isNull() | (closed_at - opened_at > slow_threshold)
    )
    cases_df = materialize(cases_df, "cases").withColumn(
        "label", col("is_slow").cast("double")
    )
    examples_df = (
        cases_df.where(opened_at < utc_literal(split_date) - slow_threshold)
        .groupBy(*_FEATURES, "label")
        .agg(_count_as_weight())
    )
    with warehouse.publishing() as draft:
        _train(
            draft,
            SLOWNESS_MODEL,
            LogisticRegression(**_SOLVER_PARAMS),
            examples_df,
            prior=[0.0, 1.0],
        )
        test_df = cases_df.where(
            (opened_at >= utc_literal(split_date))
            & (opened_at < utc_literal(as_of) - slow_threshold)
        )
        scored_df = predict_slowness(draft, test_df)
        roc_auc = BinaryClassificationEvaluator(
            rawPredictionCol="slow_probability"
        ).evaluate(scored_df)
        metrics_df = scored_df.agg(
            lit(roc_auc).alias("area_under_roc"),
            avg("slow_probability").alias("mean_probability"),
            avg("label").alias("slow_share"),
        )
        report_metrics(draft, SLOWNESS_MODEL, metrics_df)
    return scored_df.select("case_id", "slow_probability", "is_slow")


def _count_as_weight() -> Column:
    return count("*").alias("weight")


def _train(
    draft: Draft,
    model_name: str,
    estimator: Estimator,
    examples_df: DataFrame,
    prior: list[float],
) -> None:
    """Fit and save a model, and record its directory in the release metadata.

    Each ``prior`` label adds one pseudo-observation with null features. Its effect is negligible
    on real data, but it keeps the fit defined when the training set is empty or lacks a class.
    """
    prior_df = draft.spark.range(1, numPartitions=1).select(
        explode(lit(prior)).alias("label"), lit(1).alias("weight")
    )
    examples_df = materialize(
        examples_df.unionByName(prior_df, allowMissingColumns=True), "examples"
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        numFeatures=_HASHED_FEATURES,
        outputCol="features",
    )
    model_dir = f"models/{model_name}-{uuid.uuid4().hex}"
    Pipeline(stages=[hasher, estimator]).fit(examples_df).save(
        f"{draft.path}/{model_dir}"
    )
    draft.notes[f"{model_name}_model"] = model_dir


def _score(
    release: Release, model_name: str, cases_df: DataFrame, output_expr: Column
) -> DataFrame:
    model = PipelineModel.load(f"{release.path}/{release.notes[f'{model_name}_model']}")
    return model.transform(cases_df).select(*cases_df.columns, output_expr)

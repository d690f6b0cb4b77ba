"""Model training and scoring queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from casemart.learning import anomalies, forecast, grouping, intake
from casemart.sources.inputs import Inputs
from casemart.storage.namespace import Namespace


def resolution_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on requests closed before 2022 and predict resolution time for those opened since."""
    inputs = Inputs(spark, data_dir)
    warehouse = Namespace.scratch(spark)
    return intake.train_resolution_model(warehouse, inputs.history, inputs.category_map)


def slow_closure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at intake the probability that each 2022 request is still open after seven days."""
    inputs = Inputs(spark, data_dir)
    return intake.train_slowness_model(
        Namespace.scratch(spark), inputs.history, inputs.category_map
    )


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each subject's monthly volume in 2022 from historical trend and seasonality."""
    inputs = Inputs(spark, data_dir)
    warehouse = Namespace.scratch(spark)
    forecast_df = forecast.publish_forecast(
        warehouse, inputs.history, inputs.category_map
    )
    return forecast_df.drop("baseline_count")


def service_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster request locations into eight demand-weighted service zones for crew placement."""
    return grouping.cluster_service_zones(
        Namespace.scratch(spark), Inputs(spark, data_dir).history
    )


def seasonal_pattern_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster request types by seasonality into five groups that could share crews."""
    inputs = Inputs(spark, data_dir)
    return grouping.cluster_by_seasonality(inputs.history, inputs.category_map)


def unusual_request_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cases by how anomalous their category, location, month and duration are for their type."""
    inputs = Inputs(spark, data_dir)
    return anomalies.score_case_anomalies(inputs.history, inputs.category_map)

"""Geospatial queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from casemart.places import hotspots, incidents, neighborhoods
from casemart.sources.inputs import Inputs
from casemart.storage.namespace import Namespace


def neighborhood_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lookup table that maps each request location to its neighborhood."""
    inputs = Inputs(spark, data_dir)
    assignments = neighborhoods.assign_neighborhoods(
        inputs.history, inputs.neighborhoods
    )
    return Namespace.scratch(spark).publish(
        neighborhoods.NEIGHBORHOOD_LOOKUP, assignments
    )


def neighborhood_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare neighborhoods by request rate, open cases, resolution time and top subject."""
    inputs = Inputs(spark, data_dir)
    return neighborhoods.build_scorecard(inputs.history, inputs.neighborhoods)


def neighborhood_service_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighborhood's late case rate with the city's, controlling for request type."""
    inputs = Inputs(spark, data_dir)
    return neighborhoods.compute_service_equity(
        inputs.history, inputs.category_map, inputs.neighborhoods
    )


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of requests on a 250-meter grid and flag its local maxima."""
    return hotspots.build_heatmap_grid(Inputs(spark, data_dir).history)


def chronic_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with requests on the same subject in three or more consecutive months."""
    return hotspots.find_monthly_streaks(Inputs(spark, data_dir).history)


def density_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense request clusters with DBSCAN, independent of grid and district boundaries."""
    return hotspots.find_dbscan_clusters(Inputs(spark, data_dir).history)


def nearby_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates of nearby requests from the previous 24 hours, across all channels."""
    inputs = Inputs(spark, data_dir)
    return incidents.find_duplicate_reports(inputs.history, inputs.category_map)


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-type reports by location and time so each incident can be counted once."""
    inputs = Inputs(spark, data_dir)
    return incidents.cluster_incidents(inputs.history, inputs.category_map)


def repeat_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed cases followed within 30 days by a request of the same type and location."""
    inputs = Inputs(spark, data_dir)
    return incidents.find_repeats_after_closure(inputs.history, inputs.category_map)

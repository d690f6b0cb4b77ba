"""K-means clustering for crew planning: service zones and request types with similar seasonality."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    count,
    lit,
    posexplode,
    zeroifnull,
)

from casemart.places.hotspots import count_by_location
from casemart.reports.volume import sum_by_calendar_month, count_monthly_requests
from casemart.schemas import LOCATION_COLUMNS
from casemart.session import run_concurrently
from casemart.storage.namespace import Namespace, Table
from casemart.storage.scratch import materialize

ZONE_CENTERS = Table(
    "zone_centers", {"zone_id": "bigint", "center_x": "double", "center_y": "double"}
)

Centers = list[list[float]]

# The block solver fails when initialization finds fewer than k centers.
_KMEANS_PARAMS = {
    "weightCol": "weight",
    "maxIter": 300,
    "initSteps": 4,
    "solver": "row",
}


def fit_centers(points_df: DataFrame, k: int, tolerance: float, starts: int) -> Centers:
    """Run k-means with ``starts`` different seeds and return the sorted centers of the best fit.

    ``points_df`` holds distinct ``features`` and their ``weight``. The best fit has the most
    non-empty clusters, with ties broken by lowest training cost.
    """
    first_rows = points_df.select("features").take(k + 1)
    if len(first_rows) <= k:
        return sorted(row.features for row in first_rows)

    vectors_df = points_df.withColumn("features", array_to_vector("features"))

    def fit_with_seed(seed: int) -> tuple[int, float, Centers]:
        model = KMeans(k=k, seed=seed, tol=tolerance, **_KMEANS_PARAMS).fit(vectors_df)
        sizes = model.summary.clusterSizes
        nonempty_centers = [
            center.tolist()
            for center, size in zip(model.clusterCenters(), sizes)
            if size
        ]
        return (
            -len(nonempty_centers),
            model.summary.trainingCost,
            sorted(nonempty_centers),
        )

    fit_results = run_concurrently(
        points_df.sparkSession,
        *(partial(fit_with_seed, seed) for seed in range(starts)),
    )
    return min(fit_results)[2]


def nearest_center(coordinate_exprs: list[str], centers: Centers) -> Column:
    """Return the zero-based index of the center nearest to a point given as SQL expressions."""

    def build_squared_distance_sql(center: list[float]) -> str:
        return " + ".join(
            f"pow({expr} - ({center_coord!r}d), 2)"
            for expr, center_coord in zip(coordinate_exprs, center)
        )

    distances = array(
        *(F.expr(build_squared_distance_sql(center)) for center in centers)
    )
    distances = distances.cast("array<double>")
    return array_position(distances, array_min(distances)) - 1


def cluster_service_zones(
    warehouse: Namespace, requests_df: DataFrame, num_zones: int = 8
) -> DataFrame:
    """Publish demand-weighted zone centers and assign each location to the nearest one."""
    locations_df = materialize(count_by_location(requests_df), "places")

    def weighted_mean(value: Column) -> Column:
        return zeroifnull(F.sum(value * col("row_count")) / F.sum("row_count"))

    # Mean-center the coordinates before fitting, as they are very large relative to their spread.
    origin = locations_df.agg(
        *(weighted_mean(col(axis)) for axis in LOCATION_COLUMNS)
    ).first()
    dx, dy = (col(axis) - mean for axis, mean in zip(LOCATION_COLUMNS, origin))
    rms_distance = math.sqrt(
        locations_df.agg(weighted_mean(dx * dx + dy * dy)).first()[0]
    )
    points_df = locations_df.select(
        array(dx, dy).alias("features"), col("row_count").alias("weight")
    )
    center_offsets = fit_centers(
        points_df, num_zones, tolerance=rms_distance / 200, starts=2
    )
    centers = [[x + origin[0], y + origin[1]] for x, y in center_offsets]

    centers_array = lit(centers).cast("array<array<double>>")
    center_exprs = ["center[0] as center_x", "center[1] as center_y"]
    single_row_df = locations_df.sparkSession.range(1, numPartitions=1)
    centers_df = single_row_df.select(
        posexplode(centers_array).alias("zone_id", "center")
    )
    warehouse.publish(ZONE_CENTERS, centers_df.selectExpr("zone_id", *center_exprs))
    return (
        locations_df.withColumn("zone_id", nearest_center(LOCATION_COLUMNS, centers))
        .withColumn("center", centers_array[col("zone_id")])
        .selectExpr(*locations_df.columns, "zone_id", *center_exprs)
    )


def cluster_by_seasonality(
    requests_df: DataFrame, category_map_df: DataFrame, num_clusters: int = 5
) -> DataFrame:
    """Cluster standardized types by seasonality and return their volume, peak month and cluster."""
    counts_df = count_monthly_requests(requests_df, category_map_df)
    type_counts_df = materialize(
        sum_by_calendar_month(counts_df, ["type_name"]), "types"
    )
    share_exprs = [f"months[{month}] / total" for month in range(12)]
    profile = F.expr(f"array({', '.join(share_exprs)}) as features")
    profiles_df = type_counts_df.groupBy(profile).agg(count("*").alias("weight"))
    centers = fit_centers(profiles_df, num_clusters, tolerance=1e-6, starts=6)
    return type_counts_df.select(
        "type_name",
        col("total").alias("rec_count"),
        array_position("months", array_max("months")).alias("peak_month"),
        nearest_center(share_exprs, centers).alias("group_id"),
    )

"""Approximate aggregations that scan the data once and shuffle only sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from casemart.functions.coordinates import has_place
from casemart.functions.times import open_year, resolution_minutes
from casemart.schemas import LOCATION_COLUMNS
from casemart.storage.namespace import Table

PLACE_SKETCHES = Table(
    "place_sketches",
    {
        "open_year": "bigint",
        "subject_name": "string",
        "row_count": "bigint",
        "places": "binary",
    },
)

# 2^14 HyperLogLog registers: at most 16 kB, with a standard error of 0.8 %.
_HLL_LG_CONFIG_K = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Per-task frequent-item sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def place_sketches(requests: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct locations per opening year and subject."""
    return (
        requests.dropna(subset=["open_datetime", "subject_name"])
        .where(has_place())
        .groupBy(open_year(), "subject_name")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*LOCATION_COLUMNS), _HLL_LG_CONFIG_K).alias(
                "places"
            ),
        )
    )


def estimate_distinct_locations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct locations using only the output of :func:`place_sketches`.

    Rows with a null year or subject are totals over that column.
    """
    return sketches.cube("open_year", "subject_name").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("places")).alias("approx_places"),
    )


def estimate_resolution_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 resolution times, per subject and overall (null subject)."""
    percents = [50, 90, 99]
    quantiles = percentile_approx(
        "minutes", [p / 100 for p in percents], _QUANTILE_ACCURACY
    )
    return (
        requests.select("subject_name", resolution_minutes().alias("minutes"))
        .dropna()
        .rollup("subject_name")
        .agg(
            count("*").alias("row_count"),
            *(
                quantiles[index].alias(f"p{p}_minutes")
                for index, p in enumerate(percents)
            ),
        )
    )


def find_frequent_locations(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: all locations with at least ``min_share`` of the geolocated rows.

    No location with less than half that share is returned. The sketch tracks enough locations to
    keep the error below a quarter of ``min_share``, and the cutoff is midway between both bounds.
    """
    top_k = round(2 / min_share)
    max_tracked = round(20 / min_share)
    locations = requests.where(has_place()).select(
        pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group"),
        concat_ws(" ", *LOCATION_COLUMNS).alias("place"),
    )
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    sketches = locations.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(place, {max_tracked}) as sketch"),
        count("*").alias("rows"),
    )
    coordinate_exprs = (
        f"double(split(item, ' ')[{index}]) as {axis}"
        for index, axis in enumerate(LOCATION_COLUMNS)
    )
    # Group by a constant: on empty input, a global aggregation would merge zero sketches and fail.
    return (
        sketches.groupBy(lit("all"))
        .agg(expr(top_k_sql).alias("heaviest"), F.sum("rows").alias("total_rows"))
        .select(inline("heaviest"), "total_rows")
        .where(col("count") >= 0.75 * min_share * col("total_rows"))
        .selectExpr(*coordinate_exprs, "count as approx_rows", "total_rows")
    )

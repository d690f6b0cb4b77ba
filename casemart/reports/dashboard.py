"""Dashboard panels, built only from the stored monthly report without reading requests or facts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, rank, struct, when

from casemart.models.report import MONTH_KEY, MONTHLY_REPORT
from casemart.storage.namespace import Namespace

_TYPE_KEY = ["subject_name", "type_name"]
_GROUP_KEY = [*_TYPE_KEY, *MONTH_KEY]

PANELS = {
    "total": [],
    "subject": ["subject_name"],
    "type": _TYPE_KEY,
    "month": MONTH_KEY,
    "subject_month": ["subject_name", *MONTH_KEY],
    "season": [*_TYPE_KEY, "open_month"],
}


def panels(warehouse: Namespace) -> DataFrame:
    """Return one row per group of each panel in :data:`PANELS`, with unused grouping columns null.

    Each row has the case count, the distinct subject and type counts, and the share and rank by
    volume within the panel. The season panel compares only months of the same type.
    """

    def build_group_struct(panel: str) -> str:
        fields = (
            f"if({name in PANELS[panel]}, {name}, null) as {name}"
            for name in _GROUP_KEY
        )
        return f"struct('{panel}' as panel, {', '.join(fields)})"

    group_counts = (
        warehouse.read(MONTHLY_REPORT)
        .withColumn(
            "group",
            expr(f"explode(array({', '.join(map(build_group_struct, PANELS))}))"),
        )
        .groupBy("group")
        .agg(
            F.sum("rec_count").alias("rec_count"),
            count_distinct("subject_name").alias("subject_count"),
            count_distinct("type_name").alias("type_count"),
        )
        .select("group.*", "rec_count", "subject_count", "type_count")
    )
    window = Window.partitionBy(
        "panel", when(col("panel") == "season", struct(*_TYPE_KEY))
    )
    return group_counts.select(
        "*",
        (col("rec_count") / F.sum("rec_count").over(window)).alias("volume_share"),
        rank()
        .over(window.orderBy(desc("rec_count")))
        .cast("bigint")
        .alias("volume_rank"),
    )

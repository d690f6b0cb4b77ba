"""Tracking of model evaluation metrics on held-out data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from casemart.storage.namespace import Draft, Table

MODEL_METRICS = Table(
    "model_metrics",
    {"model": "string", "metric": "string", "value": "double", "release": "bigint"},
)

_log = logging.getLogger(__name__)


def report_metrics(draft: Draft, model_name: str, metrics_df: DataFrame) -> None:
    """Append the metrics in a single-row DataFrame to :data:`MODEL_METRICS` and log them."""
    release_number = draft.number + 1
    unpivoted_df = metrics_df.unpivot([], metrics_df.columns, "metric", "value")
    metadata_cols = {"model": lit(model_name), "release": lit(release_number)}
    draft.append(MODEL_METRICS, unpivoted_df.withColumns(metadata_cols))
    if _log.isEnabledFor(logging.INFO):
        for row in (
            draft.read(MODEL_METRICS).where(f"release = {release_number}").collect()
        ):
            _log.info("%s: %s = %s", row.model, row.metric, row.value)

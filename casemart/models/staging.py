"""Staging layer: the typed requests that all models read, and their ingestion runs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from casemart.schemas import REQUEST_SCHEMA, to_cast_exprs
from casemart.storage.namespace import Table
from casemart.storage.scratch import materialize

HISTORY = "history"

# Temporary view that jobs use to expose staged requests to ``spark.sql``.
STAGING_VIEW = "staged_requests"

STAGING = Table(
    "staging", REQUEST_SCHEMA | {"open_year": "bigint"}, partition_by=["open_year"]
)


@dataclass(frozen=True)
class Run:
    """A batch of requests. ``rows`` includes ``run_date``, which is null for the historical load."""

    name: str
    rows: DataFrame

    @classmethod
    def of(cls, requests: DataFrame, run_date: date | None = None) -> "Run":
        """Create the run for ``run_date``, or the historical load if no date is given."""
        staged_df = conform_to_staging_schema(requests).withColumn(
            "run_date", lit(run_date).cast("date")
        )
        return cls(run_date.isoformat() if run_date else HISTORY, staged_df)

    @property
    def day(self) -> date | None:
        """The run date, or ``None`` for the historical load."""
        return None if self.name == HISTORY else date.fromisoformat(self.name)


def conform_to_staging_schema(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select and cast the request columns in schema order, followed by any ``extra_cols``."""
    return raw_df.selectExpr(*to_cast_exprs(REQUEST_SCHEMA), *extra_cols)


def union_history_and_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Union history and changes. Historical rows get a null ``run_date``, which sorts first."""
    return Run.of(history).rows.unionByName(
        conform_to_staging_schema(changes, "run_date")
    )


def split_by_run(changes: DataFrame) -> dict[date, DataFrame]:
    """Split changes into one DataFrame per run, in date order.

    The changes are materialized once, partitioned by ``run_date``, to avoid a full scan per run.
    """
    partitioned_df = materialize(changes, "runs", partition_by=["run_date"])
    run_dates = sorted(partitioned_df.agg(collect_set("run_date")).first()[0])
    return {
        run_date: partitioned_df.where(col("run_date") == run_date)
        for run_date in run_dates
    }


def list_ordered_runs(history: DataFrame, changes: DataFrame) -> list[Run]:
    """Return the historical load followed by the incremental runs in date order."""
    changes_by_date = split_by_run(conform_to_staging_schema(changes, "run_date"))
    return [
        Run.of(history),
        *(Run.of(df, run_date) for run_date, df in changes_by_date.items()),
    ]

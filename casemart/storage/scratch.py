"""Materialize intermediate results on shared storage so they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from casemart.storage.files import UniqueDirectory

_temp_dir: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The library's corner of the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, gets a temporary folder in its place.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _create_local_temp_dir()
    return f"{base_dir.rstrip('/')}/casemart"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared scratch directory."""
    return f"{_temp_dir.get() or get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str], **options
) -> None:
    """Write ``df`` as Parquet to a new directory.

    The path isn't exposed until the write completes, so no ``_SUCCESS`` marker is needed.
    Partitioned output still gets one: an empty write would otherwise produce no files, and the
    directory would not exist on an object store.
    """
    marker_options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": bool(partition_by)
    }
    df.write.options(**marker_options, **options).parquet(
        path, partitionBy=list(partition_by)
    )


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    Besides truncating lineage, this gives the planner accurate size statistics. It then broadcasts
    the table only if it is small, and otherwise joins two plain shuffles, the only plan shape in
    which adaptive query execution can split a skewed key.
    """
    path = new_scratch_path(df.sparkSession, label)
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count("*").alias("rows")), label
    )
    return materialized_df, observation.get["rows"]


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it wrote."""
    path = new_scratch_path(spark, label)
    with temporary_scratch(spark):
        df = build_fn()
        write_parquet(df, path, ())
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete any scratch data written inside the block on exit.

    Use for steps that write their results to a namespace, so a long-running job doesn't accumulate
    intermediate tables.
    """
    scratch_dir = UniqueDirectory(spark, get_shared_dir(spark))
    token = _temp_dir.set(scratch_dir.path)
    try:
        yield
    finally:
        _temp_dir.reset(token)
        scratch_dir.remove()


@cache
def _create_local_temp_dir() -> str:
    """Create a temporary directory that is deleted when the process exits."""
    local_dir = tempfile.TemporaryDirectory(
        prefix="casemart-", ignore_cleanup_errors=True
    )
    atexit.register(local_dir.cleanup)
    return local_dir.name

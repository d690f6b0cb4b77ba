"""Read incoming files as a stream and apply each micro-batch to a namespace exactly once.

Requests are edited years after they open, so late data is always accepted and no watermark is set.
Unbounded state is therefore kept in the stored tables rather than in a state store. Each batch
filters the stored rows by its own keys during the scan, and shuffles only the matching rows.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from casemart.schemas import to_ddl
from casemart.sources.inputs import TABLE_SCHEMAS, Inputs
from casemart.storage.namespace import Draft, Namespace
from casemart.storage.scratch import new_scratch_path

REPLAY_BATCHES = 3


def read_input_stream(inputs: Inputs, table: str, files_per_batch: int) -> DataFrame:
    """Read an input table's directory as a file stream with the declared schema."""
    reader = inputs.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        inputs.path(table)
    )


def replayed(
    inputs: Inputs, table: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored input table as a stream of several micro-batches.

    A table with enough files is streamed in place. Otherwise it is first copied into more files.
    """
    df = inputs.read(table)
    if len(df.inputFiles()) < num_batches:
        inputs = Inputs(inputs.spark, new_scratch_path(inputs.spark, "replay"))
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        )
        writer.parquet(inputs.path(table))
        df = inputs.read(table)
    return read_input_stream(
        inputs, table, math.ceil(len(df.inputFiles()) / num_batches)
    )


def build_exactly_once_writer(
    stream: DataFrame,
    warehouse: Namespace,
    job_name: str,
    process_batch: Callable[[Draft, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that publishes ``process_batch(draft, batch)`` as one release per batch.

    Each release records its batch ID to make writes idempotent: if Spark stops before checkpointing
    and replays a batch, that batch is not published again. An older batch ID means the checkpoint
    was lost. This raises an error, because skipping the batch could silently drop rows.
    """
    batch_id_key = f"{job_name}_batch"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = warehouse.latest().notes.get(batch_id_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{job_name} is at batch {last_batch_id}, but its checkpoint at {batch_id}"
            )
        if batch_id > last_batch_id:
            with warehouse.publishing(**{batch_id_key: batch_id}) as draft:
                process_batch(draft, batch)
        else:
            # A stateful operator commits its state only when the batch is computed.
            batch.write.format("noop").mode("append").save()

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.path}/_checkpoints/{job_name}")
        .foreachBatch(publish_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the job last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()

"""Count tokens per document in flat, unindexed token files.

Each file contains only token ids, with a separator id after each document. Files are read in
fixed-size blocks so that a single large file can be processed in parallel, and each block is
scanned for separators independently. A prefix scan over one summary row per block then gives the
number of preceding documents and the end offset of the last one, which may be many blocks earlier.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, zeroifnull

from casemart.storage.scratch import materialize, materialize_with_count

_BLOCKS_PER_TASK = 8


def list_token_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Return the ``path`` and byte ``length`` of matching files without reading their content."""
    files = spark.read.format("binaryFile").options(pathGlobFilter=pattern).load(path)
    return files.select("path", "length")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow filesystem and the path within that filesystem."""
    if path.startswith("/"):
        path = f"file:{path}"
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def count_document_tokens(
    files: DataFrame, separator: int, id_type: str = "<u2", block_tokens: int = 1 << 23
) -> DataFrame:
    """Return one row per document in ``files``, the output of :func:`list_token_files`.

    Each row has the file ``path``, the zero-based ``document`` index within that file, the
    ``start`` token offset, ``n_tokens`` excluding the separator, and whether a separator follows
    (``is_terminated``). Consecutive separators delimit an empty document. Ids after a file's last
    separator form an unterminated document; documents never span files.

    ``id_type`` is the NumPy dtype of a token id. Trailing bytes that don't form a complete id are
    ignored, as are extra columns and rows with a null path or length. An empty file or DataFrame
    produces no rows. Files are deduplicated by path, and a file shorter than its listed length
    fails the job. All files are read eagerly, before this function returns.
    """
    id_dtype = np.dtype(id_type)
    if not np.iinfo(id_dtype).min <= separator <= np.iinfo(id_dtype).max:
        raise ValueError(f"{separator} is no value of {id_type}")

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                num_tokens = min(block_tokens, block["file_tokens"] - block["first"])
                ids = _read_ids(block["path"], block["first"], num_tokens, id_dtype)
                end_offsets = block["first"] + np.flatnonzero(ids == separator)
                if (
                    block["first"] + num_tokens == block["file_tokens"]
                    and ids[-1] != separator
                ):
                    end_offsets = np.append(end_offsets, block["file_tokens"])
                yield batch.slice(row_index, 1).append_column(
                    "ends", pa.array([end_offsets])
                )

    blocks = _plan_blocks(files, id_dtype.itemsize, block_tokens)
    schema = "path string, file_tokens bigint, first bigint, ends array<bigint>"
    return _merge_block_boundaries(
        materialize(blocks.mapInArrow(find_separators, schema), "separators")
    )


def _plan_blocks(files: DataFrame, id_bytes: int, block_tokens: int) -> DataFrame:
    """List block start offsets (``first``), scaling the partition count to bound task size."""
    sizes = files.groupBy("path").agg(
        expr(f"max(length) div {id_bytes} as file_tokens")
    )
    offsets = expr(f"explode(sequence(0L, file_tokens - 1, {block_tokens}L))")
    exploded = sizes.where("path is not null and file_tokens > 0").withColumn(
        "first", offsets
    )
    blocks, num_blocks = materialize_with_count(exploded, "blocks")
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(max(num_blocks // _BLOCKS_PER_TASK, parallelism))


def _read_ids(
    path: str, token_offset: int, num_tokens: int, id_dtype: np.dtype
) -> np.ndarray:
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as file:
        content = file.read_at(
            num_tokens * id_dtype.itemsize, token_offset * id_dtype.itemsize
        )
    if len(content) < num_tokens * id_dtype.itemsize:
        raise OSError(f"{path} is shorter than it was listed")
    return np.frombuffer(content, id_dtype)


def _merge_block_boundaries(blocks: DataFrame) -> DataFrame:
    """Convert per-block document end offsets (``ends``) into one row per document."""
    window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.selectExpr(
        "path", "first", "size(ends) as found", "try_element_at(ends, -1) as last_end"
    )
    prefix_stats = summaries.select(
        "path",
        "first",
        zeroifnull(F.sum("found").over(window)).alias("found_before"),
        coalesce(F.max("last_end").over(window), lit(-1)).alias("end_before"),
    )
    document_spans = blocks.join(prefix_stats, ["path", "first"]).selectExpr(
        "path",
        "file_tokens",
        """inline(transform(ends, (stop, i) -> struct(
            found_before + i as document, if(i = 0, end_before, ends[i - 1]) + 1 as start, stop
        )))""",
    )
    return document_spans.selectExpr(
        "path",
        "document",
        "start",
        "stop - start as n_tokens",
        "stop < file_tokens as is_terminated",
    )

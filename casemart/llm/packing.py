"""Pack tokenized documents into training sequences using online, bounded-space bin packing.

Each task tokenizes its own documents and keeps a fixed number of bins open (Csirik and Johnson,
Algorithmica 2001). A document goes into the fullest bin that has room for it (best fit). If it fits
in none, the fullest bin is emitted and a new one is opened. Chunks in the bins still open at the
end of a task are pooled across several tasks and repacked, longest first. Only these leftovers are
shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from casemart.llm.frames import use_small_batches, sanitize_text
from casemart.llm.tokens import TOKEN_ID_DTYPE, Encoder
from casemart.llm.words import slices
from casemart.storage.scratch import materialize

_PLACEMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_left_over": pa.bool_(),
    }
)

# Each task assigns sequence IDs from its own range. A merge group's repacked leftovers use the
# upper half of the range of the group's first task.
_IDS_PER_TASK = 1 << 33

_get_free_space = attrgetter("free")


class DocumentChunk(NamedTuple):
    """A slice of ``length`` token IDs from a document, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass
class SequenceBin:
    """A training sequence being filled with document chunks."""

    free: int
    pieces: list[DocumentChunk] = field(default_factory=list)


class BestFitPacker:
    """Keeps at most ``limit`` bins of ``length`` tokens in ``open``, sorted fullest first."""

    def __init__(self, length: int, limit: int):
        self._length, self._limit = length, limit
        self.open: list[SequenceBin] = []

    def place(self, chunks: Iterable[DocumentChunk]) -> Iterator[SequenceBin]:
        """Place each chunk in the best-fitting bin, yielding bins as they close."""
        for chunk in chunks:
            best_fit = bisect_left(self.open, chunk.length, key=_get_free_space)
            seq_bin = (
                self.open.pop(best_fit)
                if best_fit < len(self.open)
                else SequenceBin(self._length)
            )
            seq_bin.pieces.append(chunk)
            seq_bin.free -= chunk.length
            insort(self.open, seq_bin, key=_get_free_space)
            if not seq_bin.free or len(self.open) > self._limit:
                yield self.open.pop(0)


def pack_documents(
    documents: DataFrame,
    tokenizer_json: str,
    eos_token_id: int,
    length: int = 4096,
    *,
    open_windows: int = 128,
    tasks_per_merge: int = 16,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id`` and pack the tokens into sequences.

    Returns one row per chunk: ``doc_id``, the chunk's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, the token ``ids`` as little-endian uint32 values, and the
    chunk's ``sequence_id`` and ``offset``. A sequence has no gaps and at most ``length`` tokens.
    Only longer documents are split, into full sequences plus one remainder. Sequence IDs are
    unique but not consecutive, and the packing depends on the input partitioning.

    A null or empty text produces only the EOS token. Every row is packed, including duplicates and
    rows with a null ID. Other columns are ignored, and empty input returns no chunks. A merge task
    holds at most ``tasks_per_merge * open_windows`` bins.
    """
    if min(length, open_windows, tasks_per_merge) < 1:
        raise ValueError("length, open_windows and tasks_per_merge must be positive")
    eos_bytes = np.array(eos_token_id, TOKEN_ID_DTYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        packer = BestFitPacker(length, open_windows)
        sequence_ids = count(TaskContext.get().partitionId() * _IDS_PER_TASK)
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            for row_slice in slices(batch["text"]):
                doc_ids, encoded = batch["doc_id"][row_slice], encoder.encode(
                    batch["text"][row_slice]
                )
                chunks = (
                    chunk
                    for doc_id, token_bytes in zip(
                        doc_ids.to_pylist(), encoded.to_pylist()
                    )
                    for chunk in _split_document(
                        doc_id, token_bytes + eos_bytes, length
                    )
                )
                yield _build_placement_batch(packer.place(chunks), sequence_ids)
        yield _build_placement_batch(packer.open, sequence_ids, is_left_over=True)

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        rows = leftovers.sort_by(sort_keys).select(DocumentChunk._fields).to_pylist()
        chunks = [DocumentChunk(**row) for row in rows]
        packer = BestFitPacker(length, len(chunks))
        sequence_ids = count(leftovers["first_id"][0].as_py() + _IDS_PER_TASK // 2)
        return pa.table(
            _build_placement_batch([*packer.place(chunks), *packer.open], sequence_ids)
        )

    use_small_batches(documents.sparkSession)
    schema = from_arrow_schema(_PLACEMENT_SCHEMA)
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    packed = materialize(texts.mapInArrow(pack_partition, schema), "pieces")
    first_id = col("sequence_id") - col("sequence_id") % (
        tasks_per_merge * _IDS_PER_TASK
    )
    merge_groups = (
        packed.where("is_left_over")
        .withColumn("first_id", first_id)
        .groupBy("first_id")
    )
    merged = merge_groups.applyInArrow(merge_leftovers, schema)
    return merged.unionByName(packed.where("not is_left_over")).drop("is_left_over")


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded token ``ids`` and chunk ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    token_bytes = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks)
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", token_bytes.alias("ids"), offsets)


def _split_document(
    doc_id: int | None, token_bytes: bytes, length: int
) -> Iterator[DocumentChunk]:
    itemsize = TOKEN_ID_DTYPE.itemsize
    n_tokens = len(token_bytes) // itemsize
    for start in range(0, n_tokens, length):
        stop = min(start + length, n_tokens)
        yield DocumentChunk(
            doc_id,
            start,
            stop - start,
            n_tokens,
            token_bytes[start * itemsize : stop * itemsize],
        )


def _build_placement_batch(
    bins: Iterable[SequenceBin],
    sequence_ids: Iterator[int],
    *,
    is_left_over: bool = False,
) -> pa.RecordBatch:
    rows = []
    for seq_bin, sequence_id in zip(bins, sequence_ids):
        offset = 0
        for chunk in seq_bin.pieces:
            rows.append((*chunk, sequence_id, offset, is_left_over))
            offset += chunk.length
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_PLACEMENT_SCHEMA))
    )

"""Tests for sequence packing: online best-fit placement and round-tripping of token IDs."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
from tokenizers import Tokenizer

from casemart.llm.packing import (
    BestFitPacker,
    DocumentChunk,
    assemble_sequences,
    pack_documents,
)
from casemart.llm.queries import packed_pieces
from tests.llm.support import (
    documents,
    run_duckdb_query,
    prose,
    with_conflicting_columns,
)


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> np.ndarray:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def get_sequence_lengths(chunks) -> dict[int, int]:
    """Return each sequence's length, asserting that its chunks are contiguous from offset 0."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return lengths


def test_packer_uses_best_fit_and_closes_fullest_window():
    def get_chunk_lengths(windows):
        return [[chunk.length for chunk in window.pieces] for window in windows]

    packer = BestFitPacker(length=10, limit=2)
    chunks = [
        DocumentChunk(None, 0, length, length, b"")
        for length in (5, 7, 2, 10, 6, 4, 3, 9)
    ]
    assert get_chunk_lengths(packer.place(chunks)) == [[10], [7, 2], [6, 4]]
    assert get_chunk_lengths(packer.open) == [[9], [5, 3]]


def test_every_token_is_in_exactly_one_chunk(spark, tokenizer_json):
    rng = Random(1)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rows = [(n, prose(rng, rng.randrange(25))) for n in range(400)]
    rows += [
        (400, None),
        (401, ""),
        (402, "a " * 63),
        (403, "a " * 64),
        (None, "no id"),
        rows[0],
    ]
    rows += [(404, prose(rng, 20_000))]
    input_df = with_conflicting_columns(documents(spark, rows, parts=5))
    packed_df = pack_documents(
        input_df, tokenizer_json, 2, 64, open_windows=4, tasks_per_merge=2
    )
    chunks = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = encode_with_eos(tokenizer, text)
        spans = {start: ids[start : start + 64] for start in range(0, len(ids), 64)}
        expected.update(
            (doc_id, offset, len(span), len(ids), span.tobytes())
            for offset, span in spans.items()
        )
    assert Counter(tuple(chunk[:5]) for chunk in chunks) == expected
    assert max(get_sequence_lengths(chunks).values()) == 64

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
        assert chunk.offset in sequences[chunk.sequence_id].offsets


def test_merges_partial_sequences_across_tasks(spark, tokenizer_json):
    input_df = documents(spark, [(n, "a b c") for n in range(16)], parts=8)
    chunks = pack_documents(input_df, tokenizer_json, 2, 32).collect()
    assert list(get_sequence_lengths(chunks).values()) == [32, 32]


def test_empty_table(spark, tokenizer_json):
    assert pack_documents(documents(spark, []), tokenizer_json, 2).isEmpty()


def test_query_has_correct_checksums_and_low_padding(spark, data_dirs, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rows = run_duckdb_query(
        data_dirs["medium"], "SELECT doc_id, text FROM documents"
    ).to_pylist()
    ids_by_doc = {
        row["doc_id"]: encode_with_eos(tokenizer, row["text"]) for row in rows
    }
    chunks = packed_pieces(spark, data_dirs["medium"]).collect()

    for chunk in chunks:
        token_ids = ids_by_doc[chunk.doc_id]
        assert chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
    lengths = get_sequence_lengths(chunks).values()
    assert sum(lengths) == sum(map(len, ids_by_doc.values()))
    assert max(lengths) == 4096
    assert sum(lengths) > 0.985 * 4096 * len(lengths)

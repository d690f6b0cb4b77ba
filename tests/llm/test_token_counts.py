"""Tests that the separator scan recovers document boundaries from flat token files."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import substring_index

from casemart.llm.token_counts import count_document_tokens, list_token_files
from tests.llm.support import table, with_conflicting_columns
from tests.support.rows import bag

FILES_SCHEMA = "path string, length bigint"

# A misaligned read across the first two token IDs yields the separator's bytes.
SEPARATOR, IDS = 0x0102, [0x0200, 0x0001, 7]


@pytest.mark.parametrize(
    "id_type, block_tokens", [("<u2", 1), ("<u2", 16), ("<u4", 7), (">u2", 9999)]
)
def test_round_trip(spark, tmp_path, id_type, block_tokens):
    rng, expected = Random(1), Counter()
    files = {
        "plain": (
            [15, 15, 0, 0, 16, 200, *(rng.randrange(20) for _ in range(30))],
            True,
        ),
        "cut short 100% é": ([0, 31, 50], False),
        "unseparated": ([70], False),
        "only-separators": ([0] * 20, True),
        "empty": ([], True),
    }
    for name, (lengths, is_complete) in files.items():
        ids = []
        for doc_index, length in enumerate(lengths):
            is_terminated = is_complete or doc_index < len(lengths) - 1
            expected[f"{name}.bin", doc_index, len(ids), length, is_terminated] += 1
            ids += rng.choices(IDS, k=length) + [SEPARATOR] * is_terminated
        trailing_byte = b"" if is_complete else b"\x02"
        (tmp_path / f"{name}.bin").write_bytes(
            np.array(ids, id_type).tobytes() + trailing_byte
        )
    (tmp_path / "notes.txt").write_text("not tokens")

    files_df = list_token_files(spark, str(tmp_path), "*.bin")
    files_df = files_df.union(files_df).union(
        table(spark, FILES_SCHEMA, [(None, 4), ("/unsized", None)])
    )
    counts_df = count_document_tokens(files_df, SEPARATOR, id_type, block_tokens)
    assert (
        bag(counts_df.withColumn("path", substring_index("path", "/", -1))) == expected
    )


def test_no_files(spark):
    files_df = with_conflicting_columns(table(spark, "path string", []))
    assert count_document_tokens(
        files_df.withColumn("length", files_df.length.cast("int")), 0
    ).isEmpty()


def test_file_truncated_after_listing_fails_job(spark, tmp_path):
    (tmp_path / "tokens").write_bytes(bytes(10))
    with pytest.raises(PythonException, match="shorter than it was listed"):
        count_document_tokens(
            table(spark, FILES_SCHEMA, [(str(tmp_path / "tokens"), 20)]), 0
        )


def test_rejects_separator_outside_dtype_range(spark):
    with pytest.raises(ValueError, match="no value"):
        count_document_tokens(table(spark, FILES_SCHEMA, []), 1 << 16)

"""Tests that differences decoded from sketches match exact set differences."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from casemart.llm.fingerprints import (
    SKETCH_WIDTHS,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    fingerprint_documents,
    build_text_sketch,
)
from tests.llm.support import documents, table, with_conflicting_columns

PAIRS_SCHEMA = "old string, new string"


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def sketch_version_pairs(spark, pairs):
    df = table(spark, PAIRS_SCHEMA, pairs)
    return df.select(
        "old",
        "new",
        build_text_sketch("old").alias("a"),
        build_text_sketch("new").alias("b"),
    )


def test_decodes_added_and_removed_digests_and_widens_sketch_as_needed(spark):
    rng = Random(1)
    pairs = [
        tuple(
            make_paragraphs(rng.choices(range(size), k=rng.randrange(size)))
            for _ in "ab"
        )
        for size in [3, 10, 30, 100, 300] * 20
    ]
    pairs += [(make_paragraphs(range(30_000)), make_paragraphs(range(10_000, 35_000)))]
    pairs += [(None, None), (None, "\n \n"), ("", "a"), ("a\r\n\nb", " b\na\na")]
    comparisons = sketch_version_pairs(spark, pairs).withColumn(
        "found", compare_versions(col("a"), col("b"))
    )

    rows = comparisons.collect()
    for row in rows:
        old, new = set(row.a.digests), set(row.b.digests)
        assert (row.found.removed, row.found.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        old_lines, new_lines = (
            {line.strip() for line in (text or "").split("\n")} - {""}
            for text in row[:2]
        )
        jaccard = (
            len(old_lines & new_lines) / len(old_lines | new_lines)
            if old_lines | new_lines
            else 1
        )
        assert row.found.likeness == pytest.approx(jaccard)
    assert {row.found.width for row in rows} >= {
        SKETCH_WIDTHS[0],
        SKETCH_WIDTHS[1],
        SKETCH_WIDTHS[3],
    }


def test_stored_fingerprints_recover_small_edit_in_long_text(spark):
    long_text = make_paragraphs(range(5000))
    pairs = [
        (long_text, make_paragraphs(range(1, 5002))),
        (long_text, make_paragraphs(range(900, 5000))),
    ]
    fingerprints = sketch_version_pairs(spark, pairs).select(
        *(fingerprint(col(name)).alias(name) for name in "ab")
    )
    results = fingerprints.withColumn(
        "found", compare_fingerprints(col("a"), col("b"))
    ).collect()

    digests = (xxhash64(lit(make_paragraphs([number]))) for number in (0, 5000, 5001))
    removed, *added = spark.range(1).select(*digests).first()
    assert sorted((row.found for row in results), key=bool) == [
        None,
        ([removed], sorted(added)),
    ]
    assert max(len(row.a) for row in results) < 2100


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "a\nb"), (3, "a\nb"), (None, "b\n\na"), (4, "a\nB")]
    input_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "fingerprint", lit(0)
    )
    results = fingerprint_documents(input_df).collect()
    by_id = {row.doc_id: row.fingerprint for row in results}
    assert len(results) == len(rows)
    assert by_id[1] == by_id[2] != by_id[3] == by_id[None] != by_id[4]
    assert fingerprint_documents(documents(spark, [])).isEmpty()

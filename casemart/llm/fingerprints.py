"""Document fingerprints for paragraph-level diffs between versions.

A fingerprint is a small :mod:`~casemart.llm.bloom_lookup` sketch of a text's distinct paragraphs.
About 30 differing paragraphs can be recovered from two fingerprints, regardless of document length.
For larger diffs, the sketches are rebuilt at increasing widths until peeling succeeds.
All operations are row-level expressions, so no shuffle is required.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    array_size,
    btrim,
    coalesce,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from casemart.llm.bloom_lookup import (
    bind_once,
    deserialize_sketch,
    peel_sketch,
    sketch,
    subtract_sketches,
    serialize_sketch,
)

# The fingerprint width, followed by the retry widths. Empty cells are free, so the steps are large.
SKETCH_WIDTHS = tuple(1 << bits for bits in range(4, 29, 4))


def paragraph_digests(text: Column | str) -> Column:
    """Return the ``xxhash64`` of each distinct paragraph, defined as a trimmed, non-blank line.

    Null or empty text returns an empty array.
    """
    lines = split(coalesce(text, lit("")), "\n")
    paragraphs = array_remove(
        transform(lines, lambda line: btrim(line, lit(" \t\r"))), ""
    )
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def build_text_sketch(text: Column | str) -> Column:
    """Build a struct of paragraph ``digests`` and their ``sketch``, reusable across comparisons."""

    def with_sketch(digests: Column) -> Column:
        return struct(
            digests.alias("digests"),
            sketch(digests, lit(SKETCH_WIDTHS[0])).alias("sketch"),
        )

    return bind_once(paragraph_digests(text), with_sketch)


def fingerprint(text_sketch: Column) -> Column:
    """Serialize a :func:`build_text_sketch` result to a fingerprint of up to about 2,000 characters.

    Paragraph order and duplicate paragraphs do not affect the fingerprint.
    """
    return serialize_sketch(text_sketch["sketch"])


def fingerprint_documents(documents_df: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full ``text``, treating null as empty.

    Preserves all rows, including duplicates, and overwrites any existing ``fingerprint`` column.
    Empty input returns an empty DataFrame.
    """
    return documents_df.withColumn(
        "fingerprint", fingerprint(build_text_sketch("text"))
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Recover the ``removed`` and ``added`` paragraph digests from two stored fingerprints.

    Returns null if either fingerprint is null or too many paragraphs differ.
    """
    return peel_sketch(
        subtract_sketches(deserialize_sketch(old), deserialize_sketch(new)),
        lit(SKETCH_WIDTHS[0]),
    )


def compare_versions(old: Column, new: Column) -> Column:
    """Compute the paragraph diff between two :func:`build_text_sketch` results.

    Returns a struct with the ``removed`` and ``added`` paragraph digests, the ``width`` at which
    peeling succeeded, and ``likeness``: the Jaccard similarity of the two paragraph sets, which is
    1 if both are empty.
    """

    def try_peel(difference: Column, width: Column) -> Column:
        return struct(
            peel_sketch(difference, width).alias("sides"), width.alias("width")
        )

    def retry_if_failed(attempt: Column, width: Column) -> Column:
        difference = subtract_sketches(
            sketch(old["digests"], width), sketch(new["digests"], width)
        )
        return when(attempt["sides"].isNull(), try_peel(difference, width)).otherwise(
            attempt
        )

    def build_result(attempt: Column) -> Column:
        removed = attempt["sides"]["removed"]
        added = attempt["sides"]["added"]
        intersection_size = size(old["digests"]) - array_size(removed)
        union_size = size(old["digests"]) + array_size(added)
        return struct(
            removed.alias("removed"),
            added.alias("added"),
            attempt["width"].alias("width"),
            when(union_size == 0, 1.0)
            .otherwise(intersection_size / union_size)
            .alias("likeness"),
        )

    first_attempt = try_peel(
        subtract_sketches(old["sketch"], new["sketch"]), lit(SKETCH_WIDTHS[0])
    )
    return aggregate(
        lit(list(SKETCH_WIDTHS[1:])), first_attempt, retry_if_failed, build_result
    )

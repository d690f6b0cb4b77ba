"""Remove boilerplate lines shared by many documents, such as menus, notices and signatures.

Counts and joins use only line hashes and positions. The full texts are shuffled once, to join them
with the positions of the lines to drop.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from casemart.llm.frames import pack_rows, unpack_rows
from casemart.operators.skew import join_lookup
from casemart.storage.scratch import materialize, materialize_result

# Characters trimmed from both ends of a line before comparison.
_ASCII_WHITESPACE = "\t\n\v\f\r "


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    *,
    counts: bool = False
) -> DataFrame:
    """Remove lines from ``text`` whose key occurs in at least ``min_documents`` documents.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines with keys
    shorter than ``min_length`` are never dropped. Remaining lines keep their content and order.

    All rows are kept, with an empty text if every line is dropped. A null text counts as one empty
    line and stays null. Document frequency is based on distinct ``doc_id`` values: duplicate IDs
    count once, and rows with a null ID are cleaned but not counted. If ``counts`` is true, the
    columns ``n_lines`` (before dropping) and ``n_dropped`` are added or replaced. All other columns
    pass through. A text may have any number of lines, and empty input returns no rows.
    """
    drop_positions = materialize_result(
        documents.sparkSession,
        lambda: _find_repeated_line_positions(documents, min_documents, min_length),
        "dropped-lines",
    )
    joined = pack_rows(documents, version=_document_version_key()).join(
        drop_positions, "version", "left"
    )
    with_lines = joined.select(
        "row", "positions", _split_lines("row.text").alias("lines")
    )

    n_lines = size("lines")
    keep_positions = array_except(sequence(lit(0), n_lines - 1), "positions")
    cleaned_text = array_join(
        transform(keep_positions, lambda pos: col("lines")[pos]), "\n"
    )
    output_cols = {
        "text": when(isnull("positions"), col("row.text")).otherwise(cleaned_text)
    }
    if counts:
        output_cols["n_lines"] = n_lines.cast("bigint")
        output_cols["n_dropped"] = zeroifnull(array_size("positions")).cast("bigint")
    return unpack_rows(with_lines, **output_cols)


def _find_repeated_line_positions(
    documents: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the ``positions`` of frequent lines for each document ``version`` that has any."""
    lines = documents.select(
        "doc_id", _document_version_key().alias("version"), "text"
    ).select(
        "doc_id", "version", posexplode(_split_lines("text")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(_ASCII_WHITESPACE)))
    normalized = trimmed.where(length("line") >= min_length).withColumn(
        "line", _ascii_lower("line")
    )
    hashed = materialize(normalized.withColumn("line", _hash128(col("line"))), "lines")

    doc_frequencies = hashed.groupBy("line").agg(
        count_distinct("doc_id").alias("documents")
    )
    frequent_lines = doc_frequencies.where(col("documents") >= min_documents).select(
        "line"
    )
    matches = join_lookup(
        hashed, materialize(frequent_lines, "frequent-lines"), ["line"]
    )
    return matches.groupBy("version").agg(collect_set("position").alias("positions"))


def _split_lines(column: str) -> Column:
    return split(coalesce(column, lit("")), "\n")


def _ascii_lower(column: str) -> Column:
    """Lowercase A-Z only.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is used
    only for pure ASCII strings.
    """
    is_ascii = length(column) == octet_length(column)
    translated = translate(column, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(column)).otherwise(translated)


def _document_version_key() -> Column:
    """Build a join key that separates texts sharing an ID and avoids skew from duplicate texts."""
    return _hash128(col("doc_id"), col("text"))


def _hash128(*cols: Column) -> Column:
    """Compute a 128-bit hash, since 64 bits would produce collisions across 100 billion lines."""
    return struct(xxhash64(*cols).alias("high"), xxhash64(lit(1), *cols).alias("low"))

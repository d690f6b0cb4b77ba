"""Invertible Bloom lookup tables as column expressions (Eppstein et al., SIGCOMM 2011).

A sketch of a set of 64-bit digests has three rows of ``width`` cells. Each digest is hashed to one
cell per row, and a cell stores the count of its digests, their XOR and the XOR of their checksums.
Subtracting one sketch from another cancels the digests common to both sets. A *pure* cell is left
with exactly one digest, which can be recovered and removed from its other cells, possibly making
them pure too. This peeling recovers the full symmetric difference unless it is too large for the
width.

A sketch is stored as a sorted array of its non-empty cells. Each operation sorts and merges these
arrays, so its cost is near-linear rather than quadratic in the number of digests.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

NUM_HASHES = 3

# Decoding fails if peeling has not finished after this many rounds.
_MAX_PEEL_ROUNDS = 16

# The count that a digest present in only one set contributes to the difference sketch.
_SIDE_SIGNS = {"removed": 1, "added": -1}


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def sketch(digests: Column, width: Column) -> Column:
    """Build a sketch from an array of distinct digests."""
    return _sum_cell_entries(_build_cell_entries(digests, 1, width))


def subtract_sketches(left: Column, right: Column) -> Column:
    """Return the cell-wise difference of two sketches of the same width."""
    negated = transform(
        right,
        lambda cell: _build_cell(
            cell["index"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    return _sum_cell_entries(concat(left, negated))


def peel_sketch(difference: Column, width: Column) -> Column:
    """Decode the digests only in the first set (``removed``) and only in the second (``added``).

    Both arrays are sorted. The result is null if the sketch width was too small to decode them.
    """

    def peel_round(state: Column, _: Column) -> Column:
        def remove_pure_digests(pure_digests: Column) -> Column:
            inverse_entries = (
                _build_cell_entries(pure_digests[side], -sign, width)
                for side, sign in _SIDE_SIGNS.items()
            )
            cells = _sum_cell_entries(concat(state["cells"], *inverse_entries)).alias(
                "cells"
            )
            recovered = (
                concat(state[side], pure_digests[side]).alias(side)
                for side in _SIDE_SIGNS
            )
            is_stalled = (
                size(pure_digests["removed"]) + size(pure_digests["added"]) == 0
            )
            return when(~is_stalled, struct(cells, *recovered))

        has_cells = array_size(state["cells"]) > 0
        return when(
            has_cells,
            bind_once(_find_pure_cell_digests(state["cells"]), remove_pure_digests),
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        decoded = struct(*(sort_array(state[side]).alias(side) for side in _SIDE_SIGNS))
        return when(array_size(state["cells"]) == 0, decoded)

    empty_array = array().cast("array<bigint>")
    initial_state = struct(
        difference.alias("cells"), *(empty_array.alias(side) for side in _SIDE_SIGNS)
    )
    return aggregate(
        sequence(lit(1), lit(_MAX_PEEL_ROUNDS)), initial_state, peel_round, finalize
    )


def serialize_sketch(cells: Column) -> Column:
    """Serialize a sketch to a string with four hexadecimal numbers per cell."""

    def serialize_cell(cell: Column) -> Column:
        return concat_ws(
            ".",
            *(F.hex(cell[field]) for field in ("index", "count", "digests", "checks"))
        )

    return concat(lit("["), array_join(transform(cells, serialize_cell), " "), lit("]"))


def deserialize_sketch(text: Column) -> Column:
    """Parse a sketch from the string produced by :func:`serialize_sketch`."""

    def parse_cell(hex_fields: Column) -> Column:
        index, count, digest_xor, checksum_xor = (
            conv(hex_fields[i], 16, -10).cast("long") for i in range(4)
        )
        return _build_cell(
            index.cast("int"), count.cast("int"), digest_xor, checksum_xor
        )

    serialized_cells = regexp_extract_all(text, lit("[0-9A-F.]+"), 0)
    return transform(
        transform(serialized_cells, lambda cell: split(cell, r"\.")), parse_cell
    )


def _build_cell(
    index: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    return struct(
        index.alias("index"),
        count.alias("count"),
        digest_xor.alias("digests"),
        checksum_xor.alias("checks"),
    )


def _build_cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Build one cell entry per digest and sketch row.

    The hash is salted with ``width``, so each width assigns digests to cells independently.
    """

    def build_digest_entries(digest: Column) -> Column:
        indexes = (
            row * width + pmod(F.hash(width + row, digest), width)
            for row in range(NUM_HASHES)
        )
        return array(
            *(
                _build_cell(index, lit(count), digest, xxhash64(digest))
                for index in indexes
            )
        )

    return flatten(transform(digests, build_digest_entries))


def _find_pure_cell_digests(cells: Column) -> Column:
    """Return the checksum-verified digests of pure cells, split into ``removed`` and ``added``."""

    def get_pure_digests(sign: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == sign) & (
                xxhash64(cell["digests"]) == cell["checks"]
            )

        return array_distinct(F.filter(cells, is_pure)["digests"])

    return struct(
        *(get_pure_digests(sign).alias(side) for side, sign in _SIDE_SIGNS.items())
    )


def _sum_cell_entries(entries: Column) -> Column:
    """Aggregate entries by cell index and drop cells that cancel out to zero."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        digest_xor, checksum_xor = (
            acc[field].bitwiseXOR(entry[field]) for field in ("digests", "checks")
        )
        return _build_cell(
            acc["index"], acc["count"] + entry["count"], digest_xor, checksum_xor
        )

    def aggregate_by_index(sorted_entries: Column) -> Column:
        def get_run_end(entry: Column, position: Column) -> Column:
            return when(
                ~entry["index"].eqNullSafe(get(sorted_entries, position + 1)["index"]),
                position + 1,
            )

        def sum_run(start: Column, stop: Column) -> Column:
            return aggregate(
                F.slice(sorted_entries, start + 2, stop - start - 1),
                sorted_entries[start],
                merge_entry,
            )

        def sum_runs(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda stop, i: sum_run(zeroifnull(get(run_ends, i - 1)), stop),
            )

        return bind_once(
            F.filter(
                transform(sorted_entries, get_run_end), lambda end: end.isNotNull()
            ),
            sum_runs,
        )

    def is_nonempty(cell: Column) -> Column:
        return (cell["count"] != 0) | (cell["digests"] != 0) | (cell["checks"] != 0)

    return F.filter(bind_once(sort_array(entries), aggregate_by_index), is_nonempty)

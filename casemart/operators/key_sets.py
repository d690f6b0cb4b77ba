"""Split a large table by a set of keys, shuffling only the rows that might match."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from casemart.operators import skew
from casemart.operators.upserts import filter_by_keys
from casemart.storage.scratch import materialize

# Bloom filter size in 64-bit words; each key sets four bits in one word. At ten million keys the
# false positive rate is about 1 in 17. A higher rate shuffles more rows but never changes results.
_SIEVE_WORDS = 2**20


@dataclass(frozen=True)
class KeySet:
    """A set of bounded-width keys, matched against columns with the same names and types.

    Small sets are broadcast directly. For large sets, only a Bloom filter (``sieve``) is
    broadcast. Null keys never match.
    """

    keys: DataFrame
    sieve: DataFrame | None = None

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySet":
        """Build a key set from ``keys``, which is read more than once."""
        if keys.count() <= skew.BROADCAST_ROWS:
            return cls(broadcast(keys))
        word_index, mask = _bloom_word_and_mask(keys.columns)
        bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        return cls(keys, materialize(bloom_filter, "sieve"))

    def sift(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into candidate matches and definite non-matches. Equal keys stay together."""
        if self.sieve is None:
            return self._having(table), self._lacking(table)
        word_index, mask = _bloom_word_and_mask(self.keys.columns)
        joined_df = table.join(
            broadcast(self.sieve), word_index == col("_word"), "left"
        )
        may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        candidate_df = joined_df.where(may_match)
        unmatched_df = joined_df.where(~may_match)
        return candidate_df.select(table.columns), unmatched_df.select(table.columns)

    def matching(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set (semi join)."""
        candidate_df, _ = self.sift(table)
        return candidate_df if self.sieve is None else self._having(candidate_df)

    def others(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in the set (anti join)."""
        candidate_df, unmatched_df = self.sift(table)
        return (
            unmatched_df
            if self.sieve is None
            else unmatched_df.union(self._lacking(candidate_df))
        )

    def _having(self, table: DataFrame) -> DataFrame:
        return filter_by_keys(table, self.keys).select(table.columns)

    def _lacking(self, table: DataFrame) -> DataFrame:
        return table.join(self.keys, self.keys.columns, "left_anti").select(
            table.columns
        )


def _bloom_word_and_mask(key: list[str]) -> tuple[Column, Column]:
    """Return a key's word index and bit mask in the Bloom filter."""
    hash_expr = f"xxhash64({', '.join(key)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in (40, 46, 52, 58)
    )
    return expr(f"pmod({hash_expr}, {_SIEVE_WORDS})"), expr(" | ".join(bit_exprs))

"""Executor-side operations for a MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each text has one label per tree: the tree index followed by one symbol for each of the tree's
MinHash functions. Two texts match on a symbol with probability equal to the Jaccard similarity of
their shingle sets. Sorted labels form a flattened prefix trie: each node is a contiguous range of
labels with a common prefix, and shorter prefixes match less similar texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemart.llm import words

SYMBOL_DTYPE = np.dtype(">u2")

# Number of histogram bins for the similarities of verified matches, between the threshold and 1.
BANDS = 20

# Every MinHash function scans the batch, so its shingles should fit in a core's CPU cache.
_SIGNATURE_BATCH_BYTES = 1 << 20
_SHINGLE_BATCH_SIZE = 2048

# Relative safety margin on the bound that guarantees a match; well above any rounding error.
_EPSILON = 1e-9

MATCH_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "root": pa.int64(),
        "links": pa.int64(),
        "bands": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class LSHForest:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, split on whitespace and lowercased. A shorter
    text forms a single shingle. ``recall`` is the fraction of matches the search is expected to find.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999_999
    trees: int = 32
    depth: int = 8
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.trees, self.depth) < 1
        ):
            raise ValueError("the threshold must be in (0, 1], and the sizes positive")
        if self.chance(self.threshold, 1) < self.recall:
            raise ValueError(
                f"{self.trees} trees can't reach a recall of {self.recall}"
            )

    def chance(self, similarity, depth: int):
        """Return the probability that two texts share a ``depth``-symbol prefix in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def least_depth(self) -> int:
        """The prefix length that meets the target recall even if all matches are at the threshold."""
        return self.depth_for([0] * BANDS, self.depth)

    def depth_for(self, band_counts: Sequence[int], searched_depth: int) -> int:
        """Return the longest prefix length expected to meet the target recall on this corpus.

        ``band_counts`` is the similarity histogram of matches found down to ``searched_depth``
        symbols. Each match is weighted by its inverse detection probability, and one extra match
        is assumed at the threshold.
        """
        similarities = np.linspace(self.threshold, 1, BANDS, endpoint=False)
        estimated_counts = np.array(band_counts) / self.chance(
            similarities, searched_depth
        )
        estimated_counts[0] += 1
        for depth in range(searched_depth, 1, -1):
            if (
                np.average(self.chance(similarities, depth), weights=estimated_counts)
                >= self.recall
            ):
                return depth
        return 1

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of 64-bit shingle hashes and the shingle count for each text."""
        tokenized = words.split_words(pc.utf8_lower(texts))
        lengths = np.diff(tokenized.offsets)
        padding = self.shingle_words - 1
        hashes = words.hash_words(tokenized.vocabulary)[tokenized.codes]
        padded = np.insert(hashes, np.repeat(tokenized.offsets[1:], padding), 0)
        sums = np.zeros(max(len(padded) - padding, 0), np.uint64)
        for offset, factor in enumerate(self._odd_numbers(self.shingle_words)):
            sums += padded[offset : offset + len(sums)] * factor

        counts = np.where(lengths > 0, np.maximum(lengths - padding, 1), 0)
        skipped = words.lengths_to_offsets(lengths + padding - counts)[:-1]
        return (
            words.mix64(sums[np.arange(counts.sum()) + np.repeat(skipped, counts)]),
            counts,
        )

    def labels(self, texts: pa.Array) -> pa.ListArray:
        """Compute one label per tree for each text. Texts with no words get an empty list."""
        factors = self._odd_numbers(self.trees * self.depth).astype(np.uint32)
        signatures = [np.empty((0, len(factors)), SYMBOL_DTYPE)]
        has_words = [np.empty(0, bool)]
        for chunk in words.slices(texts, _SIGNATURE_BATCH_BYTES):
            shingles, counts = self.shingles(texts[chunk])
            values, starts = (
                shingles.astype(np.uint32),
                words.lengths_to_offsets(counts[counts > 0])[:-1],
            )
            permuted = np.empty_like(values)
            minhashes = [
                np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
                for factor in factors
            ]
            signatures.append(np.column_stack(minhashes).astype(SYMBOL_DTYPE))
            has_words.append(counts > 0)

        symbols = np.vstack(signatures).reshape(-1, self.trees, self.depth)
        labels = np.insert(symbols, 0, np.arange(self.trees), axis=2).astype(
            SYMBOL_DTYPE, order="C"
        )
        label_type = pa.binary(SYMBOL_DTYPE.itemsize * (self.depth + 1))
        flat = pa.Array.from_buffers(
            label_type, len(labels) * self.trees, [None, pa.py_buffer(labels)]
        )
        offsets = words.lengths_to_offsets(
            np.concatenate(has_words) * self.trees
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, flat.cast(pa.binary()))

    def matched_depths(self, sorted_labels: pa.Array) -> np.ndarray:
        """Return each label's trie depth: the length of its longest common prefix with a neighbor.

        The first and last labels have a neighbor outside this batch, so they get the full depth.
        """
        symbols = self._symbols(sorted_labels)
        prefix_lengths = (
            np.logical_and.accumulate(symbols[1:] == symbols[:-1], axis=1).sum(axis=1)
            - 1
        )
        padded = np.pad(prefix_lengths, 1, constant_values=self.depth)
        return np.maximum(padded[1:], padded[:-1])[: len(symbols)].astype(np.int32)

    def consensus(self, texts: pa.Array) -> bytes:
        """Return the sorted hashes of the shingles that occur in more than half of the texts."""
        shingles, doc_freqs = np.unique(
            np.concatenate(self._sets(texts)), return_counts=True
        )
        return shingles[2 * doc_freqs > len(texts)].tobytes()

    def are_close(self, texts: pa.Array, consensuses: pa.Array) -> pa.BooleanArray:
        """Flag texts so close to their :meth:`consensus` that any two sharing it must match.

        If two texts are missing m1 and m2 of the n consensus shingles and have e1 and e2 extra
        shingles, their similarity is at least (n - m1 - m2) / (n + e1 + e2). This meets the
        threshold t if both satisfy m + t * e <= (1 - t) * n / 2, the condition checked here.
        """
        tolerance = (1 - self.threshold) * (1 - _EPSILON) / 2
        is_close = []
        for chunk in words.slices(texts, _SIGNATURE_BATCH_BYTES):
            for hashes, consensus in zip(self._sets(texts[chunk]), consensuses[chunk]):
                consensus_hashes = np.frombuffer(consensus.as_py(), np.uint64)
                overlap = len(
                    np.intersect1d(hashes, consensus_hashes, assume_unique=True)
                )
                missing = len(consensus_hashes) - overlap
                extra = len(hashes) - overlap
                is_close.append(
                    missing + self.threshold * extra
                    <= tolerance * len(consensus_hashes)
                )
        return pa.array(is_close, pa.bool_())

    def verify(self, tile: pa.Table, depth: int, searched_depth: int) -> pa.Table:
        """Verify candidate pairs within one block of texts or between two blocks.

        Candidates are pairs whose longest common prefix has at least ``depth`` symbols but fewer
        than ``searched_depth``. Returns one :data:`MATCH_SCHEMA` row per matched text: ``links``
        counts the documents of the texts it matches, and ``root`` is the smallest text ID in its
        connected component within the tile. A tile of near-duplicates therefore yields one row per
        text rather than per pair. The first row also holds the similarity histogram in ``bands``.
        """
        tile = tile.sort_by("text_id")
        block, left_block, right_block = (
            tile[name].to_numpy() for name in ("block", "one", "other")
        )
        left = np.flatnonzero(block == left_block)
        right = np.flatnonzero(block == right_block)
        symbols = self._symbols(pc.list_flatten(tile["labels"]).combine_chunks())
        symbols = symbols.reshape(len(tile), self.trees, -1)
        is_candidate = self._share_prefix(symbols, left, right, depth)
        if searched_depth <= self.depth:
            is_candidate &= ~self._share_prefix(symbols, left, right, searched_depth)
        if left_block[0] == right_block[0]:
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            return MATCH_SCHEMA.empty_table()

        similarity = self._similarities(tile["text"].combine_chunks(), left, right)
        is_match = is_candidate & (similarity >= self.threshold)
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[np.ix_(left, right)] = is_match
        adjacency |= adjacency.T
        rows = np.flatnonzero(adjacency.any(axis=1))

        bin_edges = np.linspace(self.threshold, 1, BANDS, endpoint=False)
        band_counts = np.bincount(
            bin_edges.searchsorted(similarity[is_match], "right") - 1, minlength=BANDS
        )
        ids = tile["text_id"].to_numpy()
        match_counts = adjacency @ tile["copies"].to_numpy()
        histograms = [None if i else band_counts for i in range(len(rows))]
        roots = ids[_find_component_roots(adjacency)]
        return pa.table(
            [ids[rows], roots[rows], match_counts[rows], histograms],
            schema=MATCH_SCHEMA,
        )

    def _odd_numbers(self, count: int) -> np.ndarray:
        return (
            words.mix64(np.arange(count, dtype=np.uint64) + np.uint64(self.seed << 32))
            | 1
        )

    def _symbols(self, labels: pa.Array) -> np.ndarray:
        label_list = pa.ListArray.from_arrays([0, len(labels)], labels)
        buffer = pc.binary_join(label_list, pa.scalar(b"", labels.type))[0].as_buffer()
        return np.frombuffer(buffer, np.uint16).reshape(-1, self.depth + 1)

    def _share_prefix(
        self, symbols: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        prefixes = symbols[:, :, 1 : depth + 1] @ self._odd_numbers(depth)
        return (prefixes[left, None] == prefixes[None, right]).any(axis=2)

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        shingles, counts = self.shingles(texts)
        return [
            np.unique_counts(hashes).values
            for hashes in np.split(shingles, np.cumsum(counts)[:-1])
        ]

    def _similarities(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute Jaccard similarities of full shingle sets using text-by-shingle matrix products."""
        shingle_sets = self._sets(texts)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        overlap = np.zeros((len(left), len(right)))
        for has_shingle in _iter_shared_shingle_columns(
            np.concatenate(shingle_sets), sizes
        ):
            overlap += has_shingle[left] @ has_shingle[right].T
        return overlap / (sizes[left, None] + sizes[None, right] - overlap)


def _iter_shared_shingle_columns(
    shingles: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column batches of the text-by-shingle matrix for shingles found in multiple texts."""
    order = np.argsort(shingles)
    text_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    shingles = shingles[order]
    equals_previous = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    text_indices = text_indices[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    num_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, num_columns, _SHINGLE_BATCH_SIZE):
        chunk = slice(*columns.searchsorted([start, start + _SHINGLE_BATCH_SIZE]))
        has_shingle = np.zeros(
            (len(sizes), min(_SHINGLE_BATCH_SIZE, num_columns - start)), np.float32
        )
        has_shingle[text_indices[chunk], columns[chunk] - start] = 1
        yield has_shingle


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given an adjacency matrix."""
    roots = np.arange(len(adjacency))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) != roots
    ).any():
        roots = min_roots[min_roots]
    return roots

"""Tests for the near-duplicate similarity join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations, compress
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import substring, xxhash64

from casemart.llm import near_duplicates
from casemart.llm.lsh_forest import BANDS, LSHForest
from casemart.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from casemart.llm.queries import similarity_classes
from tests.llm.support import (
    documents,
    run_duckdb_query,
    prose,
    with_conflicting_columns,
)
from tests.support.rows import bag


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_clusters(rows) -> Counter:
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    degrees = Counter()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        is_duplicate = rows[i][1] == rows[j][1] and rows[i][1] is not None
        if (
            is_duplicate
            or overlap
            and 5 * overlap
            >= 4 * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
        ):
            degrees.update([i, j])
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    ids = [doc_id for doc_id, _ in rows]
    cluster_ids = [
        min({ids[member] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return Counter(
        (ids[index], cluster_ids[index], degrees[index]) for index in range(len(rows))
    )


@pytest.fixture(scope="module")
def corpus():
    """Borderline and chained near-duplicates, exact duplicates, a shared passage and edge cases."""
    rng = Random(1)

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = prose(rng, 1)
        return " ".join(words)

    original = prose(rng, 150)
    passage = prose(rng, 60)
    long_text = prose(rng, 60_000)
    chain_words = prose(rng, 400).split()
    texts = [replace_random_words(original, rng.randrange(4)) for _ in range(70)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [prose(rng, 30)] * 60 + [f"{passage} {prose(rng, 25)}" for _ in range(30)]
    texts += [
        long_text,
        replace_random_words(long_text, 300),
        long_text[:100_000] + " " + prose(rng, 9000),
    ]
    texts += ["a b c d e f g h", "A b  c d e f g h\ni", "a b c d e f g h i j k"]
    texts += ["Hi you", "hi\tYOU", "hi", None, None, "", " ", " "]
    rng.shuffle(texts)
    duplicate_row = (900, prose(rng, 9))
    null_id_row = (None, prose(rng, 9))
    return [
        *enumerate(texts),
        *[duplicate_row, null_id_row] * 2,
        (None, original),
        (0, "zero"),
    ]


def test_clusters_and_degrees_match_brute_force(
    spark, corpus, either_size, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(near_duplicates, "_BLOCKS_PER_TASK", 2)
    result_df = near_duplicate_classes(
        with_conflicting_columns(documents(spark, corpus))
    )
    assert bag(result_df) == brute_force_clusters(corpus)


def test_keeps_one_row_per_cluster(spark, corpus):
    input_df = with_conflicting_columns(documents(spark, corpus))
    deduplicated_df = drop_near_duplicates(input_df)
    expected = Counter(
        (doc_id, "row")
        for doc_id, cluster_id, _ in brute_force_clusters(corpus)
        if doc_id == cluster_id
    )
    assert deduplicated_df.dtypes == input_df.dtypes
    assert bag(deduplicated_df, "doc_id", "row") == expected


def test_dense_cluster_is_counted_without_pairwise_tiles(spark, monkeypatch):
    rng = Random(3)
    original_verified = near_duplicates._verified
    tile_row_counts = []

    def count_and_verify(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_verified(tiles, *args)

    words = prose(rng, 200).split()
    cluster_texts = [
        " ".join([*words[: n % 200], f"w{n}", *words[n % 200 + 1 :]])
        for n in range(600)
    ]
    outlier = " ".join([*words[:182], prose(rng, 18)])
    rows = list(enumerate([*cluster_texts, *cluster_texts[:5], outlier]))
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    assert bag(near_duplicate_classes(documents(spark, rows))) == brute_force_clusters(
        rows
    )
    assert 0 < max(tile_row_counts) < 2 * len(cluster_texts)


def test_preserves_edges_between_cluster_cores(spark, monkeypatch):
    def anchor_by_first_word(*args):
        return original_contents(*args).withColumn(
            "anchor", xxhash64(substring("text", 1, 3))
        )

    rng = Random(4)
    original_contents = near_duplicates._contents
    body = prose(rng, 140)
    prefixes = [f"{first_word} {prose(rng, 14)}" for first_word in ("one", "two")]
    rows = [
        (n, f"{prefixes[n % 2]} {body} {prose(rng, 1 + n % 5)}") for n in range(120)
    ]
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(near_duplicates, "_contents", anchor_by_first_word)
    expected = brute_force_clusters(rows)
    assert any(59 < degree < 119 for _, _, degree in expected)
    assert bag(near_duplicate_classes(documents(spark, rows))) == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
def test_texts_close_to_consensus_meet_pairwise_threshold(threshold):
    rng = Random(5)
    forest = LSHForest(threshold=threshold)
    words = prose(rng, 104).split()
    texts = [" ".join(words), " ".join(words).upper()]
    for _ in range(200):
        trimmed_words = words[rng.randrange(12) : 104 - rng.randrange(12)]
        texts.append(" ".join([*trimmed_words, prose(rng, rng.choice([0, 3, 8, 60]))]))
    consensus = forest.consensus(pa.array(texts[:3]))
    close_mask = forest.are_close(
        pa.array(texts), pa.repeat(consensus, len(texts))
    ).to_pylist()
    close_shingle_sets = [shingles(text) for text in compress(texts, close_mask)]
    assert 2 <= len(close_shingle_sets) < len(texts)
    assert (
        min(len(a & b) / len(a | b) for a, b in combinations(close_shingle_sets, 2))
        >= threshold
    )


def test_empty_table(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dirs):
    rows = run_duckdb_query(
        data_dirs["small"], "SELECT doc_id, text FROM documents"
    ).to_pylist()
    expected = brute_force_clusters([tuple(row.values()) for row in rows])
    assert any(degree for _, _, degree in expected)
    assert bag(similarity_classes(spark, data_dirs["small"])) == expected


def test_prefix_collision_rate_follows_jaccard_similarity():
    rng, collisions = Random(2), []
    for _ in range(300):
        words = prose(rng, 104).split()
        labels = (
            LSHForest()
            .labels(pa.array([" ".join(words), " ".join(words[:84])]))
            .to_pylist()
        )
        collisions += [
            [left[:n] == right[:n] for n in (4, 10, 18)] for left, right in zip(*labels)
        ]
    assert np.mean(collisions, axis=0) == pytest.approx(
        [0.8, 0.8**4, 0.8**8], abs=0.015
    )


def test_prefix_depth_is_reduced_only_as_needed():
    def get_depth_for_band(band: int) -> int:
        return LSHForest().depth_for(np.bincount([band], minlength=BANDS) * 100_000, 8)

    assert LSHForest().least_depth == get_depth_for_band(0) == 4
    assert 4 < get_depth_for_band(5) < get_depth_for_band(BANDS - 1) == 8


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="recall"):
        LSHForest(trees=2, threshold=0.5)

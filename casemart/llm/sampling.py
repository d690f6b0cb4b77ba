"""Bounded, deterministic stratified sampling of labelled rows for classifier training.

Rows are ranked by a seeded hash of a key, so the sample does not depend on input partitioning.
"""

from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit, octet_length, row_number

from casemart.llm.frames import RANDOM_HASH_RANGE, seeded_random_hash

MAX_LABELS = 1000


def sample_per_label(rows: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` distinct keys per ``label``, with their ranking hash in ``draw``.

    Rows with a null key or label are dropped. Rows are first counted by label and prefiltered, so
    only slightly more rows than needed are shuffled for ranking. Raises ``ValueError`` if there are
    more than :data:`MAX_LABELS` labels.
    """
    rows = rows.select(key, "label").dropna()
    counts = rows.groupBy("label").count().take(MAX_LABELS + 1)
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} labels")

    hashed = rows.withColumn("draw", seeded_random_hash(seed, key))
    if not counts:
        return hashed
    oversample_size = 1.25 * limit + 100
    fractions = create_map(
        *chain(*((lit(label), lit(oversample_size / n)) for label, n in counts))
    )
    candidates = hashed.where(
        col("draw") / RANDOM_HASH_RANGE <= fractions[col("label")]
    ).distinct()
    ranked = candidates.withColumn("rank", row_number().over(_sample_order_window(key)))
    return ranked.where(col("rank") <= limit).drop("rank")


def collect_texts(sample: DataFrame, limit: int, max_bytes: int) -> pa.Table:
    """Collect each label's first distinct texts into an Arrow table of ``text`` and ``label``.

    Each label is capped at ``limit`` texts and ``max_bytes`` total bytes. Texts are never
    truncated; any single text larger than ``max_bytes`` is skipped.
    """
    text_bytes = octet_length("text")
    window = _sample_order_window("text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within_limits = (count("*").over(window) <= limit) & (
        F.sum(text_bytes).over(window) <= max_bytes
    )
    deduplicated = (
        sample.where(text_bytes <= max_bytes).select("text", "label", "draw").distinct()
    )
    collected = deduplicated.withColumn("fits", within_limits).where("fits").toArrow()
    ordered = collected.sort_by(
        [(name, "ascending") for name in ("label", "draw", "text")]
    )
    return ordered.select(["text", "label"])


def _sample_order_window(key: str) -> WindowSpec:
    return Window.partitionBy("label").orderBy("draw", key)

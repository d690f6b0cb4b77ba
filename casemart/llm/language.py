"""Language identification with string kernels (Ionescu, Popescu and Cahill, EMNLP 2014).

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share,
normalized so that self-similarity is 1. Kernel ridge regression fits a one-vs-rest decision
function per language, with targets of +1 for that language and -1 for all others. The Nystroem
approximation expresses each function as a weighted sum of similarities to a few landmark texts, so
training only sums small matrices and scoring takes one matrix product per batch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from casemart.llm.frames import pack_rows, unpack_rows, use_small_batches, sanitize_text
from casemart.llm.sampling import collect_texts, sample_per_label
from casemart.llm.words import to_code_points, hash_ngrams
from casemart.storage.scratch import materialize, temporary_scratch

UNDETERMINED = "und"

_TEXTS_PER_BATCH = 32
_FITTING_TASKS = 32


@dataclass(frozen=True)
class PresenceKernel:
    """Kernel over lowercase n-grams of up to ``longest_gram`` characters, hashed to ``bits`` bits."""

    longest_gram: int = 4
    bits: int = 18

    def presence(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram hashes and a boolean text-by-n-gram presence matrix."""
        present = np.zeros((len(texts), 1 << self.bits), bool)
        for row, text in zip(present, texts):
            code_points = to_code_points(f" {text.lower()} ")
            for ngrams in hash_ngrams(code_points, self.longest_gram, self.bits):
                row[ngrams.astype(np.intp)] = True
        ngrams = np.flatnonzero(present.any(axis=0))
        return ngrams, present.take(ngrams, axis=1)

    def times(
        self, texts: pa.Array, row_index: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by ``matrix``.

        ``row_index[g]`` is the matrix row for n-gram ``g``.
        """
        products = [np.empty((0, matrix.shape[1]))]
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            ngrams, present = self.presence(
                texts[start : start + _TEXTS_PER_BATCH].to_pylist()
            )
            vectors = present.astype(np.float64)
            norms = np.sqrt(vectors.sum(axis=1, keepdims=True))
            products.append(
                vectors @ matrix[row_index[ngrams]].astype(np.float64) / norms
            )
        return np.vstack(products)


@dataclass(frozen=True)
class _Landmarks:
    """N-gram presence matrix for the Nystroem landmark texts.

    Landmark ``j`` contains n-gram ``g`` if ``present[rows[g], j]``. Unknown n-grams map to row 0.
    """

    kernel: PresenceKernel
    rows: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, kernel: PresenceKernel) -> "_Landmarks":
        ngrams_by_text = [kernel.presence([text])[0] for text in texts.to_pylist()]
        vocabulary = np.unique(np.concatenate(ngrams_by_text))
        row_index = np.zeros(1 << kernel.bits, np.int32)
        row_index[vocabulary] = np.arange(1, len(vocabulary) + 1)
        present = np.zeros((len(vocabulary) + 1, len(texts)), bool)
        for landmark, ngrams in enumerate(ngrams_by_text):
            present[row_index[ngrams], landmark] = True
        return cls(kernel, row_index, present)

    def likeness(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel similarity between each text and each landmark."""
        return self.kernel.times(texts, self.rows, self.present) / np.sqrt(
            self.present.sum(axis=0)
        )

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Return n-gram weights that map presence vectors directly to ``likeness @ coefficients``."""
        weights = np.zeros((len(self.present), coefficients.shape[1]))
        for has_ngram, landmark_coefs in zip(self.present.T, coefficients):
            weights[has_ngram] += landmark_coefs / np.sqrt(has_ngram.sum())
        return weights


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier. ``weights[rows[g]]`` holds n-gram ``g``'s weight per language."""

    kernel: PresenceKernel
    languages: tuple[str, ...]
    rows: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's ``language``, with the decision value scaled to a ``score`` in [0, 1]."""
        values = self.kernel.times(texts, self.rows, self.weights)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predicted = np.where(
            has_letter, np.take(self.languages, values.argmax(axis=1)), UNDETERMINED
        )
        score = np.clip((values.max(axis=1) + 1) / 2, 0, 1).round(6) * (
            predicted != UNDETERMINED
        )
        return pa.StructArray.from_arrays([predicted, score], ["language", "score"])


def fit_language_model(
    training_df: DataFrame,
    *,
    kernel: PresenceKernel = PresenceKernel(),
    texts_per_language: int = 1000,
    landmarks_per_language: int = 48,
    landmark_bytes_per_language: int = 1 << 20,
    ridge: float = 1e-2,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    Uses a seeded sample of at most ``texts_per_language`` distinct, untruncated texts. Only the
    landmarks are collected to the driver, limited by ``landmarks_per_language`` and
    ``landmark_bytes_per_language``. Rows with no language or no letters are ignored. If no usable
    rows remain, the model always predicts :data:`UNDETERMINED`.
    """
    labelled_df = training_df.select(
        sanitize_text().alias("text"), col("lang").alias("label")
    )
    labelled_df = labelled_df.where(col("text").rlike(r"\p{L}"))
    with temporary_scratch(training_df.sparkSession):
        sample_df = materialize(
            sample_per_label(labelled_df, "text", texts_per_language, seed), "sample"
        )
        languages = sorted(
            row.label for row in sample_df.select("label").distinct().collect()
        )
        texts = collect_texts(
            sample_df, landmarks_per_language, landmark_bytes_per_language
        )["text"]
        if not len(texts):
            empty_index = np.zeros(1 << kernel.bits, np.int32)
            return LanguageModel(kernel, (UNDETERMINED,), empty_index, np.zeros((1, 1)))
        landmarks = _Landmarks.of(texts, kernel)
        gram_matrix, moments = np.hsplit(
            _normal_equations(sample_df, landmarks, languages), [len(texts)]
        )

    regularized = gram_matrix + ridge * landmarks.likeness(texts)
    coefficients = np.linalg.lstsq(regularized, moments, rcond=1e-12)[0]
    weights = landmarks.gram_weights(coefficients).astype(np.float32)
    return LanguageModel(kernel, tuple(languages), landmarks.rows, weights)


def identify_languages(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) columns, predicted from the full ``text`` only.

    Null text or text with no letters gets :data:`UNDETERMINED` with score 0. Ties are broken
    alphabetically. Preserves all rows, including duplicates, and overwrites existing columns with
    either name. Empty input returns an empty DataFrame. No shuffle is required.
    """

    @arrow_udf("language string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.predict, batches)

    use_small_batches(documents_df.sparkSession)
    predictions_df = pack_rows(documents_df, best=predict(sanitize_text()))
    return unpack_rows(
        predictions_df, lang_pred=col("best.language"), score=col("best.score")
    )


def _normal_equations(
    sample_df: DataFrame, landmarks: _Landmarks, languages: Sequence[str]
) -> np.ndarray:
    """Compute the block matrix ``[K'K | K'Y]`` for landmark similarities ``K`` and targets ``Y``."""

    def compute_partial_sums(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        similarities = landmarks.likeness(shard["text"])
        targets = np.where(
            shard["label"].to_numpy()[:, None] == np.array(languages), 1.0, -1.0
        )
        sums = similarities.T @ np.hstack([similarities, targets])
        return pa.table({"shard": shard["shard"][:1], "sums": [sums.tobytes()]})

    shards = sample_df.withColumn("shard", col("draw") % _FITTING_TASKS).groupBy(
        "shard"
    )
    partials = sorted(
        shards.applyInArrow(compute_partial_sums, "shard bigint, sums binary").collect()
    )
    return sum(np.frombuffer(row.sums) for row in partials).reshape(
        landmarks.present.shape[1], -1
    )

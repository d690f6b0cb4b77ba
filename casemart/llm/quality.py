"""A fastText-style quality classifier on supervised subword embeddings (Joulin et al., EACL 2017).

Each word is represented by the word itself and its character n-grams. These features are hashed
into a single embedding table, and a document's embedding is the mean of its feature embeddings. A
softmax layer maps that to the probabilities of labels 0 (low quality) and 1 (high quality). The
embeddings and the output layer are trained jointly with stochastic gradient descent.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col

from casemart.llm import words
from casemart.llm.frames import (
    pack_rows,
    seeded_random_hash,
    unpack_rows,
    use_small_batches,
    sanitize_text,
)
from casemart.llm.sampling import collect_texts, sample_per_label

THRESHOLD = 0.3

# Each distinct word expands to about 30 features, so use smaller slices here than elsewhere.
_SLICE_BYTES = 1 << 20

# Mean pooling cannot detect consecutive repeats, so a word equal to the previous word is replaced
# with this marker. It is whitespace so that it shares no n-gram with a real word.
_REPEAT_MARKER = " " * 5

_FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes unnormalized words and their boundary-marked character n-grams to ``bits`` bits."""

    shortest_gram: int = 2
    longest_gram: int = 4
    bits: int = 18

    def features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed features and the vocabulary index of the word each came from."""
        prefix, suffix, separator = (
            pa.scalar(marker, vocabulary.type) for marker in ("<", ">", "")
        )
        padded_words = pc.binary_join_element_wise(
            prefix, vocabulary, suffix, separator
        )
        code_points, lengths = words.flatten_code_points(padded_words)
        vocab_ids = np.arange(len(vocabulary), dtype=np.int32)
        char_to_word = np.repeat(vocab_ids, lengths)

        features = [
            (words.hash_words(vocabulary) >> (64 - self.bits)).astype(np.uint32)
        ]
        word_ids = [vocab_ids]
        for n, ngrams in enumerate(
            words.hash_ngrams(code_points, self.longest_gram, self.bits), 1
        ):
            if n >= self.shortest_gram:
                end_word_ids = char_to_word[n - 1 :]
                within_word = char_to_word[: len(ngrams)] == end_word_ids
                features.append(ngrams[within_word])
                word_ids.append(end_word_ids[within_word])
        return np.concatenate(features), np.concatenate(word_ids)

    def bag(self, text: pa.Array) -> _FeatureBag:
        """Return the distinct features of one text and their relative frequencies."""
        tokenized = _split_with_repeat_markers(text)
        features, word_ids = self.features(tokenized.vocabulary)
        counts = np.bincount(tokenized.codes, minlength=len(tokenized.vocabulary))[
            word_ids
        ]
        distinct, inverse = np.unique(features, return_inverse=True)
        return distinct, (np.bincount(inverse, counts) / max(counts.sum(), 1)).astype(
            np.float32
        )


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier whose logits are the mean of the feature ``vectors`` times ``output``."""

    subwords: SubwordHasher
    vectors: np.ndarray
    output: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text.

        The model is linear up to the softmax, so each feature embedding is first reduced to a
        scalar log-odds weight, and each word's weights are summed once per slice.
        """
        weights = (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(
            np.float64
        )
        log_odds = np.zeros(len(texts))
        for row_slice in words.slices(texts, _SLICE_BYTES):
            tokenized = _split_with_repeat_markers(texts[row_slice])
            features, word_ids = self.subwords.features(tokenized.vocabulary)
            weight_sums, feature_counts = (
                words.sum_segments(word_totals[tokenized.codes], tokenized.offsets)
                for word_totals in (
                    np.bincount(word_ids, weights[features]),
                    np.bincount(word_ids),
                )
            )
            log_odds[row_slice] = weight_sums / np.maximum(feature_counts, 1)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    subwords: SubwordHasher = SubwordHasher(),
    dimensions: int = 8,
    texts_per_label: int = 1000,
    bytes_per_label: int = 16 << 20,
    steps: int = 10_000,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``label`` of 0 or 1.

    The model is fitted on a seeded sample of full texts, capped at ``texts_per_label`` and
    ``bytes_per_label`` for each label. Only that sample is collected to the driver. Null IDs and
    other labels are ignored, duplicates count once, and a document with both labels is an example
    of each. With no training examples, the model scores every text 0.5.
    """
    valid_labels = labels.select("doc_id", "label").where(col("label").isin(0, 1))
    sampled_labels = broadcast(
        sample_per_label(valid_labels, "doc_id", texts_per_label, seed)
    )
    sample = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    sample = sample.withColumn("text", sanitize_text()).withColumn(
        "draw", seeded_random_hash(seed, "text")
    )
    examples = collect_texts(sample, texts_per_label, bytes_per_label)

    texts = examples["text"].combine_chunks()
    bags = [subwords.bag(texts[i : i + 1]) for i in range(len(texts))]
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << subwords.bits, dimensions), np.float32)
    output_weights = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    model = QualityModel(subwords, embeddings, output_weights)
    if bags:
        epochs = [rng.permutation(len(bags)) for _ in range(-(-steps // len(bags)))]
        order = np.concatenate(epochs)[:steps]
        _run_sgd(model, bags, examples["label"].to_pylist(), order, learning_rate)
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the model's quality score (0 to 1) for the full ``text``.

    A text that is null or has no words has no features and scores 0.5. All rows are kept, including
    duplicates, and an existing ``score`` column is replaced. Empty input returns no rows. No
    shuffle is required.
    """
    return documents.withColumn(
        "score", _build_score_column(documents.sparkSession, model)
    )


def keep_good_documents(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the unmodified rows whose :func:`score_quality` score is at least ``threshold``."""
    scored = pack_rows(
        documents, score=_build_score_column(documents.sparkSession, model)
    )
    return unpack_rows(scored.where(col("score") >= threshold))


def _split_with_repeat_markers(texts: pa.Array) -> words.TokenizedTexts:
    tokenized = words.split_words(texts)
    is_repeat = np.diff(tokenized.codes, prepend=-1, append=-1) == 0
    is_repeat[tokenized.offsets] = False
    vocabulary = pa.concat_arrays(
        [tokenized.vocabulary, pa.array([_REPEAT_MARKER], tokenized.vocabulary.type)]
    )
    codes = np.where(is_repeat[:-1], len(tokenized.vocabulary), tokenized.codes)
    return words.TokenizedTexts(vocabulary, codes, tokenized.offsets)


def _build_score_column(spark: SparkSession, model: QualityModel) -> Column:
    @arrow_udf("double")
    def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.score, batches)

    use_small_batches(spark)
    return quality_score(sanitize_text())


def _run_sgd(
    model: QualityModel,
    bags: Sequence[_FeatureBag],
    labels: Sequence[int],
    order: np.ndarray,
    learning_rate: float,
) -> None:
    """Run one cross-entropy SGD step per example in ``order``, decaying the learning rate to 0.

    Updates are scaled so that the document embedding's step size is independent of feature count.
    """
    embeddings = model.vectors
    output_weights = model.output
    for i, lr in zip(
        order, np.linspace(learning_rate, 0, len(order), dtype=np.float32)
    ):
        features, freqs = bags[i]
        if not freqs.any():
            continue
        vectors = embeddings.take(features, axis=0)
        doc_embedding = freqs @ vectors
        logits = doc_embedding @ output_weights
        grad = np.exp(logits - np.logaddexp(*logits))
        grad[labels[i]] -= 1
        embeddings[features] = vectors - np.outer(
            freqs, lr / (freqs @ freqs) * (output_weights @ grad)
        )
        output_weights -= (
            lr * np.outer(doc_embedding, grad) / (1 + doc_embedding @ doc_embedding)
        )

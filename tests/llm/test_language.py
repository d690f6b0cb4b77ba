"""Tests for language identification: kernel correctness and accuracy on held-out texts."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from casemart.llm.language import (
    PresenceKernel,
    _Landmarks,
    fit_language_model,
    identify_languages,
)
from casemart.llm.queries import predicted_languages
from tests.llm.support import (
    documents,
    run_duckdb_query,
    prose,
    with_conflicting_columns,
)
from tests.support.plans import get_physical_plan

ALPHABETS = {"latin": "abcdefgh", "greek": "αβγδεζηθ", "mixed": "abcdwxyz"}


@pytest.fixture(scope="module")
def examples():
    rng = Random(1)
    rows = [
        (None, prose(rng, 30, alphabet), lang)
        for lang, alphabet in [*ALPHABETS.items()] * 20
    ]
    return rows + [
        (1, None, "latin"),
        (2, "12 34", "digits"),
        (3, "abc", None),
        rows[0],
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_language_model(with_conflicting_columns(documents(spark, examples)))


def test_similarity_counts_shared_ngrams_of_every_length():
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        }

    texts = ["Banana band", "bandana", "", "ναι 🙂"]
    ngram_sets = [extract_ngrams(text) for text in texts]
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets]
        for a in ngram_sets
    ]
    landmarks = _Landmarks.of(pa.array(texts), PresenceKernel(longest_gram=3))
    assert landmarks.likeness(pa.array(texts)) == pytest.approx(np.array(expected))

    coefficients = np.random.default_rng(0).normal(size=(4, 2))
    weights = landmarks.gram_weights(coefficients)
    scores = landmarks.kernel.times(pa.array(texts), landmarks.rows, weights)
    assert scores == pytest.approx(expected @ coefficients)


def test_handles_edge_case_rows(spark, model):
    rng = Random(2)
    long_text = (
        prose(rng, 50, "abcdefgh") + " " + prose(rng, 200_000, ALPHABETS["greek"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 🙂"),
        (4, long_text),
        (None, "wax yz", "latin"),
    ]
    rows += [(5, "ΑΒΓ δεζ")] * 2
    results = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()

    assert model.languages == ("greek", "latin", "mixed")
    expected = {1: "und", 2: "und", 3: "und", 4: "greek", 5: "greek", None: "mixed"}
    assert len(results) == len(rows)
    assert {row.doc_id: row.lang_pred for row in results} == expected
    assert all(
        0 < row.score <= 1 if row.lang_pred != "und" else row.score == 0
        for row in results
    )
    assert {(row["best"], row["a.b"]) for row in results} == {("best", "a.b")}


def test_model_is_independent_of_ids_and_partitioning(spark, examples, model):
    renumbered = [(doc_id, *row[1:]) for doc_id, row in enumerate(reversed(examples))]
    retrained_model = fit_language_model(documents(spark, renumbered, parts=5))
    assert np.array_equal(retrained_model.weights, model.weights)


def test_handles_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = fit_language_model(documents(spark, []))
    row = identify_languages(documents(spark, [(1, "abc")]), empty_model).first()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_held_out_accuracy(spark, data_dirs):
    predictions = predicted_languages(spark, data_dirs["medium"])
    assert "Exchange" not in get_physical_plan(predictions)
    sql = """SELECT avg(held_out::INT) AS share,
                 avg((lang = lang_pred)::INT) FILTER (held_out) AS hit
             FROM documents LEFT JOIN predicted USING (doc_id)"""
    (metrics,) = run_duckdb_query(
        data_dirs["medium"], sql, predicted=predictions.toArrow()
    ).to_pylist()
    assert metrics["share"] == pytest.approx(1 / 3, abs=0.05)
    assert metrics["hit"] >= 0.98

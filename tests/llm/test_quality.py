"""Tests for the quality classifier: scores against the model definition and held-out accuracy."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from casemart.llm.quality import (
    QualityModel,
    SubwordHasher,
    fit_quality_model,
    keep_good_documents,
    score_quality,
)
from casemart.llm.queries import quality_scores
from tests.llm.support import (
    documents,
    run_duckdb_query,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.plans import get_physical_plan

LABELS_SCHEMA = "doc_id bigint, label int"


def junk(rng: Random, num_words: int) -> str:
    """Generate deliberately corrupted test text: symbol noise or a single repeated word."""
    text = prose(rng, num_words)
    return (
        text.replace(" ", "#$ ") if num_words % 2 else f"{text.split()[0]} " * num_words
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [(n, (prose if n < 40 else junk)(rng, 20 + n)) for n in range(80)]
    labels = [(n, int(n < 40)) for n in range(80)]
    rows += [(80, None), (81, ""), (None, "stray"), rows[0]]
    labels += [(80, 0), (81, 1), (None, 0), (3, None), (4, 7), (999, 1), labels[0]]
    train_df = with_conflicting_columns(documents(spark, rows))
    return fit_quality_model(train_df, table(spark, LABELS_SCHEMA, labels), steps=2000)


def test_features_include_word_and_ngrams_with_boundary_markers():
    features, word_indices = SubwordHasher(2, 3).features(pa.array(["abc", "é", "xbc"]))
    assert np.bincount(word_indices).tolist() == [1 + 4 + 3, 1 + 2 + 1, 1 + 4 + 3]
    assert len(
        set(features[word_indices == 0]) & set(features[word_indices == 2])
    ) == len(["bc", "c>", "bc>"])


def test_score_is_softmax_of_mean_embedding():
    rng = np.random.default_rng(0)
    hasher = SubwordHasher(bits=10)
    model = QualityModel(hasher, rng.normal(size=(1024, 4)), rng.normal(size=(4, 2)))
    texts = ["a a a b", "b", "", " b Straße  ", "c c"]
    expected = []
    for text in texts:
        features, weights = hasher.bag(pa.array([text]))
        exp_logits = np.exp(weights @ model.vectors[features] @ model.output)
        expected.append(exp_logits[1] / exp_logits.sum())
    assert model.score(pa.array(texts)).to_pylist() == pytest.approx(expected)


def test_edge_case_rows(spark, model):
    rng = Random(2)
    text_with_corrupt_tail = prose(rng, 5000) + " " + junk(rng, 200_001)
    rows = [
        (1, None),
        (2, " \n"),
        (3, text_with_corrupt_tail),
        (4, junk(rng, 50)),
        (None, "abc def gh"),
    ]
    rows += [(5, prose(rng, 50))] * 2
    input_df = with_conflicting_columns(documents(spark, rows))

    scores = {row.doc_id: row.score for row in score_quality(input_df, model).collect()}
    assert scores[1] == scores[2] == 0.5
    assert max(scores[3], scores[4]) < 0.1
    assert scores[5] > 0.9
    filtered_df = keep_good_documents(input_df, model)
    assert filtered_df.dtypes == input_df.dtypes
    assert sorted((row.doc_id or 0, row.score) for row in filtered_df.collect()) == [
        (doc_id, "score") for doc_id in (0, 1, 2, 5, 5)
    ]


def test_empty_tables(spark, model):
    assert score_quality(documents(spark, []), model).isEmpty()
    input_df = documents(spark, [(1, "abc")])
    untrained_model = fit_quality_model(input_df, table(spark, LABELS_SCHEMA, []))
    assert score_quality(input_df, untrained_model).first().score == 0.5


def test_held_out_accuracy(spark, data_dirs):
    scored_df = quality_scores(spark, data_dirs["medium"])
    assert "Exchange" not in get_physical_plan(scored_df)
    sql = """SELECT avg((quality = predicted)::INT) AS hit
             FROM labels JOIN scored USING (doc_id) WHERE held_out GROUP BY quality"""
    accuracy_by_label = run_duckdb_query(
        data_dirs["medium"], sql, scored=scored_df.toArrow()
    )["hit"].to_pylist()
    assert len(accuracy_by_label) == 2
    assert min(accuracy_by_label) >= 0.98

"""Tests that classifier training samples respect their size limits."""

import pytest

from casemart.llm import sampling
from casemart.llm.sampling import collect_texts, sample_per_label


@pytest.fixture
def examples(spark):
    return spark.range(5000).selectExpr(
        "lpad(id, 10, 'x') as text", "int(id % 500 = 0) as label"
    )


def test_downsamples_majority_label_and_keeps_all_minority_rows(examples):
    sample_df = sample_per_label(examples, "text", 50, seed=1)
    assert dict(sample_df.groupBy("label").count().collect()) == {0: 50, 1: 10}
    union_sample_df = sample_per_label(
        examples.union(examples).repartition(7), "text", 50, seed=1
    )
    assert sorted(union_sample_df.collect()) == sorted(sample_df.collect())


@pytest.mark.parametrize(
    "limit, max_bytes, count", [(50, 35, 3), (2, 35, 2), (50, 9, 0)]
)
def test_collect_texts_respects_limits_without_truncating(
    examples, limit, max_bytes, count
):
    texts = collect_texts(
        sample_per_label(examples, "text", 50, seed=1), limit, max_bytes
    )
    assert texts["label"].to_pylist() == [0] * count + [1] * count
    assert all(len(text) == 10 for text in texts["text"].to_pylist())


def test_rejects_too_many_labels(examples, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_LABELS", 1)
    with pytest.raises(ValueError, match="labels"):
        sample_per_label(examples, "text", 50, seed=1)

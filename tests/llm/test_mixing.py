"""Tests for source mixing against hand-computed budgets and a reference per-epoch sampler."""

from collections import Counter
from dataclasses import replace
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from casemart.llm.frames import seeded_random_hash
from casemart.llm.mixing import MixConfig, mix_sources, plan_mix
from casemart.llm.queries import source_mix
from tests.llm.support import documents, with_conflicting_columns
from tests.support.rows import bag


def budgets(spark, tokens_by_leaf: dict[str, int], config: MixConfig) -> dict[str, int]:
    rows = [
        (0, "", *leaf.split("/"), tokens) for leaf, tokens in tokens_by_leaf.items()
    ]
    plan_df = plan_mix(documents(spark, rows), config, col("n_chars"))
    return {f"{row.lang}/{row.source}": row.budget for row in plan_df.collect()}


HIERARCHICAL_RECIPE = MixConfig(
    domains={"web": ["a", "b", "c"], "books": ["d"]},
    domain_weights={"web": 3, "books": 1},
    language_weights={"en": 2},
    source_weights={"c": 3},
    total_tokens=1200,
    max_epochs=2,
)


@pytest.mark.parametrize(
    "supply, expected",
    [
        ([999, 999, 999, 999, 999], [120, 120, 360, 300, 300]),
        ([20, 999, 999, 999, 999], [40, 140, 420, 300, 300]),
        ([20, 65, 100, 999, 999], [40, 130, 200, 530, 300]),
        ([20, 65, 100, 50, 999], [40, 130, 200, 100, 730]),
        ([20, 0, 100, 50, 10], [40, 0, 200, 100, 20]),
    ],
    ids=[
        "plenty",
        "to other sources",
        "to other languages",
        "to other domains",
        "too little",
    ],
)
def test_shortfall_is_redistributed_to_siblings_first(spark, supply, expected):
    leaves = ["en/a", "en/b", "en/c", "de/a", "en/d"]
    assert budgets(spark, dict(zip(leaves, supply)), HIERARCHICAL_RECIPE) == dict(
        zip(leaves, expected)
    )


def test_zero_weight_source_gets_no_redistributed_budget(spark):
    config = replace(HIERARCHICAL_RECIPE, source_weights={"b": 0})
    actual = budgets(spark, {"en/a": 10, "en/b": 999, "en/d": 999}, config)
    assert actual == {"en/a": 20, "en/b": 0, "en/d": 1180}


def test_each_leaf_fills_budget_in_seeded_epoch_order(spark, either_size):
    rng = Random(1)
    rows = [
        (
            n,
            "w " * rng.randrange(30),
            rng.choice(["en", "de", None]),
            rng.choice("aaaabd"),
        )
        for n in range(900)
    ]
    rows += [
        (900, None, "en", "a"),
        (None, "x y", "en", None),
        (901, "w\n" * 3000, "de", "a"),
    ]
    rows += rows[:5]
    config = replace(HIERARCHICAL_RECIPE, total_tokens=15_000, max_epochs=3, seed=7)
    input_df = with_conflicting_columns(documents(spark, rows))

    epoch_hashes = [
        seeded_random_hash(7, lit(epoch), xxhash64("doc_id", "text"))
        for epoch in range(4)
    ]
    hashed_docs = input_df.fillna("unknown", ["lang", "source"]).select(
        "*", array(*epoch_hashes).alias("draws")
    )
    hashed_docs, expected = hashed_docs.collect(), Counter()
    for leaf in plan_mix(input_df, config).collect():
        leaf_rows = [
            row
            for row in hashed_docs
            if (row.lang, row.source) == (leaf.lang, leaf.source)
        ]
        full_epochs, remaining = divmod(leaf.budget, leaf.tokens)
        expected.update(
            (row.doc_id, epoch) for row in leaf_rows for epoch in range(full_epochs)
        )
        leaf_rows.sort(key=lambda row: row.draws[full_epochs])
        for _, tied_rows in groupby(
            leaf_rows if remaining else [], key=lambda row: row.draws
        ):
            tied_rows = list(tied_rows)
            token_count = sum(len((row.text or "").split()) for row in tied_rows)
            if token_count / 2 > remaining:
                break
            expected.update((row.doc_id, full_epochs) for row in tied_rows)
            if (remaining := remaining - token_count) <= 0:
                break

    assert (
        bag(mix_sources(input_df, config, details=True), "doc_id", "epoch") == expected
    )
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert len({doc_id for doc_id, _ in expected}) < 850


def test_empty_table_preserves_schema(spark):
    input_df = with_conflicting_columns(documents(spark, []))
    mixed_df = mix_sources(input_df, MixConfig())
    assert mixed_df.dtypes == input_df.dtypes
    assert mixed_df.isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixConfig(language_weights={"en": -1})


def test_query_matches_domain_weights(spark, data_dirs):
    tokens = dict(
        source_mix(spark, data_dirs["large"])
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    shares = {domain: count / sum(tokens.values()) for domain, count in tokens.items()}
    assert shares == pytest.approx({"web": 0.5, "news": 0.3, "books": 0.2}, abs=0.005)

"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from casemart.storage import files
from casemart.storage.scratch import materialize, get_shared_dir
from tests.llm.support import documents, prose, table, with_conflicting_columns
from tests.support.stopping import losing_shuffles

BOILERPLATE_LINE = "all of a page made ok"
JUNK, COPY, NEAR_COPY = range(100, 120), 200, 201


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with deliberately corrupted documents, duplicates and edge cases."""
    rng = Random(1)
    texts = {n: prose(rng, 120) + f"\n{BOILERPLATE_LINE}" * (n % 2) for n in range(60)}
    texts |= {n: prose(rng, 50).replace(" ", "#$ ") for n in JUNK}
    texts |= {
        COPY: texts[0],
        NEAR_COPY: f"{texts[2]} abc",
        300: None,
        301: "",
        None: "abc def",
    }
    rows = [
        (n, text, "en", "src1" if (n or 0) % 10 else "src10")
        for n, text in texts.items()
    ]
    rows += [rows[4], (302, prose(rng, 30_000), None, None)]
    labels = [(n, 1) for n in range(30)] + [(n, 0) for n in JUNK[:10]]

    path = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(path / "documents.parquet")
    )
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


@pytest.fixture(scope="module")
def results(spark, folder):
    """Return the input DataFrame followed by the materialized output of each stage."""
    dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], folder), name))
    return dfs


def test_each_stage_applies_its_transformation(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    raw, filtered, cleaned, deduplicated, mixed, chunks = (
        df.collect() for df in results
    )

    def count_ids(rows) -> Counter:
        return Counter(row.doc_id for row in rows)

    assert count_ids(raw) - count_ids(filtered) == Counter(JUNK)
    assert count_ids(cleaned) == count_ids(filtered)
    assert all(BOILERPLATE_LINE not in row.text for row in cleaned if row.text)
    assert all(row.n_chars == len(row.text) for row in cleaned if row.text)
    assert count_ids(cleaned) - count_ids(deduplicated) == Counter([4, COPY, NEAR_COPY])
    assert set(count_ids(mixed)) <= set(count_ids(deduplicated))
    assert count_ids(mixed)[10] == 2
    assert count_ids(chunk for chunk in chunks if chunk.start == 0) == count_ids(mixed)


def test_run_recovers_from_shuffle_loss_and_cleans_up_intermediates(
    spark, folder, results
):
    paths_before = files.matching(spark, get_shared_dir(spark), "*")
    with losing_shuffles(spark, 1.0):
        chunks = corpus_pipeline.run(spark, folder).collect()
    assert Counter(chunk[:5] for chunk in chunks) == Counter(
        row[:5] for row in results[-1].collect()
    )
    assert (
        len(files.matching(spark, get_shared_dir(spark), "*")) == len(paths_before) + 1
    )


def test_each_stage_handles_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).isEmpty()

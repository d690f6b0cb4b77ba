"""Test table publishing, upserts, compaction and scratch storage."""

from collections import Counter
from pathlib import Path
from random import Random
from types import SimpleNamespace

import duckdb
import pytest

from casemart.storage.namespace import DEVELOPMENT, Namespace, Table
from casemart.storage.scratch import materialize, get_shared_dir
from tests.support.rows import bag, collect_as_dict, frame
from tests.support.stopping import stop_before_release

COLUMNS = {"id": "bigint", "year": "bigint"}
PLAIN_TABLE = Table("plain", COLUMNS)
KEYED_TABLE = Table("keyed", COLUMNS, key=["id"])
PARTITIONED_TABLE = Table("yearly", COLUMNS, partition_by=["year"])
KEYED_PARTITIONED_TABLE = Table(
    "keyed_yearly", COLUMNS, key=["id"], partition_by=["year"]
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: frame(
        spark, COLUMNS, (dict(zip(COLUMNS, pair)) for pair in pairs)
    )


def upsert(warehouse, table, changes_df):
    with warehouse.publishing() as draft:
        draft.upsert(table, changes_df)


def to_local_path(url: str) -> Path:
    return Path(url.removeprefix("file:"))


def read_with_external_reader(warehouse, table) -> Counter:
    """Read the table's Parquet files from the latest release with DuckDB."""
    patterns = [
        f"{to_local_path(directory)}/*.parquet"
        for directory in warehouse.latest().folders(table)
    ]
    relation = duckdb.read_parquet(patterns, hive_partitioning=True)
    return Counter(relation.select("id, try_cast(year as bigint)").fetchall())


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(KEYED_TABLE).dtypes == list(COLUMNS.items())
    assert warehouse.read(KEYED_TABLE).isEmpty()


def test_multi_table_publish_is_atomic(warehouse, rows):
    warehouse.publish(PLAIN_TABLE, rows((1, 1)))
    with stop_before_release(1), warehouse.publishing(step="second") as draft:
        draft.replace(PLAIN_TABLE, rows((2, 2)))
        draft.upsert(KEYED_TABLE, rows((2, 2)))
        assert bag(draft.read(PLAIN_TABLE)) == {(2, 2): 1}

    assert bag(warehouse.read(PLAIN_TABLE)) == {(1, 1): 1}
    assert not warehouse.latest().has(KEYED_TABLE)
    assert warehouse.latest().notes == {}


def test_overwriting_table_from_itself_preserves_reader_snapshot(warehouse, rows):
    snapshot_df = warehouse.publish(PLAIN_TABLE, rows((1, 1)))
    warehouse.publish(PLAIN_TABLE, snapshot_df.selectExpr("id + 1 as id", "year"))
    assert bag(warehouse.read(PLAIN_TABLE)) == {(2, 1): 1}
    assert (
        bag(snapshot_df) == bag(warehouse.release(1).read(PLAIN_TABLE)) == {(1, 1): 1}
    )


def test_concurrent_write_conflict_rejects_later_commit(warehouse, rows):
    with pytest.raises(FileExistsError), warehouse.publishing() as stale_draft:
        stale_draft.replace(PLAIN_TABLE, rows((1, 1)))
        warehouse.publish(PLAIN_TABLE, rows((2, 2)))
    assert bag(warehouse.read(PLAIN_TABLE)) == {(2, 2): 1}


def test_target_environments_are_isolated(spark, tmp_path, rows):
    Namespace(spark, str(tmp_path), DEVELOPMENT).publish(PLAIN_TABLE, rows((1, 1)))
    assert Namespace(spark, str(tmp_path)).read(PLAIN_TABLE).isEmpty()
    assert Namespace(spark, str(tmp_path), DEVELOPMENT).read(PLAIN_TABLE).count() == 1


def test_upsert_moves_a_row_between_partitions_and_appends_null_keys(warehouse, rows):
    upsert(
        warehouse,
        KEYED_PARTITIONED_TABLE,
        rows((1, 2020), (2, None), (3, 2019), (None, 2021)),
    )
    partitions_before = warehouse.latest().partitions(KEYED_PARTITIONED_TABLE)
    upsert(warehouse, KEYED_PARTITIONED_TABLE, rows((1, 2021), (None, 2021)))
    partitions_after = warehouse.latest().partitions(KEYED_PARTITIONED_TABLE)

    expected = {(1, 2021): 1, (2, None): 1, (3, 2019): 1, (None, 2021): 2}
    assert (
        bag(warehouse.read(KEYED_PARTITIONED_TABLE))
        == read_with_external_reader(warehouse, KEYED_PARTITIONED_TABLE)
        == expected
    )
    assert "year=2020" not in partitions_after
    assert (
        partitions_after["year=2019"] == partitions_before["year=2019"]
    ), "an untouched year is not written again"


@pytest.mark.parametrize(
    "table", [KEYED_TABLE, KEYED_PARTITIONED_TABLE], ids=["flat", "partitioned"]
)
def test_every_release_is_plain_parquet_with_one_row_per_key(warehouse, rows, table):
    rng, expected = Random(3), {}
    for _ in range(5):
        deleted_keys = rng.sample(range(12), 4)
        upserts = {
            key: rng.choice([2020, 2021, None]) for key in rng.sample(range(12), 5)
        }
        stale_keys_df = rows(*((key, 0) for key in [*deleted_keys, *upserts])).select(
            "id"
        )
        with warehouse.publishing() as draft:
            draft.exchange(table, stale_keys_df, rows(*upserts.items()))
        expected = {
            key: year for key, year in expected.items() if key not in deleted_keys
        } | upserts
        assert read_with_external_reader(warehouse, table) == Counter(expected.items())
    assert collect_as_dict(warehouse.read(table), "id", "year") == expected


def test_insert_writes_only_new_keys(spark, warehouse, rows):
    for batch_df in (rows((1, 1), (2, 2)), rows((2, 2), (3, 3))):
        with warehouse.publishing() as draft:
            draft.insert(KEYED_TABLE, batch_df)
    first_df, second_df = (
        spark.read.parquet(directory)
        for directory in warehouse.latest().folders(KEYED_TABLE)
    )
    assert (bag(first_df), bag(second_df)) == ({(1, 1): 1, (2, 2): 1}, {(3, 3): 1})


def test_compaction_rewrites_only_fragmented_partitions(warehouse, rows):
    for batch_df in (rows((1, 2019)), rows((2, 2020)), rows((3, 2020))):
        with warehouse.publishing() as draft:
            draft.append(PARTITIONED_TABLE, batch_df)
    warehouse.compact()
    assert read_with_external_reader(warehouse, PARTITIONED_TABLE) == {
        (1, 2019): 1,
        (2, 2020): 1,
        (3, 2020): 1,
    }
    assert len(warehouse.latest().folders(PARTITIONED_TABLE)) == 2
    assert len(warehouse.unused_folders(keep_releases=1)) == 2
    assert warehouse.unused_folders(keep_releases=2) == []


def test_partition_overwrite_preserves_other_partitions(warehouse, rows):
    for batch_df in (rows((1, 2020), (2, 2021)), rows((3, 2021))):
        with warehouse.publishing() as draft:
            draft.replace_partitions(PARTITIONED_TABLE, batch_df)
    assert bag(warehouse.read(PARTITIONED_TABLE)) == {(1, 2020): 1, (3, 2021): 1}


def test_writes_incompatible_with_table_definition_are_rejected(warehouse, rows):
    with warehouse.publishing() as draft:
        draft.replace(PLAIN_TABLE, rows((1, 1), (1, 2)))
        with pytest.raises(ValueError, match="has no key"):
            draft.upsert(PLAIN_TABLE, rows())
        with pytest.raises(ValueError, match="has a key"):
            draft.append(KEYED_TABLE, rows())
        with pytest.raises(ValueError, match="a different plain"):
            draft.upsert(Table(PLAIN_TABLE.name, COLUMNS, key=["id"]), rows())


def test_scratch_uses_checkpoint_dir_and_publish_cleans_up_only_its_own_files(
    spark, warehouse, rows
):
    shared_scratch_file = to_local_path(
        materialize(rows((1, 1)), "kept").inputFiles()[0]
    )
    with warehouse.publishing():
        draft_scratch_file = to_local_path(
            materialize(rows((1, 1)), "passing").inputFiles()[0]
        )
    assert shared_scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert shared_scratch_file.exists()
    assert not draft_scratch_file.exists()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

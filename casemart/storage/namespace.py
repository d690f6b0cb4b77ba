"""Publish a set of Parquet tables atomically.

Overwriting a Parquet directory deletes the old data before the new data is committed, and two
directories can't be replaced atomically. Instead, every write goes to a new directory, and a small
versioned JSON manifest, a *release*, lists each table's directories. Creating the manifest is the
commit point: a job that fails before then makes no changes visible to readers.

A table is exactly the rows in its listed directories, so any Parquet reader can read it. A
namespace supports one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from casemart.operators.key_sets import KeySet
from casemart.operators.upserts import filter_new_rows
from casemart.schemas import Columns, to_cast_exprs, to_ddl
from casemart.storage import files
from casemart.storage.scratch import (
    materialize,
    new_scratch_path,
    temporary_scratch,
    write_parquet,
)

PRODUCTION = "production"
DEVELOPMENT = "development"

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. Its layout is independent of data volume.

    Upserts require a ``key``. Partition columns must be integers or dates, and within a partition
    each file covers a range of ``cluster_by`` values.
    """

    name: str
    columns: Columns
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    compression: str = "snappy"

    def partition(self, *values) -> str:
        """Return the Hive-style partition name for these values, such as ``a=1/b=2``."""
        path_values = (_NULL_PARTITION if value is None else value for value in values)
        return "/".join(
            f"{name}={path_value}"
            for name, path_value in zip(self.partition_by, path_values)
        )


class Release:
    """A snapshot of a namespace's tables, plus the ``notes`` metadata that tracks job progress."""

    def __init__(self, spark: SparkSession, path: str, version: int):
        self.spark = spark
        self.path = path
        self.number = version
        manifest = (
            json.loads(files.read_text(spark, _release_manifest_path(path, version)))
            if version
            else {}
        )
        self.tables = {
            definition["name"]: Table(**definition)
            for definition in manifest.get("tables", [])
        }
        self.parts: dict[str, list[str]] = manifest.get("parts", {})
        self.notes: dict[str, str | int] = manifest.get("notes", {})

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self.tables

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written."""
        return self._scan(table, self._parts_of(table))

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for table in self.tables.values():
            self.read(table).createOrReplaceTempView(table.name)

    def folders(self, table: Table) -> list[str]:
        """Return the table's data directories."""
        return [self._path(table, part) for part in self._parts_of(table)]

    def partitions(self, table: Table) -> dict[str, str]:
        """Map each :meth:`Table.partition` name to its most recently written directory."""
        return {
            _parse_partition(part): self._path(table, part)
            for part in self._parts_of(table)
        }

    def _parts_of(self, table: Table) -> list[str]:
        stored_key = list(self.tables.get(table.name, table).key)
        if stored_key != list(table.key):
            raise ValueError(
                f"{self.path} has a different {table.name}, with the key {stored_key}"
            )
        return self.parts.get(table.name, [])

    def _scan(self, table: Table, parts: Sequence[str]) -> DataFrame:
        if not parts:
            null_exprs = (
                f"cast(null as {data_type}) as {name}"
                for name, data_type in table.columns.items()
            )
            return self.spark.sql(f"select {', '.join(null_exprs)} where false")
        reader = self.spark.read.schema(to_ddl({**table.columns, "part": "string"}))
        reader = reader.option("basePath", self._path(table, ""))
        paths = (self._path(table, part) for part in parts)
        return reader.parquet(*paths).selectExpr(*table.columns)

    def _path(self, table: Table, part: str) -> str:
        return f"{self.path}/{table.name}/{part}"


class Draft(Release):
    """An uncommitted release that reads its own writes. Distinct tables allow concurrent writes."""

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._list(table, [])

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._list(table, self._write(table, df))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append to a table without a key and return the written rows."""
        if table.key:
            raise ValueError(f"{table.name} has a key; upsert into it")
        return self._scan(table, self._add(table, df))

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Replace existing rows whose key matches a row in ``df``, and insert the new rows.

        ``df`` must have unique keys and is evaluated more than once. Null keys never match.
        """
        self.exchange(table, df.select(_get_key_columns(table)), df)

    def insert(self, table: Table, df: DataFrame) -> None:
        """Insert rows with new keys. Equivalent to an upsert when the key determines the row."""
        if self._parts_of(table):
            incoming_df = materialize(df, "offered")
            key_cols = _get_key_columns(table)
            candidates_df, _ = self.key_set(table, incoming_df.select(key_cols)).sift(
                self.read(table)
            )
            df = filter_new_rows(candidates_df, incoming_df, key_cols)
        self._add(table, df)

    def exchange(
        self,
        table: Table,
        delete_keys: DataFrame | KeySet,
        df: DataFrame,
        affected_partitions: set[str] | None = None,
    ) -> set[str]:
        """Delete the rows that match ``delete_keys`` on its columns, then insert ``df``.

        Rewrites only the partitions with deleted rows and returns their names. Pass them as
        ``affected_partitions`` to skip the lookup. Retained rows are copied without a shuffle.
        """
        if isinstance(delete_keys, DataFrame):
            delete_keys = self.key_set(table, delete_keys)
        if affected_partitions is None:
            affected_partitions = self._partitions_holding(table, delete_keys)
        df = df.selectExpr(*to_cast_exprs(table.columns))
        if affected_partitions:
            parts = [
                part
                for part in self._parts_of(table)
                if _parse_partition(part) in affected_partitions
            ]
            df = delete_keys.others(self._scan(table, parts)).unionByName(df)
        self.drop_partitions(table, affected_partitions)
        self._add(table, df)
        return affected_partitions

    def key_set(self, table: Table, keys_df: DataFrame) -> KeySet:
        """Build a key set for table lookups, skipping preparation if the table has no data."""
        typed_keys_df = keys_df.selectExpr(
            *to_cast_exprs({name: table.columns[name] for name in keys_df.columns})
        )
        return (
            KeySet.of(typed_keys_df) if self._parts_of(table) else KeySet(typed_keys_df)
        )

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        new_parts = self._write(table, df)
        self.drop_partitions(table, map(_parse_partition, new_parts))
        self.parts[table.name] += new_parts

    def drop_partitions(self, table: Table, partitions: Iterable[str]) -> None:
        """Drop partitions from the table by their :meth:`Table.partition` names."""
        to_drop = set(partitions)
        parts = self._parts_of(table)
        self._list(
            table, [part for part in parts if _parse_partition(part) not in to_drop]
        )

    def compact(self, table: Table) -> None:
        """Compact each partition that spans multiple directories into a single directory."""
        existing_parts = self._parts_of(table)
        latest_parts = {_parse_partition(part): part for part in existing_parts}
        fragmented = {
            _parse_partition(part)
            for part in existing_parts
            if part != latest_parts[_parse_partition(part)]
        }
        if fragmented:
            df = self._scan(
                table,
                [
                    part
                    for part in existing_parts
                    if _parse_partition(part) in fragmented
                ],
            )
            self.replace_partitions(table, df.hint("rebalance", *table.partition_by))

    def _partitions_holding(self, table: Table, keys: KeySet) -> set[str]:
        existing_partitions = set(self.partitions(table))
        if not existing_partitions or not table.partition_by:
            return existing_partitions
        partitions_df = (
            keys.matching(self.read(table)).select(*table.partition_by).distinct()
        )
        return {table.partition(*row) for row in partitions_df.collect()}

    def _add(self, table: Table, df: DataFrame) -> list[str]:
        existing_parts = self._parts_of(table)
        new_parts = self._write(table, df)
        self._list(table, existing_parts + new_parts)
        return new_parts

    def _list(self, table: Table, parts: list[str]) -> None:
        self.tables[table.name], self.parts[table.name] = table, parts

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        """Write ``df`` to a new directory and return its relative part paths, one per partition."""
        part_dir = f"part={uuid.uuid4().hex}"
        path = self._path(table, part_dir)
        df = df.selectExpr(*to_cast_exprs(table.columns))
        if table.cluster_by:
            df = _cluster_by_range(df, [*table.partition_by, *table.cluster_by])
        write_parquet(df, path, table.partition_by, compression=table.compression)
        if not table.partition_by:
            return [part_dir]
        pattern = table.partition(*"*" * len(table.partition_by))
        return [
            f"{part_dir}/{name}" for name in files.matching(self.spark, path, pattern)
        ]


class Namespace:
    """The tables of one target environment, in their own directory under the warehouse root."""

    def __init__(self, spark: SparkSession, root: str, target: str = PRODUCTION):
        self.spark = spark
        self.path = files.qualify_path(spark, f"{root}/{target}")
        manifest_files = files.matching(spark, f"{self.path}/_releases", "*.json")
        self._number = (
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )

    @classmethod
    def scratch(cls, spark: SparkSession, target: str = PRODUCTION) -> "Namespace":
        """Create an empty namespace in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), target)

    def latest(self) -> Release:
        """Return the latest release, which is a consistent snapshot across all tables."""
        return self.release(self._latest_number())

    def release(self, version: int) -> Release:
        """Load a release by version. It is readable until its :meth:`unused_folders` expire."""
        return Release(self.spark, self.path, version)

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest release."""
        return self.latest().read(table)

    @contextmanager
    def publishing(self, **notes: str | int) -> Iterator[Draft]:
        """Atomically commit the block's writes and ``notes``. Nothing is committed if it raises.

        Intermediate tables materialized inside the block are deleted on exit. Raises
        ``FileExistsError`` if another writer has published in the meantime.
        """
        draft = Draft(self.spark, self.path, self._latest_number())
        with temporary_scratch(self.spark):
            yield draft
        manifest = {
            "notes": draft.notes | notes,
            "parts": draft.parts,
            "tables": [asdict(table) for table in draft.tables.values()],
        }
        path = _release_manifest_path(self.path, draft.number + 1)
        files.create_text(self.spark, path, json.dumps(manifest, indent=1))

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a single table in a new release and return the stored rows."""
        with self.publishing() as draft:
            draft.replace(table, df)
        return draft.read(table)

    def note(self, **notes: str | int) -> None:
        """Publish a metadata-only release with the given ``notes``."""
        with self.publishing() as draft:
            draft.notes.update(notes)

    def compact(self) -> None:
        """Run :meth:`~Draft.compact` on every table so readers scan fewer, larger files."""
        with self.publishing() as draft:
            for table in list(draft.tables.values()):
                draft.compact(table)

    def unused_folders(self, keep_releases: int) -> list[str]:
        """List directories no retained release references. Expire them only when no job writes."""
        if keep_releases < 1:
            raise ValueError("the newest release must be kept")
        latest_version = self._latest_number()
        referenced_dirs = {
            f"{table}/{part.partition('/')[0]}"
            for version in range(
                max(latest_version - keep_releases, 0) + 1, latest_version + 1
            )
            for table, parts in self.release(version).parts.items()
            for part in parts
        }
        part_dirs = files.matching(self.spark, self.path, "*/part=*")
        return [
            f"{self.path}/{part_dir}"
            for part_dir in part_dirs
            if part_dir not in referenced_dirs
        ]

    def _latest_number(self) -> int:
        version = self._number
        while files.exists(self.spark, _release_manifest_path(self.path, version + 1)):
            version += 1
        self._number = version
        return version


def _release_manifest_path(path: str, version: int) -> str:
    return f"{path}/_releases/{version:010d}.json"


def _parse_partition(part: str) -> str:
    return part.partition("/")[2]


def _get_key_columns(table: Table) -> list[str]:
    if not table.key:
        raise ValueError(f"{table.name} has no key; append to it")
    return list(table.key)


def _cluster_by_range(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort, salting by source partition ID to spread equal keys over files."""
    salted_df = df.withColumn("_origin", spark_partition_id())
    repartitioned_df = salted_df.repartitionByRange(*sort_cols, "_origin")
    return repartitioned_df.drop("_origin").sortWithinPartitions(*sort_cols)

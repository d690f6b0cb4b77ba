"""Helpers for building small tables of synthetic documents."""

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row line lines position positions version digest labels label draw rank score best leaf "
    "identity uses epoch domain n_tokens class_id is_head block start length offset _salt a.b"
).split()


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], parts: int = 3
) -> DataFrame:
    """Create a DataFrame with ``parts`` partitions; omitted trailing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(parts)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], parts: int = 3
) -> DataFrame:
    """Create a documents DataFrame from rows of ID, text, and optional language and source."""
    return table(spark, DOCUMENTS_SCHEMA, rows, parts)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in :data:`CONFLICTING_COLUMNS`, with its own name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def prose(rng: Random, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random space-separated words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def run_duckdb_query(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over the corpus tables in ``data_dir`` and any extra Arrow tables."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "embeddings"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name, arrow_table in tables.items():
        connection.register(name, arrow_table)
    return connection.sql(sql).to_arrow_table()

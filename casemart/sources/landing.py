"""Landing zone for the raw, unmodified feed responses of a single extract.

Responses are batched into JSON Lines files, one line per response with its request metadata. One
file per response would produce hundreds of millions of small files for a large history.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casemart import schemas
from casemart.session import run_concurrently
from casemart.storage import files

RESPONSE_SCHEMAS = {
    "layers": schemas.LAYER_RESPONSE_SCHEMA,
    "counts": schemas.COUNT_RESPONSE_SCHEMA,
    "pages": schemas.PAGE_RESPONSE_SCHEMA,
}

# A page of 32,000 records exceeds the JSON parser's default maximum string length.
_MAX_RESPONSE_LENGTH = 2**30


@dataclass(frozen=True)
class Landing:
    """A directory with one subdirectory per response type in :data:`RESPONSE_SCHEMAS`."""

    spark: SparkSession
    path: str

    def has(self, response_type: str) -> bool:
        """Return whether responses of this type have been written."""
        return bool(
            files.matching(self.spark, f"{self.path}/{response_type}", "*.json")
        )

    def read(self, response_type: str) -> DataFrame:
        """Read responses of one type, failing on a corrupt file instead of dropping rows."""
        reader = self.spark.read.schema(schemas.to_ddl(RESPONSE_SCHEMAS[response_type]))
        reader = reader.options(mode="FAILFAST", maxStringLen=_MAX_RESPONSE_LENGTH)
        directory = f"{self.path}/{response_type}"
        return reader.json([directory] if files.exists(self.spark, directory) else [])

    def add(self, **responses: DataFrame) -> None:
        """Append responses to the landing zone, keyed by response type."""
        run_concurrently(
            self.spark, *(partial(self._append, *item) for item in responses.items())
        )

    def _append(self, response_type: str, df: DataFrame) -> None:
        df.selectExpr(
            *schemas.to_cast_exprs(RESPONSE_SCHEMAS[response_type])
        ).write.json(f"{self.path}/{response_type}", "append")

"""Read input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casemart import schemas

TABLE_SCHEMAS = {
    "raw_requests": schemas.REQUEST_SCHEMA,
    "request_changes": schemas.REQUEST_CHANGE_SCHEMA,
    "load_log": schemas.LOAD_LOG_SCHEMA,
    "feed_layers": schemas.LAYER_RESPONSE_SCHEMA,
    "feed_counts": schemas.COUNT_RESPONSE_SCHEMA,
    "feed_pages": schemas.PAGE_RESPONSE_SCHEMA,
    "category_map": schemas.CATEGORY_ENTRY_SCHEMA,
    "category_edits": schemas.CATEGORY_ENTRY_SCHEMA,
    "category_csv": schemas.TEXT_LINE_SCHEMA,
    "neighborhoods": schemas.NEIGHBORHOOD_SCHEMA,
}


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables under ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        """Return the path of a table in :data:`TABLE_SCHEMAS`."""
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table using its schema from :data:`TABLE_SCHEMAS`."""
        return self.spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[table])).parquet(
            self.path(table)
        )

    @property
    def history(self) -> DataFrame:
        """Requests loaded before the first incremental run, including duplicates."""
        return self.read("raw_requests")

    @property
    def changes(self) -> DataFrame:
        """New and updated requests from each incremental run."""
        return self.read("request_changes")

    @property
    def load_log(self) -> DataFrame:
        """One audit row per load."""
        return self.read("load_log")

    @property
    def layers(self) -> DataFrame:
        """The feed's metadata response for each yearly dataset."""
        return self.read("feed_layers")

    @property
    def counts(self) -> DataFrame:
        """The feed's record count response, fetched at the start of each pull."""
        return self.read("feed_counts")

    @property
    def pages(self) -> DataFrame:
        """All page fetches, including failures and retries."""
        return self.read("feed_pages")

    @property
    def category_map(self) -> DataFrame:
        """Lookup table from each known combination of four raw names to standardized names."""
        return self.read("category_map")

    @property
    def category_edits(self) -> DataFrame:
        """Proposed changes to the category map."""
        return self.read("category_edits")

    @property
    def category_lines(self) -> DataFrame:
        """Numbered lines of the manually maintained category map CSV."""
        return self.read("category_csv")

    @property
    def neighborhoods(self) -> DataFrame:
        """Neighborhoods with their population and boundary polygon ring."""
        return self.read("neighborhoods")

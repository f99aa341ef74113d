"""The five external source tables, read with explicit schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from offerscore.errors import ConfigurationError, MissingInputError
from offerscore.session import BATCH_LIMIT
from offerscore.sources.folders import Folder

SCHEMAS = {
    # The tracker's event log. Rows with the same event_id are duplicates.
    "ad_events": (
        "event_id bigint, user_id bigint, campaign_id bigint, offer_id bigint, event_type string,"
        " created_at timestamp, received_at timestamp, page_path string"
    ),
    # Raw responses from the campaign service; the payload should be a JSON array.
    "campaign_feed": "response_id bigint, fetched_at timestamp, payload string",
    # Historical daily snapshots of the active offers.
    "offer_snapshots": (
        "snapshot_date date, page_id bigint, campaign_id bigint, offer_id bigint,"
        " offer_tags array<string>, valid_from string, valid_to string"
    ),
    # Centroids from a previous training run.
    "cluster_model": "cluster_id bigint, tag string, weight double",
    # Key-value store read by the ad server; entries with a null expires_at never expire.
    "serving_store": "store_key string, store_value string, expires_at timestamp",
}


class SourceTables:
    """Reads source tables, each stored as a Parquet file or folder named ``<name>.parquet``.

    ``catalog_tables`` maps a source name to a Spark catalog table or view to read instead,
    for example to read an event log from a data warehouse through its connector.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        catalog_tables: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, str(path))
        self.catalog_tables = dict(catalog_tables or {})
        if unknown := self.catalog_tables.keys() - SCHEMAS.keys():
            raise ConfigurationError(
                f"no source table is called {', '.join(sorted(unknown))}"
            )

    def read(self, name: str) -> DataFrame:
        if name in self.catalog_tables:
            return self._from_catalog(self.spark.read, name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._locate(name).path)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BATCH_LIMIT.of(self.spark))
        if name in self.catalog_tables:
            return self._from_catalog(reader, name)
        table = self._locate(name)
        # File streams only accept directories and globs, so pass a single file as a glob.
        location = self.folder / f"{{{name}}}.parquet" if table.is_file() else table
        return reader.schema(SCHEMAS[name]).parquet(location.path)

    def _from_catalog(
        self, reader: DataFrameReader | DataStreamReader, name: str
    ) -> DataFrame:
        table = self.catalog_tables[name]
        if not self.spark.catalog.tableExists(table):
            raise MissingInputError(f"there is no table {table} to read {name} from")
        schema = StructType.fromDDL(SCHEMAS[name])
        return reader.table(table).select(
            [F.col(field.name).cast(field.dataType) for field in schema]
        )

    def _locate(self, name: str) -> Folder:
        table = self.folder / f"{name}.parquet"
        if not table.exists():
            raise MissingInputError(f"there is no table {name} at {table.path}")
        return table

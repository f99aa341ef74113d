"""Date-partitioned tables used to pass data between jobs."""

from collections.abc import Container
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from offerscore.errors import MissingInputError, require_non_empty
from offerscore.sources.folders import Folder, empty_table
from offerscore.sources.versioned import VersionedTable
from offerscore.threads import run_in_parallel


class DatePartitionedTable:
    """A Parquet table partitioned by a date column. Only committed partitions are visible.

    ``schema`` excludes the date column. It is None if the columns vary between partitions.
    """

    def __init__(
        self, folder: Folder, schema: str | None, date_column: str = "run_date"
    ):
        self.folder = folder
        self.schema = schema
        self.date_column = date_column

    def day_folder(self, day: date) -> Folder:
        return self.folder / f"{self.date_column}={day.isoformat()}"

    def has(self, day: date) -> bool:
        return self.day_folder(day).is_finished()

    def days(self, candidates: Container[date] | None = None) -> list[date]:
        """List committed partition dates, oldest first, optionally limited to ``candidates``."""
        dates = map(date.fromisoformat, self.folder.partition_values(self.date_column))
        return sorted(
            day
            for day in dates
            if (candidates is None or day in candidates) and self.has(day)
        )

    def read(self, day: date) -> DataFrame:
        """Read one partition, without the date column."""
        if not self.has(day):
            raise MissingInputError(
                f"{self.day_folder(day).path} is missing or half written"
            )
        reader = self.folder.spark.read
        if self.schema:
            reader = reader.schema(self.schema)
        appends = self._appends(day)
        folders = [
            self.day_folder(day),
            *map(appends.version_folder, appends.versions()),
        ]
        return reader.parquet(*[folder.path for folder in folders])

    def require(self, day: date) -> DataFrame:
        """Like ``read``, but raise an error if the partition is empty."""
        df = self.read(day)
        return (
            df
            if self.day_folder(day).has_rows()
            else require_non_empty(df, self.folder.path)
        )

    def read_days(self, days: Container[date] | None = None) -> DataFrame:
        """Read the committed partitions in ``days`` (default: all), with the date column first."""
        spark = self.folder.spark
        schema = f"{self.date_column} date, {self.schema}"
        paths = [self.day_folder(day).path for day in self.days(days)]
        if not paths:
            return empty_table(spark, schema)
        df = (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return df.select(self.date_column, *self._columns())

    def write(self, rows: DataFrame, day: date) -> None:
        """Overwrite one partition, leaving the others unchanged."""
        if self.schema:
            rows = rows.select(*self._columns())
        rows.write.parquet(self.day_folder(day).path, "overwrite")
        self.day_folder(day).mark_finished()

    def append(self, rows: DataFrame, day: date) -> None:
        """Atomically append rows to a partition, in a subfolder with its own success marker."""
        self._appends(day).write(rows)

    def write_days(self, rows: DataFrame) -> list[date]:
        """Overwrite the partitions present in ``rows`` in one Spark job and return their dates."""
        output_df = rows.select(self.date_column, *self._columns())
        days = self.folder.replace_partitions(output_df, self.date_column)
        run_in_parallel(
            self.folder.spark, Folder.mark_finished, map(self.day_folder, days)
        )
        return days

    def _appends(self, day: date) -> VersionedTable:
        return VersionedTable(self.day_folder(day) / "_appends", self.schema)

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

"""Path utilities backed by the Hadoop FileSystem that Spark uses for each path."""

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Marker file that Spark's committer writes after the last data file.
SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Folder:
    """A path on local, HDFS or object storage."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._ask("exists")

    def is_file(self) -> bool:
        return self._ask("isFile")

    def partition_values(self, column: str) -> list[str]:
        """List the values of direct ``column=value`` subfolders; empty if the path is missing."""
        if not self.exists():
            return []
        names = [status.getPath().getName() for status in self._ask("listStatus")]
        return [
            name.removeprefix(f"{column}=")
            for name in names
            if name.startswith(f"{column}=")
        ]

    def has_rows(self) -> bool:
        """Check whether any top-level Parquet file has rows, using footers to avoid a Spark job."""
        jvm = self.spark._jvm
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        file_class = getattr(jvm, "org.apache.parquet.hadoop.util.HadoopInputFile")
        reader_class = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        for status in self._ask("listStatus"):
            if status.getPath().getName().endswith(".parquet"):
                with closing(
                    reader_class.open(file_class.fromStatus(status, hadoop_conf))
                ) as reader:
                    if reader.getRecordCount():
                        return True
        return False

    def replace_partitions(self, df: DataFrame, *partition_columns: str) -> list:
        """Overwrite the partitions present in ``df``; return the first partition column's values.

        The new files are staged first, so ``df`` may be derived from the data it overwrites.
        Rebalancing splits large partitions across files without fragmenting small ones.
        """
        observation = Observation()
        (
            df.hint("rebalance", partition_columns[0])
            .observe(observation, F.collect_set(partition_columns[0]).alias("values"))
            .write.partitionBy(*partition_columns)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, "overwrite")
        )
        return sorted(observation.get["values"])

    def is_finished(self) -> bool:
        """Return whether the folder is committed, i.e. contains a success marker."""
        return (self / SUCCESS_MARKER).exists()

    def finished_at(self) -> int:
        """Return the folder's commit time in milliseconds since the epoch."""
        return (self / SUCCESS_MARKER)._ask("getFileStatus").getModificationTime()

    def mark_finished(self) -> None:
        """Create the success marker, which some write modes and clusters omit."""
        (self / SUCCESS_MARKER)._ask("createNewFile")

    def remove_at_exit(self) -> None:
        """Register a folder just created by this run for deletion when the application exits."""
        self._ask("deleteOnExit")

    def _ask(self, method_name: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return getattr(fs, method_name)(path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame for an unwritten table. The optimizer can tell that it is empty."""
    return spark.createDataFrame([], schema).limit(0)

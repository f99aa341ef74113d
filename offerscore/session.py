"""SparkSession helpers and the size limits read from the session configuration."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Performance and housekeeping settings; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.icu.caseMappings.enabled": "false",
}
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class SizeLimit(NamedTuple):
    """A size limit in bytes that can be overridden in the session configuration."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a table that is broadcast for a join.
BROADCAST_LIMIT = SizeLimit("spark.offerscore.broadcastBytes", 32 * 2**20)
# Maximum size of a centroid or affinity matrix that a task holds in memory.
MATRIX_LIMIT = SizeLimit("spark.offerscore.matrixBytes", 128 * 2**20)
# Maximum input size per micro-batch, so that a large backlog is committed incrementally.
BATCH_LIMIT = SizeLimit("spark.offerscore.batchBytes", 256 * 2**30)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; ``master`` defaults to the launcher's."""
    builder = SparkSession.builder.appName("offerscore")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return a partition count that uses all available cores.

    Spark's default of 200 shuffle partitions only adds overhead in local mode.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        return cores
    return max(cores, int(spark.conf.get(PARTITIONS_SETTING)))


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind the DataFrame to a cloned session, so that ``settings`` affect no other query."""
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return bind_to_session(df, cloned_session)


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the DataFrame's analyzed logical plan to another session of the same application."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )

"""Helpers for materializing, sizing and repartitioning intermediate DataFrames."""

import tempfile
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offerscore.errors import ConfigurationError
from offerscore.session import (
    BROADCAST_LIMIT,
    SizeLimit,
    is_local_mode,
    parallelism,
    with_settings,
)
from offerscore.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BYTES_PER_FIELD = 8
# Shuffle files are no longer needed once a table is written, so enable their cleanup.
STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives their loss.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise ConfigurationError(
                f"set {CHECKPOINT_SETTING} to a folder on shared storage"
            )
        shared_dir = tempfile.mkdtemp(prefix="offerscore-")
        Folder(spark, shared_dir).remove_at_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory for temporary tables."""
    return f"{get_shared_dir(spark)}/offerscore-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    spark = df.sparkSession
    get_shared_dir(spark)
    checkpointed_df = df.checkpoint()
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop the
    # estimate would soon have millions of digits, so drop the statistics once it exceeds a long.
    plan = checkpointed_df._jdf.logicalPlan()
    if plan.stats().sizeInBytes() < 2**63:
        return checkpointed_df
    jdf = spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False)
    return DataFrame(jdf, spark)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet in the shared directory until Spark exits.

    Unlike a checkpoint, this compresses the data, supports column pruning and releases shuffle
    files immediately.
    """
    staging_dir = Folder(df.sparkSession, new_scratch_dir(df.sparkSession))
    with_settings(df, STAGING_SETTINGS).write.parquet(staging_dir.path)
    staging_dir.remove_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir.path)


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(df.observe(observation, *metric_exprs)), observation.get


def size_metrics(df: DataFrame) -> dict[str, Column]:
    """Build aggregates for row count and estimated bytes, sizing nested values as JSON."""
    terms = [f"{BYTES_PER_FIELD * (len(df.columns) + 1)}L"]
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary") or "<" in data_type:
            value_expr = f"to_json(`{name}`)" if "<" in data_type else f"`{name}`"
            terms.append(f"coalesce(octet_length({value_expr}), 0)")
    return {
        "count": F.expr("count(*)"),
        "size": F.expr(f"coalesce(sum({' + '.join(terms)}), 0)"),
    }


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its measured size. Only these are explicitly broadcast."""

    rows: DataFrame
    count: int
    size: int

    def fits(self, limit: SizeLimit) -> bool:
        return self.size <= limit.of(self.rows.sparkSession)

    def select(self, *columns: Column | str) -> "Measured":
        """Select a subset of the columns, keeping the measured size as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it fits within the broadcast limit.

        Otherwise, hint a sort-merge join and let AQE split skewed partitions. AQE can only do so
        if both sides are freshly shuffled, which the checkpoint guarantees for this side.
        """
        return (
            F.broadcast(self.rows)
            if self.fits(BROADCAST_LIMIT)
            else self.rows.hint("merge")
        )


def checkpoint_with_size(df: DataFrame) -> Measured:
    """Checkpoint a DataFrame and record its row count and size in bytes."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, **size_metrics(df))
    return Measured(checkpointed_df, **metrics)


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows across the cluster before a high-fan-out or compute-heavy step.

    AQE sizes partitions by a stage's input, so it would coalesce such a step into a few tasks.
    An explicit partition count prevents that.
    """
    return df.repartition(parallelism(df.sparkSession), *keys)


def repartition_small_scan(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan that has no more partitions than cores; larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_by_keys(df, *keys) if df.rdd.getNumPartitions() <= num_cores else df
    )

"""Stage and checkpoint intermediate results in shared storage so they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerloom.sources import filesystem


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a session on a single machine gets a temporary folder. A cluster does
    not, since its executors could not see it.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = f"file:{tempfile.gettempdir()}/ledgerloom-{uuid.uuid4().hex}"
        filesystem.make_temporary_folder(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Write rows to a temporary Parquet table and read it back for reuse by multiple consumers.

    Each consumer scans only the columns it needs. The table is deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    filesystem.make_temporary_folder(spark, folder)
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize rows and truncate their lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint rows and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_columns)), observation.get

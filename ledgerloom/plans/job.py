"""Shared support for batch jobs: output folders, reports and concurrent execution of steps."""

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.concurrency import run_together
from ledgerloom.sources.outputs import Output
from ledgerloom.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


class Job:
    """A single job run and its output folder.

    With a ``run_id``, outputs already completed by a run with the same ID are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None,
        run_id: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(output_dir) if output_dir else new_scratch_path(spark, name)
        self.run_id = run_id
        log.info("%s writes to %s", name, self.folder)

    def output(self, name: str) -> Output:
        """Return the named output in this job's folder."""
        return Output(self.spark, f"{self.folder}/{name}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write the next version of an output with ``write_fn`` and return the version's folder."""
        output = self.output(name)
        output.publish(write_fn, self.run_id)
        return output.folder()

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as Parquet and return a DataFrame that reads the published files."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet)
        )

    def report(self, name: str, issues_df: DataFrame) -> None:
        """Publish rows that need review, and log a warning if there are any."""

        def write(folder: str) -> None:
            observation = Observation()
            issues_df.observe(observation, F.count("*").alias("rows")).write.parquet(
                folder
            )
            if observation.get["rows"]:
                log.warning(
                    "%s: %d rows, see %s", name, observation.get["rows"], folder
                )

        self.publish(name, write)

    def run_together(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run independent steps concurrently and return their results."""
        return run_together(self.spark, *steps)

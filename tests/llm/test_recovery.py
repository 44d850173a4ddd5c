"""Test that results are unchanged when executor loss is simulated during every step."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from ledgerloom.llm import queries
from tests.support import collect_sorted_rows

JOBS = [
    corpus_pipeline.run,
    queries.license_report,
    queries.nearest_embeddings,
    queries.archived_pages,
]


class Executor:
    """Simulate loss of the only local-mode executor's shuffle outputs and cached blocks."""

    def __init__(self, spark):
        self._context = spark.sparkContext._jsc
        self._tracker = self._context.sc().env().mapOutputTracker()

    def lose(self):
        self._tracker.removeOutputsOnExecutor("driver")
        for cached_rdd in self._context.getPersistentRDDs().values():
            cached_rdd.unpersist(True)

    def has_shuffle_outputs(self):
        shuffle_statuses = self._tracker.shuffleStatuses().valuesIterator()
        while shuffle_statuses.hasNext():
            if shuffle_statuses.next().numAvailableMapOutputs():
                return True
        return False


@pytest.mark.parametrize("job", JOBS)
def test_executor_loss_does_not_change_result(spark, small_tables, monkeypatch, job):
    expected = collect_sorted_rows(job(spark, small_tables))
    checkpoint, write_parquet = DataFrame.checkpoint, DataFrameWriter.parquet
    executor, recomputed = Executor(spark), False

    def checkpoint_after_executor_loss(df):
        """Run all stages but the last, discard their outputs, then checkpoint the DataFrame."""
        nonlocal recomputed
        df._jdf.queryExecution().executedPlan().execute()
        executor.lose()
        checkpointed_df = checkpoint(df)
        recomputed = recomputed or executor.has_shuffle_outputs()
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_after_executor_loss)
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: write_parquet(
            checkpoint_after_executor_loss(writer._df).write, path
        ),
    )
    assert (
        expected
        and collect_sorted_rows(
            checkpoint_after_executor_loss(job(spark, small_tables))
        )
        == expected
    )
    assert recomputed

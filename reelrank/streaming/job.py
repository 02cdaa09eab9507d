"""Shared streaming utilities: exactly-once sinks and a wrapper that starts a job's queries together."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelrank.plans.lineage import tidy
from reelrank.plans.settings import SHUFFLE_PARTITIONS, session_settings
from reelrank.sources.versioned import VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries that are ready to start, with readers for the tables they maintain."""

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    table: Callable[[], DataFrame]
    quarantine: Callable[[], DataFrame] | None = None

    def start(
        self, state_partitions: int | None = None, **trigger: Any
    ) -> list[StreamingQuery]:
        """Start in the background with a ``DataStreamWriter.trigger``, such as ``processingTime="1 minute"``.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first start.
        """
        with session_settings(
            self.spark,
            {SHUFFLE_PARTITIONS: str(state_partitions)} if state_partitions else {},
        ):
            return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available input, stop the queries, and return the output table."""
        queries = self.start(state_partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.table()


def append_to_files(
    df: DataFrame, folder: str, name: str
) -> tuple[DataStreamWriter, Callable[[], DataFrame]]:
    """Return a writer and a reader for Spark's built-in Parquet sink, whose metadata log hides uncommitted files."""
    path = f"{folder}/{name}"
    writer = df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{folder}/_checkpoints/{name}"
    )
    return writer, lambda: df.sparkSession.read.schema(df.schema).parquet(path)


def for_each_batch(
    df: DataFrame, folder: str, process_batch: Callable[[DataFrame, str], Any]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and a label that is stable across replays.

    The checkpoint is stored alongside the tables to keep batch ids and committed labels in sync.
    """

    @tidy
    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, f"batch-{batch_id}")

    return df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", f"{folder}/_checkpoints/batches"
    )


def upsert_changes(
    aggregated: DataFrame, key: Sequence[str], folder: str, name: str
) -> tuple[DataStreamWriter, Callable[[], DataFrame]]:
    """Return an upsert writer and a table reader for a streaming aggregation. Each batch writes only changed keys."""
    schema = ", ".join(f"{column} {sql_type}" for column, sql_type in aggregated.dtypes)
    table = VersionedTable(aggregated.sparkSession, f"{folder}/{name}", schema, key)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if not table.add(batch_df, label):
            # The batch is already in the table, but Spark must still evaluate it to commit the aggregation state.
            batch_df.write.format("noop").mode("append").save()
        table.discard_own_versions()

    return (
        for_each_batch(aggregated, folder, upsert_batch).outputMode("update"),
        table.read,
    )

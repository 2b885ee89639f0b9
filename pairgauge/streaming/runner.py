"""Helpers for starting a job's streaming queries and awaiting their termination."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pairgauge.sources.storage import join_path

# Keyword arguments for DataStreamWriter.trigger. Pass {"processingTime": "1 minute"} to keep a job running.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}


@dataclass(frozen=True)
class StreamJob:
    """A job's running streaming queries; ``result`` reads the current contents of its output table."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the result. If one fails, stop the others."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch id."""
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", join_path(output_dir, "checkpoints", "result"))
        .trigger(**trigger)
        .start()
    )


def start_append_sink(
    stream: DataFrame, output_dir: str, name: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query that appends every row exactly once to the table ``<output_dir>/<name>``."""
    return (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", join_path(output_dir, "checkpoints", name))
        .trigger(**trigger)
        .start(join_path(output_dir, name))
    )

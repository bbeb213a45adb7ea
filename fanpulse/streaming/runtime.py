"""Base classes for streaming jobs: startup, checkpoint recovery and cleanup."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fanpulse.sources.folders import ParquetFolder
from fanpulse.streaming.ledger import Ledger
from fanpulse.streaming.published import PublishedTable
from fanpulse.workspace import scratch_scope


class StreamJob(ABC):
    """A streaming job that maintains one output ``table``, with its ``ledgers`` and checkpoint stored alongside it."""

    output_mode = "append"

    def __init__(self, table: ParquetFolder, ledgers: Sequence[Ledger] = ()):
        self.table, self.ledgers = table, ledgers

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. This must be idempotent, because Spark can replay the last batch after a restart."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        It runs every ``trigger_interval`` (e.g. "1 hour") if given; otherwise it processes all available input and stops.
        """
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch.sparkSession):
                for ledger in self.ledgers:
                    ledger.compact(batch_id)
                self.write_batch(batch, batch_id)

        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return (
            writer.option("checkpointLocation", f"{self.table.path}_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the output table."""
        self.start(stream).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        return self.table.read()


class PublishedStreamJob(StreamJob):
    """A streaming job whose output is available as a catalog view as soon as the job starts."""

    table: PublishedTable

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.table.publish()
        return super().start(stream, trigger_interval)

    def result(self) -> DataFrame:
        return self.table.rows()

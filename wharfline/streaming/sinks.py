"""Idempotent streaming table sinks that tolerate replayed micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wharfline.site import Site
from wharfline.sources.tables import Table


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches determined by the source, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table with one row per key, upserted from a `changes` stream with the same schema.

    Parquet files are immutable, and rewriting a large table for every micro-batch would be too slow.
    Changes are instead appended to a change log and compacted into the base table once the log
    exceeds a size threshold, which keeps the total data rewritten proportional to the stream volume.

    Attributes:
        fold: Merges any mix of base rows and changes into one row per key. It must be insensitive to row
            order and duplicates so that late data, replays and interrupted compactions are safe.
        settle_at: The ratio of change log size to base table size that triggers compaction.
    """

    site: Site
    name: str
    changes: DataFrame
    fold: Callable[[DataFrame], DataFrame]
    output_mode: str = "append"
    settle_at: float = 1.5

    def __post_init__(self) -> None:
        self._settled.create(self.changes.schema)
        self._unsettled.create(self.changes.schema)

    def writer(self, checkpoint_location: str) -> DataStreamWriter:
        """Return a configured stream writer without starting the query."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._unsettled.append(batch_df)
            if (
                self._unsettled.stored_bytes()
                >= self.settle_at * self._settled.stored_bytes()
            ):
                self.settle()

        writer = self.changes.writeStream.outputMode(self.output_mode)
        return writer.option("checkpointLocation", checkpoint_location).foreachBatch(
            process_batch
        )

    def current(self) -> DataFrame:
        """Return the latest row for each key, including uncompacted changes."""
        return self.fold(self._unsettled.read().unionByName(self._settled.read()))

    def settle(self) -> DataFrame:
        """Compact all changes into the base table and return it. Must not run concurrently with a micro-batch."""
        if self._unsettled.stored_bytes():
            self._settled.replace(self.current())
            self._unsettled.create(self.changes.schema, reset=True)
        return self._settled.read()

    @property
    def _settled(self) -> Table:
        return self.site.table(self.name)

    @property
    def _unsettled(self) -> Table:
        return self.site.table(f"{self.name}_changes")

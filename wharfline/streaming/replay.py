"""Replay a stored table as a stream to backfill a streaming job or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wharfline.runtime import run_in_parallel, new_scratch_folder_uri
from wharfline.sources import storage
from wharfline.streaming.sinks import run_available_now

_FIRST_WAVES, _LAST_WAVES = (0, 1), (2,)


class Replay:
    """Replay a DataFrame as a file source, `stream`, in three hash-partitioned batches, ignoring event time."""

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        self._rows = rows
        self._folder = new_scratch_folder_uri(spark, "replay")
        self._deliver(_FIRST_WAVES)
        file_names = [
            name
            for batch_id in _FIRST_WAVES
            for name in storage.list_names(f"{self._folder}/{batch_id}")
        ]
        files_per_batch = ceil(
            sum(name.endswith(".parquet") for name in file_names) / len(_FIRST_WAVES)
        )
        reader = spark.readStream.schema(rows.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        self.stream = reader.parquet(self._folder, recursiveFileLookup=True)

    def deliver_rest(self) -> None:
        """Write the remaining rows to the source directory."""
        self._deliver(_LAST_WAVES)

    def _deliver(self, batch_ids: Sequence[int]) -> None:
        run_in_parallel(
            self._rows.sparkSession,
            [partial(self._write, batch_id) for batch_id in batch_ids],
        )

    def _write(self, batch_id: int) -> None:
        batch_df = self._rows.filter(
            f"pmod(xxhash64(*), {len(_FIRST_WAVES + _LAST_WAVES)}) = {batch_id}"
        )
        batch_df.write.parquet(f"{self._folder}/{batch_id}")


def run_with_restart(writer: DataStreamWriter, *replays: Replay) -> None:
    """Process the initial batches, then restart the query from its checkpoint to process the rest."""
    run_available_now(writer)
    for replay in replays:
        replay.deliver_rest()
    run_available_now(writer)

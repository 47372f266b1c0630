"""Stream Parquet files from an input directory in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starload.tables.lake import Lake
from starload.tables.table import Table

MICRO_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Inbox:
    """A streaming input directory and its approximate micro-batch size in bytes."""

    folder: str
    portion_bytes: int = MICRO_BATCH_BYTES

    def read(self, lake: Lake, schema: StructType) -> DataFrame:
        """Read the directory recursively as a stream with the given schema."""
        options = {
            "maxBytesPerTrigger": self.portion_bytes,
            "recursiveFileLookup": True,
        }
        return (
            lake.spark.readStream.schema(schema).options(**options).parquet(self.folder)
        )


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch. If interrupted, Spark replays it with the same rows and batch ID.

    Tables commit ``notes`` together with the rows so that they can detect replays.
    """

    stream: str
    number: int
    rows: DataFrame

    @property
    def notes(self) -> dict[str, int]:
        return {f"{self.stream}_portion": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return whether this micro-batch has yet to be committed to the table."""
        return table.notes.get(f"{self.stream}_portion", -1) < self.number

    def append_once(self, table: Table, df: DataFrame, **notes: Any) -> None:
        """Idempotently append rows derived from this micro-batch."""
        if self.is_new_to(table):
            table.append(df, **self.notes, **notes)


def drain(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    mode: str = "append",
) -> None:
    """Run ``process_batch`` on all data that arrived since the named stream last ran, then stop.

    The checkpoint is stored in the lake, so it is moved, copied or restored with the tables.
    Spark cannot prune a micro-batch's columns, so ``stream_df`` should select only those needed.
    """
    lake.register()
    query = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                MicroBatch(name, batch_id, batch_df)
            )
        )
        .option("checkpointLocation", f"{lake.root}/state/streams/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Read a landing directory as a stream, processing each file exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from adstrata.sources.raw import RawTable
from adstrata.sources.tables import Table, Warehouse


@dataclass(frozen=True)
class Landing:
    """A directory where the extractor writes one raw table's files. Files are left in place.

    A micro-batch is limited to `batch_bytes`, or to `batch_files` if set. With an `interval` like
    "5 minutes" the stream polls for new files; otherwise it processes available files and stops.
    """

    folder: str
    interval: str | None = None
    batch_bytes: int = 256 * 1024**3
    batch_files: int | None = None

    def parquet(self, warehouse: Warehouse, table: RawTable) -> DataFrame:
        """Stream Parquet files using the raw table's declared schema."""
        return self.load(
            warehouse.spark.readStream.format("parquet").schema(table.schema)
        )

    def load(self, reader: DataStreamReader) -> DataFrame:
        """Stream the files in the landing directory and its subdirectories."""
        if self.batch_files:
            reader = reader.option("maxFilesPerTrigger", self.batch_files)
        else:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        # By default Spark skips files over a week older than the newest, such as restored files.
        reader = reader.option("maxFileAge", "36500d")
        return reader.option("recursiveFileLookup", True).load(str(self.folder))

    def start(
        self,
        rows: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        warehouse: Warehouse,
        name: str,
    ) -> StreamingQuery:
        """Start or resume a streaming query.

        The checkpoint is stored inside the warehouse, because the batch ids recorded in the tables
        are only meaningful for that checkpoint.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            rows.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{warehouse.path}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether `table` has yet to commit a batch. Spark replays the last after a crash."""
    return batch_id > table.progress.get("batch_id", -1)


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently, skipping it if it is already committed."""
    if is_batch_pending(table, batch_id):
        table.append(rows, batch_id=batch_id)

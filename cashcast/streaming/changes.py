"""The invoice change feed applied continuously to the stored invoice table.

Each micro-batch is reduced to the latest change per id (an aggregate that
combines map-side, so a burst of changes to one id never lands whole in a
task) and written to the table's change log under its batch id. The current
table is the base invoice table with the latest logged change per id
applied. Because "latest" is a maximum over ``(changed_at, change_id)``,
the result does not depend on batch order, batch sizes, repeats or replays:
a late change never overrides a newer one, and a batch re-run after a
restart overwrites its own log folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cashcast.operators import changes as ch
from cashcast.sources.tables import distinct_invoices, read_invoices, read_table
from cashcast.storage import new_output_dir
from cashcast.streaming.sources import read_log, stream_table, write_batch


@dataclass(frozen=True)
class ChangeTable:
    """Where a streamed invoice table keeps its change log and stream checkpoint."""

    root: str

    @property
    def log(self) -> str:
        return f"{self.root}/changes"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def start(
    spark: SparkSession,
    data_dir: str,
    table: ChangeTable,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start streaming ``invoice_changes`` of ``data_dir`` into ``table``'s change log."""
    feed = stream_table(spark, data_dir, "invoice_changes", files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(ch.latest_changes(batch), table.log, batch_id)

    writer = feed.writeStream.foreachBatch(apply_batch).option("checkpointLocation", table.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.queryName(f"invoice-changes-{abs(hash(table.root)) % 10**8}").start()


def current_table(spark: SparkSession, data_dir: str, table: ChangeTable) -> DataFrame:
    """The invoice table of ``data_dir`` with every logged change applied, one row per id."""
    log_schema = ch.latest_changes(read_table(spark, data_dir, "invoice_changes").limit(0)).schema
    logged = read_log(spark, table.log, log_schema).drop("batch_id")
    return ch.apply_changes(distinct_invoices(read_invoices(spark, data_dir)), ch.latest_changes(logged))


def invoice_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole change feed into a new stored table, then return the current invoice table."""
    table = ChangeTable(new_output_dir(spark, "invoice-changes-stream"))
    start(spark, data_dir, table).awaitTermination()
    return current_table(spark, data_dir, table)

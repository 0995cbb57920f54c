"""Running totals of payments received per company and payment day.

A stateful streaming aggregation: payment ids seen before are dropped by
the streaming deduplication (its state holds every id, since a late copy
must be recognised however late it comes), then counts, USD sums and the
latest arrival are kept per (company, day) in the state store. In update
mode each trigger emits only the days whose totals changed, including
earlier days that received late rows, and those rows are written to the
output log under the batch id. The current table takes, per day, the row of
the latest batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cashcast.storage import new_output_dir
from cashcast.streaming.sources import read_log, stream_table, write_batch

KEY = ["company_id", "transaction_date"]
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("company_id", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("payments", T.LongType()),
        T.StructField("amount_usd", T.DoubleType()),
        T.StructField("last_received_at", T.TimestampType()),
    ]
)
# State store that keeps large state on local disk instead of the executor heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class DailyTotals:
    root: str

    @property
    def log(self) -> str:
        return f"{self.root}/updates"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def daily_totals(payments: DataFrame) -> DataFrame:
    """Totals per company and payment day of distinct payment ids; rows without a date left out."""
    distinct = payments.dropDuplicates(["payment_id"])
    dated = distinct.filter(F.col("transaction_date").isNotNull())
    return dated.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("converted_amount").alias("amount_usd"),
        F.max("received_at").alias("last_received_at"),
    )


def start(
    spark: SparkSession,
    data_dir: str,
    table: DailyTotals,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the running daily totals over ``invoice_payments`` of ``data_dir``."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    totals = daily_totals(stream_table(spark, data_dir, "invoice_payments", files_per_trigger))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*TOTALS_SCHEMA.names), table.log, batch_id)

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", table.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_totals(spark: SparkSession, table: DailyTotals) -> DataFrame:
    """Per company and day, the totals of the latest batch that changed them."""
    log = read_log(spark, table.log, TOTALS_SCHEMA)
    record = F.struct(*[F.col(c) for c in TOTALS_SCHEMA.names if c not in KEY])
    latest = log.groupBy(*KEY).agg(F.max_by(record, F.col("batch_id")).alias("_t"))
    return latest.select(*KEY, "_t.*")


def collections_by_day_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every payment row into new running daily totals, then return them."""
    table = DailyTotals(new_output_dir(spark, "collections-by-day-stream"))
    start(spark, data_dir, table).awaitTermination()
    return current_totals(spark, table)

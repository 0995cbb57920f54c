"""The payment ledger kept current as payment rows stream in.

Everything in the ledger is per invoice except the horizon (the latest kept
payment date), which only dates unpaid invoices and caps final open dates.
The stream therefore keeps the ledger in invoice buckets, a hash of the
invoice id, with the horizon left open:

- each micro-batch's payments, repeats within the batch removed, are
  appended to a payment log partitioned by batch id and bucket;
- only the buckets the batch touched are rebuilt, from their invoices and
  their logged payments, and their base ledger rows, quarantines and
  latest kept payment date overwrite those bucket partitions;
- the current ledger is the base rows finished with the horizon, the
  largest of the bucket dates; the filter report is computed on read
  from the invoice table and the log.

A late payment lands in its invoice's bucket, so that invoice is rebuilt
with the payment in place by transaction date and payment sequence. A
batch replayed after a failure rewrites its own log folder and the same
bucket partitions, so nothing is counted twice. The first batch builds
every bucket, so invoices that never receive a payment are present too.
The work per batch grows with the buckets touched, not with the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cashcast.config import DEFAULTS, Settings
from cashcast.operators import ledger as lg
from cashcast.sources.tables import distinct_payments, read_invoices, read_table
from cashcast.storage import intermediate_tables, is_folder, new_output_dir
from cashcast.streaming.sources import read_log, stream_table

STATE_PARTS = ["base", "latest_date", "invoice_quarantine", "payment_quarantine", "join_quarantine"]


@dataclass(frozen=True)
class LedgerTable:
    """Folders of a streamed ledger: payment log, bucketed state and the stream checkpoint."""

    root: str
    buckets: int = 64

    @property
    def log(self) -> str:
        return f"{self.root}/payments"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def bucket(self, key: str) -> F.Column:
        return F.pmod(F.xxhash64(F.col(key)), F.lit(self.buckets)).cast("int")


def _payment_schema(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "invoice_payments").schema


def logged_payments(spark: SparkSession, data_dir: str, table: LedgerTable, buckets: list[int] | None = None) -> DataFrame:
    """Every logged payment (repeats across batches still present), of the given buckets only unless ``None``."""
    schema = _payment_schema(spark, data_dir)
    if not is_folder(spark, table.log):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(table.log)
    return (log if buckets is None else log.filter(F.col("bucket").isin(buckets))).select(*schema.names)


def rebuild_buckets(spark: SparkSession, data_dir: str, table: LedgerTable, buckets: list[int] | None, s: Settings = DEFAULTS) -> None:
    """Rebuild the state of the given buckets (all when ``None``) from the invoices and the log."""
    invoices = read_invoices(spark, data_dir)
    payments = logged_payments(spark, data_dir, table, buckets)
    if buckets is not None:
        invoices = invoices.filter(table.bucket("id").isin(buckets))
    ledger = lg.build_ledger(invoices, payments, s)
    ledger.inputs.store_checked()
    kept = ledger.joined.kept
    parts = {
        "base": ledger.base_rows.select(*[c for c in lg.LEDGER_COLUMNS if c != "final_date_open"]),
        "latest_date": kept.groupBy(table.bucket("invoice_id").alias("bucket")).agg(
            F.max("transaction_date").alias("latest_date")
        ),
        "invoice_quarantine": ledger.inputs.invoice_quarantine,
        "payment_quarantine": ledger.inputs.payment_quarantine,
        "join_quarantine": ledger.joined.quarantine,
    }
    keys = {"base": "invoice_id", "invoice_quarantine": "id", "payment_quarantine": "invoice_id", "join_quarantine": "invoice_id"}
    for name, df in parts.items():
        framed = df if name == "latest_date" else df.withColumn("bucket", table.bucket(keys[name]))
        (
            framed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(f"{table.state}/{name}")
        )


def start(
    spark: SparkSession,
    data_dir: str,
    table: LedgerTable,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    s: Settings = DEFAULTS,
) -> StreamingQuery:
    """Start streaming ``invoice_payments`` of ``data_dir`` into ``table``."""
    feed = stream_table(spark, data_dir, "invoice_payments", files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        new, logged = distinct_payments(batch).withColumn("bucket", table.bucket("invoice_id")), f"{table.log}/batch_id={batch_id}"
        new.write.mode("overwrite").partitionBy("bucket").parquet(logged)
        if batch_id == 0:  # also when it is replayed after breaking off half written
            with intermediate_tables(spark):
                rebuild_buckets(spark, data_dir, table, None, s)
            return
        # At most ``table.buckets`` values, read off the log's folders.
        touched = [r["bucket"] for r in spark.read.schema(new.schema).parquet(logged).select("bucket").distinct().collect()]
        if touched:
            with intermediate_tables(spark):
                rebuild_buckets(spark, data_dir, table, touched, s)

    writer = feed.writeStream.foreachBatch(apply_batch).option("checkpointLocation", table.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_part(spark: SparkSession, data_dir: str, table: LedgerTable, part: str = "ledger") -> DataFrame:
    """The current ledger, one of its quarantines, or its filter report."""
    if not is_folder(spark, f"{table.state}/base"):
        raise FileNotFoundError(f"no ledger state under {table.state} yet")
    if part == "ledger":
        base = spark.read.parquet(f"{table.state}/base").drop("bucket")
        horizon = spark.read.parquet(f"{table.state}/latest_date").agg(F.max("latest_date").alias("horizon"))
        return lg.with_horizon(base, horizon).select(*lg.LEDGER_COLUMNS)
    if part == "filter_report":
        return lg.build_ledger(read_invoices(spark, data_dir), logged_payments(spark, data_dir, table)).report()
    return spark.read.parquet(f"{table.state}/{part}").drop("bucket")


def payment_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every payment into a new ledger table, then return its current ledger."""
    table = LedgerTable(new_output_dir(spark, "payment-ledger-stream"))
    start(spark, data_dir, table).awaitTermination()
    return current_part(spark, data_dir, table)

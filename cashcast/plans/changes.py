"""Change-feed jobs: merging invoice changes into the invoice table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashcast.operators import changes as ch
from cashcast.sources.tables import distinct_invoices, read_invoices, read_table


def merged_invoices(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """The invoice table, one row per id, after the whole change feed."""
    return ch.apply_changes(distinct_invoices(invoices), ch.latest_changes(changes))


def merge_invoice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and delete the invoice change feed into the invoice table."""
    return merged_invoices(read_invoices(spark, data_dir), read_table(spark, data_dir, "invoice_changes"))


def invoice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every invoice with the time span in which it held."""
    return ch.versions(distinct_invoices(read_invoices(spark, data_dir)), read_table(spark, data_dir, "invoice_changes"))


def merge_into_table(spark: SparkSession, table_path: str, changes: DataFrame, out_path: str) -> str:
    """Write the stored table at ``table_path`` with ``changes`` applied as a new table at ``out_path``.

    Rows keep the change that produced them, so merging the same feed into
    the result again leaves it unchanged.
    """
    current = spark.read.parquet(table_path)
    ch.apply_changes(current, ch.latest_changes(changes)).write.mode("errorifexists").parquet(out_path)
    return out_path

"""Ingest jobs for the raw CSV landing area, and the manifest of stored input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashcast.sources import landing as ld
from cashcast.sources.manifest import file_manifest
from cashcast.sources.tables import read_table
from cashcast.storage import store_tables


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def _stored_files(spark: SparkSession, name: str, parsed: ld.Parsed, out_dir: str | None) -> DataFrame:
    version = store_tables(spark, f"{name}-files", {name: parsed.rows, "quarantine": parsed.quarantine}, out_dir)
    return spark.read.parquet(f"{version}/{name}")


def ingest_invoice_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed invoice rows parsed from the raw invoice files.

    They are stored as ``invoices``, and the lines that can't be used as ``quarantine`` with the reason, as the next
    version under ``out_dir``, by default a fresh folder.
    """
    return _stored_files(spark, "invoices", ld.parse_invoice_files(_landing(spark, data_dir)), out_dir)


def ingest_payment_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed payment rows parsed from the raw payment files, stored like those of :func:`ingest_invoice_files` as ``payments``."""
    return _stored_files(spark, "payments", ld.parse_payment_files(_landing(spark, data_dir)), out_dir)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: lines read, rows parsed and lines quarantined."""
    return ld.file_audit(_landing(spark, data_dir))


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored file of the invoice and payment tables: path, size, time and rows."""
    return file_manifest(spark, data_dir)

"""Nightly refresh of a stored payment ledger from newly landed CSV files.

The ledger is kept as versions in one place. A run reads the files that no
earlier run has loaded, finds the invoices they touch, and rebuilds only
those: their rows replace the old ones, all other rows are copied. The data
horizon, which dates unpaid invoices and caps final open dates, is left open in
the stored rows and applied on read. What a refresh gives is therefore
the same as a full build over the tables and all files, in any order and any
number of runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.config import DEFAULTS, Settings
from cashcast.operators import ledger as lg
from cashcast.operators.joins import join_small
from cashcast.sources import landing as ld
from cashcast.sources.tables import INVOICE_COLUMNS, PAYMENT_COLUMNS, read_invoices, read_payments, read_table
from cashcast.storage import current_version, cut_lineage, intermediate_tables, new_output_dir, new_version, read_stored, write_tables

#: Place of a file's payments among those of a day: after all of the payment table.
AFTER_ALL = 1 << 62

#: File payments have no id of their own. While the ledger is built they have one from here up, in order of file and line.
FIRST_FILE_ID = -(1 << 62)

REFRESHED_COLUMNS = [*lg.LEDGER_COLUMNS[:13], "file_name", "line_no", *lg.LEDGER_COLUMNS[13:]]

#: Tables that are rebuilt for touched invoices, with the column that holds the invoice id.
PER_INVOICE = {"ledger_rows": "invoice_id", "invoice_quarantine": "id", "payment_quarantine": "invoice_id", "join_quarantine": "invoice_id"}


def _numbered_files(files: DataFrame) -> DataFrame:
    """(file_name, file_no), numbered in code-point order of the names."""
    return files.select("file_name").distinct().withColumn("file_no", F.row_number().over(Window.orderBy("file_name")).cast("long"))


def _with_ids(file_payments: DataFrame, numbered: DataFrame) -> DataFrame:
    """File payments with the columns of the payment table."""
    line = F.lit(FIRST_FILE_ID) + F.shiftleft("file_no", 32) + F.col("line_no")
    given = {"payment_id": line, "payment_seq": F.lit(AFTER_ALL), "received_at": F.lit(None).cast("timestamp")}
    return join_small(file_payments, numbered, "file_name", "inner").withColumns(given).select(*PAYMENT_COLUMNS)


def _with_places(rows: DataFrame, numbered: DataFrame) -> DataFrame:
    """Replace the ids of file payments by the file and line they came from."""
    from_file = F.col("payment_id") < F.lit(FIRST_FILE_ID // 2)
    place = F.col("payment_id") - F.lit(FIRST_FILE_ID)

    def only(value: Column) -> Column:
        return F.when(from_file, value)

    rows = rows.withColumns({"file_no": only(F.shiftright(place, 32)), "line_no": only(place.bitwiseAND(F.lit((1 << 32) - 1)))})
    return join_small(rows, numbered, "file_no").withColumn("payment_id", F.when(~F.coalesce(from_file, F.lit(False)), F.col("payment_id"))).drop("file_no")


def latest_file_invoices(file_invoices: DataFrame) -> DataFrame:
    """The invoice row that counts for each id: that of the last file by name, and in it of the last line."""
    row = F.struct(*[c for c in file_invoices.columns if c != "id"])
    return file_invoices.groupBy("id").agg(F.max_by(row, F.struct("file_name", "line_no")).alias("row")).select("id", "row.*")


def built_rows(
    invoices: DataFrame, payments: DataFrame, file_invoices: DataFrame, file_payments: DataFrame, s: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """The PER_INVOICE tables for all invoices and payments given; a file's invoice replaces the table's row of its id."""
    numbered = cut_lineage(_numbered_files(file_payments), "payment-files")
    replaced = invoices.select(*INVOICE_COLUMNS).join(file_invoices.select("id"), "id", "left_anti")
    current = replaced.unionByName(file_invoices.select(*INVOICE_COLUMNS))
    built = lg.build_ledger(current, payments.select(*PAYMENT_COLUMNS).unionByName(_with_ids(file_payments, numbered)), s)
    built.inputs.store_checked()
    latest = built.joined.kept.groupBy("invoice_id").agg(F.max("transaction_date").alias("latest_date"))
    base = built.base_rows.join(latest, "invoice_id").select(*[c for c in lg.LEDGER_COLUMNS if c != "final_date_open"], "latest_date")
    return {
        "ledger_rows": _with_places(base, numbered),
        "invoice_quarantine": built.inputs.invoice_quarantine,
        "payment_quarantine": _with_places(built.inputs.payment_quarantine, numbered),
        "join_quarantine": _with_places(built.joined.quarantine, numbered),
    }


def start_ledger(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Store the ledger of the invoice and payment tables as the first version, with no file loaded."""
    with intermediate_tables(spark), new_version(spark, out_dir) as version:
        none = read_table(spark, data_dir, "landing_lines").limit(0)
        invoices, payments = ld.parse_invoice_files(none), ld.parse_payment_files(none)
        tables = built_rows(read_invoices(spark, data_dir), read_payments(spark, data_dir), invoices.rows, payments.rows)
        loaded = none.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
        write_tables(
            tables | {"file_invoices": invoices.rows, "file_payments": payments.rows, "line_quarantine": invoices.quarantine, "loaded_files": loaded}, version
        )


def load_files(spark: SparkSession, data_dir: str, landing: DataFrame, out_dir: str) -> bool:
    """Bring the stored ledger up to date with the files in ``landing`` that it doesn't hold yet; False if there are none."""

    def stored(name: str) -> DataFrame:
        return read_stored(spark, out_dir, name)

    with intermediate_tables(spark):
        files = landing.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
        new = cut_lineage(files.join(stored("loaded_files"), "file_name", "left_anti"), "new-files")
        if new.isEmpty():
            return False
        lines = join_small(landing, new.select("file_name"), "file_name", "left_semi")
        invoices, payments = ld.parse_invoice_files(lines), ld.parse_payment_files(lines)
        new_invoices, new_payments = cut_lineage(invoices.rows, "new-invoices"), cut_lineage(payments.rows, "new-payments")
        touched = cut_lineage(new_invoices.select("id").union(new_payments.select("invoice_id")).distinct(), "touched-invoices")

        def of_touched(table: DataFrame, key: str = "invoice_id", how: str = "left_semi") -> DataFrame:
            return join_small(table, touched.withColumnRenamed("id", key), key, how)

        file_invoices = latest_file_invoices(stored("file_invoices").unionByName(new_invoices))
        file_payments = stored("file_payments").unionByName(new_payments)
        rebuilt = built_rows(
            of_touched(read_invoices(spark, data_dir), "id"), of_touched(read_payments(spark, data_dir)),
            of_touched(file_invoices, "id"), of_touched(file_payments),
        )
        tables = {name: of_touched(stored(name), key, "left_anti").unionByName(rebuilt[name]) for name, key in PER_INVOICE.items()}
        tables |= {"file_invoices": file_invoices, "file_payments": file_payments, "loaded_files": stored("loaded_files").unionByName(new)}
        tables["line_quarantine"] = stored("line_quarantine").unionByName(invoices.quarantine).unionByName(payments.quarantine)
        with new_version(spark, out_dir) as version:
            write_tables(tables, version)
    return True


def refreshed_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current ledger, its unpaid invoices dated at the latest payment date of all."""
    rows = read_stored(spark, out_dir, "ledger_rows")
    return lg.with_horizon(rows, rows.agg(F.max("latest_date").alias("horizon"))).select(*REFRESHED_COLUMNS)


def refresh_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load newly landed files into the ledger stored under ``out_dir``, and return it.

    The first run in a folder (by default a fresh one) starts from the invoice and payment tables. ``file_name`` and
    ``line_no`` tell where a payment from a file came from; such payments have no payment id, each counts, and on
    one day they follow those of the table. Stored beside the ledger: ``loaded_files``, ``line_quarantine`` with lines that
    can't be used, and the quarantined invoices and payments, each with the reason.
    """
    out_dir = (out_dir or new_output_dir(spark, "refreshed-ledger")).rstrip("/")
    if current_version(spark, out_dir) is None:
        start_ledger(spark, data_dir, out_dir)
    load_files(spark, data_dir, read_table(spark, data_dir, "landing_lines"), out_dir)
    return refreshed_ledger(spark, out_dir)

"""Streaming jobs end where the batch jobs end, however the feed is cut, ordered or restarted.

Each test splits a table of the odd-rows set into several files, streams
some of them, stops, lands the rest (older rows last, so they arrive late)
and restarts from the checkpoint; the final table must equal the batch
result. Re-running a finished stream must change nothing.
"""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from cashcast import storage
from cashcast.operators import ledger as lg
from cashcast.plans import changes_sql, ledger_sql
from cashcast.streaming import changes as change_stream
from cashcast.streaming import collections
from cashcast.streaming import ledger as ledger_stream
from cashcast.streaming import streams_sql
from tests.oracle import compare, duck


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def staged_dir(odd_dir, table, order_by, parts, reverse=False):
    """A data folder whose ``table`` is a folder of ``parts`` files, the other tables copied whole."""
    root = tempfile.mkdtemp(prefix="cashcast-stream-")
    for name in ("invoices", "invoice_payments", "invoice_changes"):
        if name != table:
            shutil.copy(os.path.join(odd_dir, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    rows = pq.read_table(os.path.join(odd_dir, f"{table}.parquet")).sort_by([(order_by, "ascending")])
    size = -(-rows.num_rows // parts)
    chunks = [rows.slice(i * size, size) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    return root, chunks


def land(root, table, chunks, start, stop):
    folder = os.path.join(root, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(folder, f"part-{i:05d}.parquet"))
        # File streams order new files by modification time; keep landing order explicit.
        os.utime(os.path.join(folder, f"part-{i:05d}.parquet"), (1_000_000 + i, 1_000_000 + i))


def test_change_feed_restart_and_late_changes(spark, odd_dir):
    # Newest changes land first, so every later file holds older, late changes.
    root, chunks = staged_dir(odd_dir, "invoice_changes", "changed_at", 5, reverse=True)
    table = change_stream.ChangeTable(os.path.join(root, "_out"))
    land(root, "invoice_changes", chunks, 0, 2)
    change_stream.start(spark, root, table, files_per_trigger=1).awaitTermination()
    land(root, "invoice_changes", chunks, 2, 5)
    change_stream.start(spark, root, table, files_per_trigger=1).awaitTermination()
    compare(change_stream.current_table(spark, root, table), duck(odd_dir), changes_sql.MERGE_INVOICE_CHANGES_SQL)
    change_stream.start(spark, root, table, files_per_trigger=1).awaitTermination()
    compare(change_stream.current_table(spark, root, table), duck(odd_dir), changes_sql.MERGE_INVOICE_CHANGES_SQL)


def test_payment_ledger_restart_and_late_payments(spark, odd_dir):
    root, chunks = staged_dir(odd_dir, "invoice_payments", "received_at", 3)
    # The oldest payments arrive last.
    chunks = chunks[1:] + chunks[:1]
    table = ledger_stream.LedgerTable(os.path.join(root, "_out"), buckets=8)
    land(root, "invoice_payments", chunks, 0, 2)
    ledger_stream.start(spark, root, table, files_per_trigger=1).awaitTermination()
    land(root, "invoice_payments", chunks, 2, 3)
    ledger_stream.start(spark, root, table, files_per_trigger=1).awaitTermination()
    current = ledger_stream.current_part(spark, root, table)
    compare(current, duck(odd_dir), ledger_sql.LEDGER_SQL)
    compare(ledger_stream.current_part(spark, root, table, "filter_report"), duck(odd_dir), ledger_sql.LEDGER_FILTER_REPORT_SQL)
    ledger_stream.start(spark, root, table, files_per_trigger=1).awaitTermination()
    compare(ledger_stream.current_part(spark, root, table), duck(odd_dir), ledger_sql.LEDGER_SQL)


def test_daily_collections_restart_and_late_rows(spark, odd_dir):
    root, chunks = staged_dir(odd_dir, "invoice_payments", "received_at", 4)
    chunks = chunks[2:] + chunks[:2]
    table = collections.DailyTotals(os.path.join(root, "_out"))
    land(root, "invoice_payments", chunks, 0, 3)
    collections.start(spark, root, table, files_per_trigger=1).awaitTermination()
    land(root, "invoice_payments", chunks, 3, 4)
    collections.start(spark, root, table, files_per_trigger=1).awaitTermination()
    compare(collections.current_totals(spark, table), duck(odd_dir), streams_sql.COLLECTIONS_BY_DAY_SQL)


def test_payment_ledger_checks_each_batch_once(spark, small_dir, monkeypatch):
    """The checked inputs are stored for all that reads them, and gone when the batch is done."""
    written = {}

    def noted(df, name="stage"):
        stored = storage.cut_lineage(df, name)
        written[name] = stored.inputFiles()
        return stored

    monkeypatch.setattr(lg, "cut_lineage", noted)
    assert ledger_stream.payment_ledger_stream(spark, small_dir).count() > 0
    assert {"checked-invoices", "checked-payments", "running-shares"} <= set(written)
    assert not any(os.path.exists(file.removeprefix("file://")) for files in written.values() for file in files)

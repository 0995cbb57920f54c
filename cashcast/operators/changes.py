"""Applying the invoice change feed: latest change per id wins.

Per id the change with the largest ``(changed_at, change_id)`` decides: a
delete removes the id, an upsert writes its full image. Taking that maximum
is an aggregate with map-side combining, which is order-independent and
idempotent, so batches may arrive in any order or size, repeat, or be
replayed after a restart without changing the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashcast.sources.tables import INVOICE_COLUMNS

CHANGE_COLUMNS = INVOICE_COLUMNS + ["change_id", "changed_at"]
IMAGE = [c for c in INVOICE_COLUMNS if c != "id"]


def change_order() -> Column:
    """Ordering key of a change: later ``changed_at`` first, ties to the larger ``change_id``."""
    return F.struct(F.col("changed_at"), F.col("change_id"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """One row per id: the op and image of its latest change."""
    record = F.struct(F.col("op"), *[F.col(c) for c in IMAGE], F.col("change_id"), F.col("changed_at"))
    latest = changes.groupBy("id").agg(F.max_by(record, change_order()).alias("_c"))
    return latest.select("id", "_c.*")


def newest(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two latest-change tables, keeping per id the later change."""
    return latest_changes(a.unionByName(b))


def apply_changes(current: DataFrame, latest: DataFrame) -> DataFrame:
    """The invoice table after applying ``latest`` (one change per id) to ``current``.

    ``current`` has the invoice columns and optionally ``change_id`` and
    ``changed_at`` of the change that produced each row; a change older than
    the row it would replace is ignored, so re-applying a feed is a no-op.
    """
    if "change_id" not in current.columns:
        current = current.withColumns(
            {"change_id": F.lit(None).cast("long"), "changed_at": F.lit(None).cast("timestamp")}
        )
    cur = current.select(*CHANGE_COLUMNS).alias("cur")
    chg = latest.alias("chg")
    joined = cur.join(chg, F.col("cur.id") == F.col("chg.id"), "full")
    cur_key = F.struct(F.col("cur.changed_at"), F.col("cur.change_id"))
    chg_key = F.struct(F.col("chg.changed_at"), F.col("chg.change_id"))
    take_change = F.col("chg.id").isNotNull() & (
        F.col("cur.id").isNull() | F.col("cur.change_id").isNull() | (chg_key > cur_key)
    )
    out = joined.select(
        take_change.alias("_take"),
        F.col("chg.op").alias("_op"),
        *[F.when(take_change, F.col(f"chg.{c}")).otherwise(F.col(f"cur.{c}")).alias(c) for c in CHANGE_COLUMNS],
    )
    keep = ~(F.col("_take") & (F.col("_op") == F.lit("delete")))
    return out.filter(keep).select(*CHANGE_COLUMNS)


def versions(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every invoice with the span ``valid_from`` up to ``valid_to`` in which it held.

    A row of ``invoices`` is its id's first version, each upsert starts another and any next change ends one.
    Versions that a change of the same moment replaced are left out. Repeated rows and the order of the feed don't matter.
    """
    first = invoices.select(*INVOICE_COLUMNS, F.lit("upsert").alias("op"), F.lit(None).cast("long").alias("change_id"),
                            F.lit(None).cast("timestamp").alias("changed_at"), F.lit(0).alias("is_change"))
    feed = changes.select(*INVOICE_COLUMNS, "op", "change_id", "changed_at", F.lit(1).alias("is_change")).distinct()
    in_order = Window.partitionBy("id").orderBy("is_change", "changed_at", "change_id")
    spans = first.unionByName(feed).withColumn("valid_to", F.lead("changed_at").over(in_order))
    held = spans.filter((F.col("op") == "upsert") & ~F.coalesce(F.col("changed_at") == F.col("valid_to"), F.lit(False)))
    number = F.row_number().over(in_order).alias("version")
    return held.select("id", number, F.col("changed_at").alias("valid_from"), "valid_to", "change_id", *IMAGE)

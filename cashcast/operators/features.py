"""Point-in-time payment state and date predictors.

The as-of lookup is one aggregate per invoice: among ledger rows dated
strictly before the invoice's forecast date (or still at share 0) it takes
the latest with ``max_by``. The ledger is already partitioned by invoice, so
no shuffle is added, and payments on or after the forecast date cannot leak
into a predictor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashcast.functions import clip, month_diff, reciprocal
from cashcast.operators.joins import with_scalars
from cashcast.operators.ledger import INVOICE_HEADER, PAYMENT_STATE


def payment_state_as_of(
    ledger: DataFrame, as_of: Column, header: list[str] | None = None, columns: list[str] = PAYMENT_STATE
) -> DataFrame:
    """Per invoice, the payment columns of its last ledger row before ``as_of``.

    ``as_of`` may be a literal date or any per-invoice date column of the
    ledger rows (constant within an invoice). Invoices with no qualifying row
    keep null payment columns. The result has ``header`` (invoice-level
    columns), ``as_of`` and the payment ``columns``, by default :data:`PAYMENT_STATE`.
    """
    header = header if header is not None else INVOICE_HEADER
    eligible = (F.col("transaction_date") < as_of) | (F.col("amount_pmt_pct_cum") == 0)
    state = F.struct(*[F.col(c) for c in columns])
    keyed = F.when(F.coalesce(eligible, F.lit(False)), F.col("transaction_date"))
    aggs = [F.any_value(F.col(c)).alias(c) for c in header if c != "invoice_id"]
    aggs.append(F.any_value(as_of).alias("as_of"))
    aggs.append(F.max_by(F.when(F.coalesce(eligible, F.lit(False)), state), keyed).alias("_state"))
    out = ledger.groupBy("invoice_id").agg(*aggs)
    return out.select(*header, "as_of", *[F.col(f"_state.{c}").alias(c) for c in columns])


def payment_states_as_of(ledger: DataFrame, dates: DataFrame) -> DataFrame:
    """What :func:`payment_state_as_of` gives for each date in the column ``as_of`` of ``dates``, in one pass over the ledger.

    A ledger row holds from the day after its date until the next row's date, and one with share 0 from the
    beginning; before its first row an invoice has null payment columns. The distinct dates, which the calendar bounds, travel
    as one array, and each row picks those that it holds for.
    """
    order = Window.partitionBy("invoice_id").orderBy("transaction_date")
    rows = ledger.select(
        "invoice_id", *PAYMENT_STATE, F.lead("transaction_date").over(order).alias("_until"), (F.row_number().over(order) == 1).alias("_first")
    )
    unpaid, date = F.col("amount_pmt_pct_cum") == 0, F.col("transaction_date")
    rows = with_scalars(rows, dates.agg(F.collect_set("as_of").alias("_dates")))

    def held(holds: bool, condition) -> Column:
        return F.transform(F.filter("_dates", condition), lambda d: F.struct(d.alias("as_of"), F.lit(holds).alias("_holds")))

    own = held(True, lambda d: (unpaid | (d > date)) & (F.col("_until").isNull() | (d <= F.col("_until"))))
    before = held(False, lambda d: F.col("_first") & ~unpaid & (d <= date))
    rows = rows.select("invoice_id", *PAYMENT_STATE, F.inline(F.concat(own, before)))
    return rows.select("invoice_id", "as_of", *[F.when(F.col("_holds"), F.col(c)).alias(c) for c in PAYMENT_STATE])


def date_features(df: DataFrame, forecast: str = "forecast_date", clipped: bool = True) -> DataFrame:
    """Months open, month due and its reciprocal, relative to the forecast date.

    ``clipped`` bounds both counts to 1..13 (package form); unclipped counts
    keep their sign and the reciprocal uses ``max(month_due, 1)``.
    """
    open_ = month_diff("invoice_date", forecast) + 1
    due = month_diff(forecast, "due_date") + 1
    if clipped:
        months_open = clip(open_, 1, 13).cast("int")
        month_due = clip(due, 1, 13).cast("int")
        per_month = reciprocal(month_due)
    else:
        months_open = open_.cast("int")
        month_due = due.cast("int")
        per_month = reciprocal(F.when(due.isNotNull(), F.greatest(due, F.lit(1))))
    return df.withColumns(
        {"months_open": months_open, "month_due": month_due, "due_per_month": per_month}
    )


def remaining_share(cum_col: str = "amount_pmt_pct_cum") -> Column:
    return F.lit(1.0) - F.coalesce(F.col(cum_col), F.lit(0.0))

"""Validated inputs, the invoice-payment join and the running payment ledger.

Plan shape: invoices and payments are deduplicated with map-side combining,
then hash-partitioned once on the invoice id and range. A range is a run of an
invoice's payments in ledger order; an invoice has one unless it has more
payments than a task should hold. The join and the windows over ranges share
that partitioning and one sort, so the ledger costs one shuffle per input, and
the rows are written once with their running shares for all later steps. Shares
are added as exact decimals, so sums carried from range to range give the same
rows wherever an invoice is cut. The data horizon is a one-row aggregate joined back as a broadcast scalar.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashcast.config import DEFAULTS, Settings
from cashcast.functions import month_diff, month_start, round_even
from cashcast.operators import checks as ck
from cashcast.operators.rules import Rule, apply_rules, rule_report
from cashcast.sources.tables import distinct_invoices, distinct_payments
from cashcast.operators.joins import join_small, with_scalars
from cashcast.storage import cut_lineage

LEDGER_COLUMNS = [
    "invoice_id",
    "company_id",
    "customer_id",
    "currency",
    "status",
    "invoice_date",
    "due_date",
    "cleared_date",
    "invoice_month",
    "months_allowed",
    "transaction_date",
    "final_date_open",
    "payment_id",
    "amount_inv",
    "amount_pmt",
    "root_exchange_rate_value_inv",
    "root_exchange_rate_value_pmt",
    "converted_amount_inv",
    "converted_amount_pmt",
    "amount_pmt_pct",
    "amount_pmt_pct_cum",
]

JOIN_COLUMNS = [
    "invoice_id",
    "payment_id",
    "payment_seq",
    "company_id",
    "status",
    "invoice_date",
    "cleared_date",
    "transaction_date",
    "final_date_open",
    "amount_inv",
    "amount_pmt",
    "root_exchange_rate_value_inv",
    "root_exchange_rate_value_pmt",
    "converted_amount_inv",
    "converted_amount_pmt",
]

INVOICE_HEADER = [
    "invoice_id",
    "company_id",
    "customer_id",
    "currency",
    "status",
    "invoice_date",
    "due_date",
    "cleared_date",
    "invoice_month",
    "months_allowed",
    "amount_inv",
    "root_exchange_rate_value_inv",
    "converted_amount_inv",
]

PAYMENT_STATE = [
    "transaction_date",
    "payment_id",
    "amount_pmt",
    "root_exchange_rate_value_pmt",
    "converted_amount_pmt",
    "amount_pmt_pct",
    "amount_pmt_pct_cum",
]

QUARANTINE_REASON = "reason"


def ledger_order() -> Window:
    """Per-invoice payment order; payment_seq orders same-day payments."""
    return Window.partitionBy("invoice_id").orderBy("transaction_date", "payment_seq", "payment_id")


def normalize_invoices(invoices: DataFrame) -> DataFrame:
    """Rename and derive the invoice columns every later step uses."""
    c = F.col
    return invoices.select(
        c("id").alias("invoice_id"),
        "due_date",
        "invoice_date",
        "status",
        c("amount_inv").alias("amount"),
        "currency",
        "company_id",
        "customer_id",
        F.when(c("status") == F.lit("OPEN"), F.lit(None).cast("date"))
        .otherwise(c("cleared_date"))
        .alias("cleared_date"),
        "root_exchange_rate_value",
        month_start("invoice_date").alias("invoice_month"),
        month_diff("invoice_date", "due_date").alias("months_allowed"),
    )


def invoice_rules(s: Settings = DEFAULTS) -> list[Rule]:
    """Exclusion rules on normalized invoices, in the order they are applied."""
    c = F.col
    rate = c("root_exchange_rate_value")
    return [
        ("Missing due date", c("due_date").isNull()),
        ("Due before opened", c("due_date") < c("invoice_date")),
        (f"Due over {s.max_months_allowed} months after opened", c("months_allowed") > s.max_months_allowed),
        (
            f"Due before {s.due_cutoff:%Y-%m}",
            c("due_date") < F.lit(s.due_cutoff),
        ),
        (
            f"USD exchange rate out of range [{s.usd_rate_low},{s.usd_rate_high}]",
            (c("currency") == F.lit("USD")) & ~rate.between(s.usd_rate_low, s.usd_rate_high),
        ),
        ("Cleared < opened", c("cleared_date") < c("invoice_date")),
        (
            f"Cleared {s.max_months_to_clear + 1}+ months after opened",
            month_diff("invoice_date", "cleared_date") > s.max_months_to_clear,
        ),
    ]


def payment_rules() -> list[Rule]:
    return [("Missing Amount", F.col("amount").isNull())]


class PreparedInputs:
    """Deduplicated, checked and rule-filtered inputs with their audit tables.

    Every table is built on first use, so a job pays only for the plans it
    actually reads.
    """

    def __init__(self, invoices_raw: DataFrame, payments_raw: DataFrame, s: Settings = DEFAULTS):
        self._invoices_raw = invoices_raw
        self.payments_raw = payments_raw
        self.payment_rules = payment_rules()
        self.invoice_rules = invoice_rules(s)
        self.n_payment_rules = len(self.payment_rules)
        self.n_invoice_rules = len(self.invoice_rules)
        self._checked: DataFrame | None = None

    @cached_property
    def invoices(self) -> DataFrame:
        """Distinct invoice rows, raw columns."""
        return distinct_invoices(self._invoices_raw)

    @cached_property
    def payments(self) -> DataFrame:
        """Distinct payments, raw columns."""
        return distinct_payments(self.payments_raw)

    @cached_property
    def _invoices_tagged(self) -> DataFrame:
        return self.invoices.withColumn(QUARANTINE_REASON, ck.failed_check(ck.invoice_checks()))

    @cached_property
    def _payments_tagged(self) -> DataFrame:
        known = self.invoices.select(F.col("id").alias("invoice_id"), F.lit(True).alias("_known"))
        reason = F.coalesce(
            ck.failed_check(ck.payment_checks()),
            F.when(F.col("_known").isNull(), F.lit("orphan_payment")),
        )
        return self.payments.join(known, "invoice_id", "left").withColumn(QUARANTINE_REASON, reason)

    @property
    def checked_payments(self) -> DataFrame:
        """Distinct payments; ``_known`` is null where the invoice does not exist."""
        return self._payments_tagged

    def store_checked(self) -> None:
        """Write both checked inputs once, for jobs that read several of the tables below."""
        self._invoices_tagged = cut_lineage(self._invoices_tagged, "checked-invoices")
        self.invoices = self._invoices_tagged.drop(QUARANTINE_REASON)
        self._payments_tagged = self._checked = cut_lineage(self._payments_tagged, "checked-payments")

    @cached_property
    def valid_invoices(self) -> DataFrame:
        """Normalized invoices passing every invoice check."""
        return normalize_invoices(self._invoices_tagged.filter(F.col(QUARANTINE_REASON).isNull()))

    @cached_property
    def valid_payments(self) -> DataFrame:
        """Payments passing every payment check whose invoice exists."""
        return self._payments_tagged.filter(F.col(QUARANTINE_REASON).isNull()).drop("_known", QUARANTINE_REASON)

    @cached_property
    def kept_invoices(self) -> DataFrame:
        return apply_rules(self.valid_invoices, self.invoice_rules)

    @cached_property
    def kept_payments(self) -> DataFrame:
        return apply_rules(self.valid_payments, self.payment_rules)

    @cached_property
    def joinable_payments(self) -> DataFrame:
        """Kept payments and orphans, which a join to kept invoices leaves out, so it needs no join to find them first."""
        passed = self._checked if self._checked is not None else self.payments
        return apply_rules(passed.filter(ck.failed_check(ck.payment_checks()).isNull()), self.payment_rules)

    @cached_property
    def invoice_quarantine(self) -> DataFrame:
        return self._invoices_tagged.filter(F.col(QUARANTINE_REASON).isNotNull())

    @cached_property
    def payment_quarantine(self) -> DataFrame:
        return self._payments_tagged.filter(F.col(QUARANTINE_REASON).isNotNull()).drop("_known")

    @cached_property
    def payment_report(self) -> DataFrame:
        return rule_report(self.valid_payments, self.payment_rules, "Pre-processing", "payments")

    @cached_property
    def invoice_report(self) -> DataFrame:
        return rule_report(self.valid_invoices, self.invoice_rules, "Pre-processing", "invoices")


def orphan_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct payments whose invoice id matches no invoice row, compared as exact text."""
    ids = invoices.select(F.col("id").alias("invoice_id"))
    return payments.join(ids, "invoice_id", "left_anti")


def prepare_inputs(invoices_raw: DataFrame, payments_raw: DataFrame, s: Settings = DEFAULTS) -> PreparedInputs:
    return PreparedInputs(invoices_raw, payments_raw, s)


PAYMENT_ORDER = ["transaction_date", "payment_seq", "payment_id"]

#: Payments drawn for each range when invoices with very many payments are cut.
DRAWN_PER_RANGE = 100


def range_starts(payments: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """(invoice_id, starts): where the second and later ranges of an invoice's payments start, in ledger order.

    Read off a fixed hash sample, so ranges hold about ``s.payments_per_range`` rows. Invoices that fit one range have no
    row, so the result has at most one start for every range that the payments fill.
    """
    one_in = max(1, s.payments_per_range // DRAWN_PER_RANGE)
    drawn = payments.filter(F.pmod(F.xxhash64("payment_id"), F.lit(one_in)) == 0).select("invoice_id", *PAYMENT_ORDER).distinct()
    numbered = drawn.withColumn("_n", F.row_number().over(ledger_order()))
    starts = numbered.filter(F.col("_n") % max(2, s.payments_per_range // one_in) == 0)
    return starts.groupBy("invoice_id").agg(F.sort_array(F.collect_list(F.struct(*PAYMENT_ORDER))).alias("starts"))


def _joined_rows(kept_invoices: DataFrame, kept_payments: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Left join with ``_inv`` / ``_pmt`` suffixes and the joined-payment checks as flags.

    ``range`` numbers the ranges of an invoice and ``ranges`` counts them. Without ``starts`` each invoice has one.
    """
    i, p = kept_invoices.withColumns({"range": F.lit(0), "ranges": F.lit(1)}), kept_payments
    if starts is not None:
        others = F.coalesce(F.size("starts"), F.lit(0))
        i = join_small(i, starts, "invoice_id").withColumn("ranges", others + 1).withColumn("range", F.explode(F.sequence(F.lit(0), others))).drop("starts")
        passed = F.size(F.filter("starts", lambda start: start <= F.struct(*PAYMENT_ORDER)))
        p = join_small(p, starts, "invoice_id").withColumn("range", F.coalesce(passed, F.lit(0))).drop("starts")
    i = i.withColumn("converted_amount", F.col("amount") * F.col("root_exchange_rate_value")).alias("i")
    p = p.alias("p")
    c = F.col
    matches = c("i.invoice_id") == c("p.invoice_id")
    joined = i.join(p, matches & (c("i.range") == c("p.range")) if starts is not None else matches, "left")
    has_payment = c("p.payment_id").isNotNull()
    exceeds = has_payment & F.coalesce(c("p.amount") > c("i.amount"), F.lit(False))
    mismatch = has_payment & F.coalesce(c("p.company_id") != c("i.company_id"), F.lit(False))
    return joined.select(
        c("i.invoice_id").alias("invoice_id"),
        c("i.range").alias("range"),
        "i.ranges",
        c("i.company_id").alias("company_id"),
        "i.customer_id",
        "i.currency",
        "i.status",
        "i.invoice_date",
        "i.due_date",
        "i.cleared_date",
        "i.invoice_month",
        "i.months_allowed",
        c("i.amount").alias("amount_inv"),
        c("i.root_exchange_rate_value").alias("root_exchange_rate_value_inv"),
        c("i.converted_amount").alias("converted_amount_inv"),
        "p.payment_id",
        "p.payment_seq",
        "p.transaction_date",
        c("p.amount").alias("amount_pmt"),
        c("p.root_exchange_rate_value").alias("root_exchange_rate_value_pmt"),
        c("p.converted_amount").alias("converted_amount_pmt"),
        c("p.company_id").alias("company_id_pmt"),
        c("p.received_at").alias("received_at"),
        F.when(exceeds, F.lit("payment_exceeds_invoice"))
        .when(mismatch, F.lit("company_mismatch"))
        .alias(QUARANTINE_REASON),
    )


_PAYMENT_SIDE = [
    "payment_id",
    "payment_seq",
    "transaction_date",
    "amount_pmt",
    "root_exchange_rate_value_pmt",
    "converted_amount_pmt",
]

#: Whether a joined row is no payment that counts. In ledger order such rows come last.
_ASIDE = "_aside"
#: What only sums carried from range to range need.
_CARRIED = ["range", "ranges", "_running", "_next"]
_HELPERS = [*_CARRIED, _ASIDE, "_unpaid"]

#: Exact sums, so that carrying them from range to range changes nothing.
_SHARES = "decimal(37,24)"


def _in_order(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy(_ASIDE, *PAYMENT_ORDER)


def _running_shares(joined: DataFrame) -> DataFrame:
    """Joined rows with the share each payment adds, and the sum of shares in its range up to it and up to the next one."""
    counts = F.col("payment_id").isNotNull() & F.col(QUARANTINE_REASON).isNull()
    rows = joined.withColumn(_ASIDE, ~counts).withColumn("amount_pmt_pct", F.when(counts, F.col("amount_pmt") / F.col("amount_inv")))
    order, added = _in_order("invoice_id", "range"), F.col("amount_pmt_pct").cast(_SHARES)
    running = F.sum(added).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(_SHARES)
    return rows.withColumns({"_running": running, "_next": running + F.lead(added).over(order)})


def _with_ledger_flags(rows: DataFrame, *keys: str) -> DataFrame:
    """Add the rounded running share, and whether a row is in the ledger as far as rows with the same ``keys`` tell.

    ``amount_pmt_pct_cum`` is the running sum rounded half to even at 4 places, so payments within 0.005% of the amount
    count as collecting it. Of payments up to a share of 1, the ledger keeps each date's last row, then each share's
    first; shares only grow, so that is a row above all earlier dates. An invoice without a payment that counts keeps
    its first row, with share 0.
    """
    order, date = _in_order(*keys), F.col("transaction_date")

    def share(total: str) -> Column:
        return round_even(F.col(total).cast("double"), 4)

    goes_on = (F.lead("transaction_date").over(order) == date) & ~F.lead(_ASIDE).over(order) & (share("_next") <= 1)
    ends_date = ~F.col(_ASIDE) & (share("_running") <= 1) & ~F.coalesce(goes_on, F.lit(False))
    rows = rows.withColumns({
        "amount_pmt_pct_cum": F.coalesce(share("_running"), F.lit(0.0)),
        "_unpaid": F.col(_ASIDE) & (F.row_number().over(order) == 1),
        "_date_share": F.when(ends_date, share("_running")),
    })
    earlier = F.max("_date_share").over(order.rowsBetween(Window.unboundedPreceding, -1))
    kept = F.col("_unpaid") | F.coalesce(F.col("_date_share") > F.coalesce(earlier, F.lit(-1.0)), F.lit(False))
    return rows.withColumn("_in_ledger", kept).drop("_date_share")


def _carried(rows: DataFrame) -> DataFrame:
    """Rows of invoices with several ranges, their sums carried on from range to range.

    One row per range is enough to carry. Ranges first keep what can be in the ledger by their own rows; the rest, at
    most a row per date and range, is decided per invoice.
    """
    totals = rows.groupBy("invoice_id", "range").agg(F.max("_running").alias("_total"))
    earlier = Window.partitionBy("invoice_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("invoice_id", "range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).cast(_SHARES).alias("_before"))
    rows = rows.join(totals, ["invoice_id", "range"])
    rows = rows.withColumns({total: (F.col("_before") + F.col(total)).cast(_SHARES) for total in ("_running", "_next")}).drop("_before")
    own = cut_lineage(_with_ledger_flags(rows, "invoice_id", "range"), "carried-shares")
    left = own.filter("_in_ledger").withColumn("_next", F.lead("_running").over(_in_order("invoice_id")))
    rest = own.filter("not _in_ledger").withColumn("_unpaid", F.lit(False))
    return _with_ledger_flags(left, "invoice_id").unionByName(rest)


class JoinedPayments:
    """Kept invoices joined to kept payments, and the tables derived from that, built on first use.

    Payments above their invoice or billed by another company are set aside;
    an invoice left with no payment keeps one row with null payment columns.
    ``columns`` names those that a job reads, if not all.
    """

    def __init__(self, kept_invoices: DataFrame, kept_payments: DataFrame, s: Settings = DEFAULTS, columns: list[str] | None = None):
        self._invoices, self._payments, self._s, self._columns = kept_invoices, kept_payments, s, columns

    @cached_property
    def _shares(self) -> DataFrame:
        """Every joined row with its running share and whether it is in the ledger.

        Written once: the horizon, the ledger and the quarantine all read it, and without the cut
        each would rerun the scans, the join and the windows.
        """
        starts = cut_lineage(range_starts(self._payments, self._s), "range-starts")
        one_range_each = starts.isEmpty()
        rows = _running_shares(_joined_rows(self._invoices, self._payments, None if one_range_each else starts))
        rows = _with_ledger_flags(rows, "invoice_id", "range")
        if one_range_each:
            read = rows.columns if self._columns is None else [*self._columns, _ASIDE, "_unpaid", "_in_ledger"]
            rows = rows.select(*[c for c in rows.columns if c in read and c not in _CARRIED])
        rows = cut_lineage(rows, "running-shares")
        return rows if one_range_each else rows.filter("ranges = 1").unionByName(_carried(rows.filter("ranges > 1")))

    @cached_property
    def kept(self) -> DataFrame:
        """Payments that count, plus one row per invoice that has none, its payment columns null."""
        rows = self._shares.filter(~F.col(_ASIDE) | F.col("_unpaid"))
        shown = [F.when(~F.col(_ASIDE), F.col(c)).alias(c) if c in _PAYMENT_SIDE else F.col(c) for c in rows.columns]
        return rows.select(*shown).drop("company_id_pmt", "received_at", QUARANTINE_REASON, *_HELPERS)

    @cached_property
    def horizon(self) -> DataFrame:
        """One row: the latest joined transaction date."""
        return self.kept.agg(F.max("transaction_date").alias("horizon"))

    @cached_property
    def rows(self) -> DataFrame:
        """One row per invoice and kept payment with its running share; unpaid invoices once, dated at the horizon."""
        return with_horizon(self.kept, self.horizon)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Joined payments failing the joined checks, with the reason."""
        failed = self._shares.filter(F.col("payment_id").isNotNull() & F.col(QUARANTINE_REASON).isNotNull())
        return failed.drop("amount_pmt_pct", "amount_pmt_pct_cum", "_in_ledger", *_HELPERS)

    @cached_property
    def checks(self) -> DataFrame:
        """``(check, violations)`` of the joined checks."""
        mismatch = F.col("payment_id").isNotNull() & F.coalesce(
            F.col("company_id_pmt") != F.col("company_id"), F.lit(False)
        )
        counts = _joined_rows(self._invoices, self._payments).agg(
            F.count_if(F.col(QUARANTINE_REASON) == "payment_exceeds_invoice").alias("a"),
            F.count_if(mismatch).alias("b"),
        )
        return counts.select(
            F.inline(
                F.array(
                    F.struct(F.lit("payment_exceeds_invoice").alias("check"), F.col("a").alias("violations")),
                    F.struct(F.lit("company_mismatch").alias("check"), F.col("b").alias("violations")),
                )
            )
        )


class Ledger:
    """The ledger and every intermediate table of its build, each planned on first use.

    A job that needs only :attr:`rows`, and not all their columns, names them in ``columns``; no others are then written.
    """

    def __init__(self, inputs: PreparedInputs, s: Settings = DEFAULTS, columns: list[str] | None = None):
        self.inputs = inputs
        self.s = s
        self.columns = columns

    @cached_property
    def joined(self) -> JoinedPayments:
        return JoinedPayments(self.inputs.kept_invoices, self.inputs.joinable_payments, self.s, self.columns)

    @cached_property
    def cumulative(self) -> DataFrame:
        """Running share of each invoice paid, payment by payment, overpayments and same-day rows included."""
        return self.joined.rows.drop("_in_ledger")

    @cached_property
    def base_rows(self) -> DataFrame:
        """The ledger before the horizon is known: unpaid invoices' single row has a null date.

        Nothing per invoice depends on the horizon except those dates and the
        final open date, so :func:`with_horizon` on these rows gives
        :attr:`rows`; a ledger kept in pieces can therefore be finished on read.
        """
        return self.joined.kept.filter("_in_ledger").drop("_in_ledger")

    @cached_property
    def rows(self) -> DataFrame:
        """The ledger: LEDGER_COLUMNS plus payment_seq, which orders same-day rows."""
        shown = [c for c in (*LEDGER_COLUMNS, "payment_seq") if self.columns is None or c in self.columns]
        return with_horizon(self.base_rows, self.joined.horizon).select(*shown)

    def report(self) -> DataFrame:
        """The ledger filter report: payment rules, then invoice rules."""
        return self.inputs.payment_report.unionByName(self.inputs.invoice_report)


def with_horizon(base_rows: DataFrame, horizon: DataFrame) -> DataFrame:
    """Finish ledger base rows with a one-row ``horizon``: unpaid rows are dated at it, open dates capped by it."""
    others = [c for c in base_rows.columns if c != "transaction_date"]
    return with_scalars(base_rows, horizon).select(
        *others,
        F.coalesce(F.col("transaction_date"), F.col("horizon")).alias("transaction_date"),
        F.least(F.col("cleared_date"), F.col("horizon")).alias("final_date_open"),
    )


def build_ledger(
    invoices_raw: DataFrame, payments_raw: DataFrame, s: Settings = DEFAULTS, columns: list[str] | None = None
) -> Ledger:
    """Validate, clean and join the inputs into the running payment ledger (planned lazily)."""
    return Ledger(prepare_inputs(invoices_raw, payments_raw, s), s, columns)

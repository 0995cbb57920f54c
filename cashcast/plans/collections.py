"""Collections jobs: how long invoices stay unpaid, how overdue balances age, and which invoices unmatched payments settle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.functions import round_even
from cashcast.operators import ledger as lg
from cashcast.operators.checks import failed_check, payment_checks
from cashcast.operators.joins import with_scalars
from cashcast.plans.ledger import end_state
from cashcast.plans.training import training_build
from cashcast.sources.tables import distinct_payments, read_invoices, read_payments
from cashcast.storage import cut_lineage


def survival(outcomes: DataFrame) -> DataFrame:
    """Share of each company's invoices still uncollected by days since they were opened (Kaplan-Meier).

    An invoice that was never collected counts as long as it was observed. Rows are first
    counted by company and day, so the windows see no more rows than the calendar has days.
    """
    days = F.datediff(F.coalesce("collected_date", "final_date_open"), "invoice_date")
    counts = outcomes.select("company_id", days.alias("days"), F.col("collected_date").isNotNull().cast("long").alias("collected"))
    counts = counts.filter("days >= 0").groupBy("company_id", "days").agg(F.count(F.lit(1)).alias("observed"), F.sum("collected").alias("collected"))
    by_days = Window.partitionBy("company_id").orderBy("days")
    at_risk = F.sum("observed").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    kept = 1 - F.col("collected") / F.col("at_risk")
    curve = counts.withColumn("at_risk", at_risk).withColumn("uncollected_share", F.product(kept).over(by_days))
    return curve.filter("collected > 0").select("company_id", "days", "at_risk", "collected", "uncollected_share")


def collection_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, the share of invoices still uncollected after each number of days."""
    return survival(training_build(spark, data_dir).outcomes)


def overdue_band(due: Column, at: Column) -> Column:
    """How long an invoice due on ``due`` is overdue at ``at``."""
    days = F.datediff(at, due)
    return (
        F.when(days <= 0, "not_due").when(days <= 30, "overdue_1_30").when(days <= 60, "overdue_31_60")
        .when(days <= 90, "overdue_61_90").when(days > 90, "overdue_over_90")
    )


def roll_rates(ledger: DataFrame) -> DataFrame:
    """Where each company's unpaid USD of one overdue band is a month later: collected, closed unpaid, or in another band.

    Payments are first added up by invoice and month. Each state then holds for the month starts up to
    that of its next payment, so states are spread over those months instead of joining invoices with months.
    """
    month, next_month = (lambda date: F.trunc(date, "month")), (lambda date: F.add_months(date, 1))
    ends = ledger.agg(next_month(month(F.min("transaction_date"))).alias("first"), F.add_months(month(F.max("transaction_date")), -1).alias("last"))
    header = ["invoice_date", "due_date", "final_date_open", "converted_amount_inv"]
    states = ledger.groupBy("invoice_id", "company_id", month("transaction_date").alias("paid_in")).agg(
        F.max("amount_pmt_pct_cum").alias("paid"), *[F.any_value(c).alias(c) for c in header]
    )
    in_order = Window.partitionBy("invoice_id").orderBy("paid_in")
    states = with_scalars(states, ends).withColumns({
        "is_first": F.lag("paid_in").over(in_order).isNull(),
        "next_paid_in": F.lead("paid_in").over(in_order),
        "next_paid": F.lead("paid").over(in_order),
    })
    opened = F.greatest(next_month(month("invoice_date")), F.col("first"))
    closed = F.least(month("final_date_open"), F.col("last"))
    usd, due = F.col("converted_amount_inv"), F.col("due_date")

    def moves(low: Column, high: Column, wanted: Column, paid: Column, paid_in: Column, then_paid: Column) -> Column:
        """(as_of_month, from_band, to_band, usd) for every month start from ``low`` to ``high`` at which ``paid`` is the share paid."""

        def of_month(m: Column) -> Column:
            share = F.when(m == paid_in, then_paid).otherwise(paid)
            later = F.when(F.col("final_date_open") < next_month(m), "closed").otherwise(overdue_band(due, next_month(m)))
            move = lambda to, part: F.struct(m.alias("as_of_month"), overdue_band(due, m).alias("from_band"), to.alias("to_band"), (part * usd).alias("usd"))
            return F.array(move(F.lit("collected"), share - paid), move(later, 1 - share))

        months = F.when(wanted & (low <= high), F.sequence(low, high, F.expr("interval 1 month")))
        return F.flatten(F.transform(F.coalesce(months, F.array().cast("array<date>")), of_month))

    paid, paid_in = F.col("paid"), F.col("paid_in")
    lines = F.concat(
        moves(opened, F.least(closed, paid_in), F.col("is_first"), F.lit(0.0), paid_in, paid),
        moves(F.greatest(opened, next_month(paid_in)), F.least(closed, "next_paid_in"), paid < 1, paid, F.col("next_paid_in"), F.col("next_paid")),
    )
    key = ["company_id", "as_of_month", "from_band"]
    sums = states.select("company_id", F.inline(lines)).filter("usd > 0").groupBy(*key, "to_band").agg(F.sum("usd").alias("usd"))
    return sums.withColumn("share", F.col("usd") / F.sum("usd").over(Window.partitionBy(*key)))


def aging_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, month and overdue band, where the unpaid USD is a month later."""
    return roll_rates(cut_lineage(lg.build_ledger(read_invoices(spark, data_dir), read_payments(spark, data_dir)).rows, "ledger"))


#: Amounts that differ by less than this part share a bucket when payments look for invoices.
BUCKET_WIDTH = 0.01


def matched_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """For each payment, how many invoices of its company it would pay off, and the one due nearest to its date.

    ``invoices`` has one row per invoice with the share paid so far. A payment settles an invoice if both shares add
    up to 1 at four places. Ties go to the smaller invoice id; without a candidate the match is null.
    Payments and invoices meet by company and amount still owed, in buckets of about one percent. Equal ones are
    counted together first, so many invoices over the same amount cost no more than the days they fall on.
    """
    paid, log = F.col("amount_pmt_pct_cum"), lambda x: F.ln(x) / BUCKET_WIDTH
    owed = lambda slack: (1 - paid + slack) * F.col("amount_inv")
    buckets = F.sequence(F.floor(log(owed(-0.000051))), F.floor(log(owed(0.000051))))
    terms = ["company_id", "amount_inv", "amount_pmt_pct_cum", "invoice_date", "due_date"]
    unpaid = invoices.filter(paid < 1).groupBy(*terms).agg(
        F.count(F.lit(1)).alias("invoices"), F.min(F.struct("invoice_id", "customer_id")).alias("invoice")
    )
    unpaid = unpaid.withColumn("bucket", F.explode(buckets)).withColumnRenamed("company_id", "billed_by")
    same = ["company_id", "transaction_date", "amount"]
    wanted = payments.select(*same).distinct().withColumn("bucket", F.when(F.col("amount") > 0, F.floor(log(F.col("amount")))))
    settles = round_even(paid + F.col("amount") / F.col("amount_inv"), 4) == 1
    pairs = wanted.join(unpaid, (F.col("company_id") == F.col("billed_by")) & (wanted["bucket"] == unpaid["bucket"]))
    apart = F.coalesce(F.abs(F.datediff("due_date", "transaction_date")), F.lit(2**31 - 1))
    found = pairs.filter(settles & (F.col("invoice_date") <= F.col("transaction_date"))).groupBy(*same).agg(
        F.sum("invoices").alias("candidates"), F.min(F.struct(apart.alias("apart"), "invoice")).alias("nearest")
    )
    return payments.join(found, same, "left").select(
        "payment_id", F.col("invoice_id").alias("given_invoice_id"), *same, F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.col("nearest.invoice.invoice_id").alias("matched_invoice_id"), F.col("nearest.invoice.customer_id").alias("matched_customer_id"),
    )


def match_orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash application: for every valid payment with an unknown invoice number, the unpaid invoice it most likely settles."""
    invoices, payments = read_invoices(spark, data_dir), read_payments(spark, data_dir)
    orphans = lg.orphan_payments(distinct_payments(payments), invoices)
    valid = orphans.filter(failed_check(payment_checks()).isNull() & F.col("amount").isNotNull())
    return matched_payments(cut_lineage(valid, "orphans"), end_state(lg.build_ledger(invoices, payments).rows)).select(
        "payment_id", "given_invoice_id", "company_id", "transaction_date", "amount", "candidates", "matched_invoice_id", "matched_customer_id"
    )

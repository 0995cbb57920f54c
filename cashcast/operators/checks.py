"""Input and grain checks.

Each check set is one aggregate that returns ``(check, violations)`` rows,
so every check is reported even when an earlier one fails. The same
predicates tag rows for quarantine: a row's reason is the first check it
breaks. :func:`raise_on_violations` turns a report into a hard failure for
strict runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Check = tuple[str, Column]


class CheckFailed(AssertionError):
    """A strict check found violations."""


def _breaks(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def invoice_checks() -> list[Check]:
    c = F.col
    return [
        ("missing_id", c("id").isNull()),
        ("missing_invoice_date", c("invoice_date").isNull()),
        ("missing_status", c("status").isNull()),
        ("missing_amount", c("amount_inv").isNull()),
        ("missing_exchange_rate", c("root_exchange_rate_value").isNull()),
        ("missing_currency", c("currency").isNull()),
        ("missing_company_id", c("company_id").isNull()),
        ("missing_customer_id", c("customer_id").isNull()),
        ("exchange_rate_not_positive", c("root_exchange_rate_value") <= 0),
        ("amount_not_positive", c("amount_inv") <= 0),
    ]


def payment_checks() -> list[Check]:
    c = F.col
    return [
        ("missing_invoice_id", c("invoice_id").isNull()),
        ("missing_transaction_date", c("transaction_date").isNull()),
        ("missing_exchange_rate", c("root_exchange_rate_value").isNull()),
        ("exchange_rate_not_positive", c("root_exchange_rate_value") <= 0),
        ("amount_not_positive", c("amount") <= 0),
        (
            "converted_amount_inconsistent",
            c("amount").isNull() != c("converted_amount").isNull(),
        ),
    ]


def failed_check(checks: Sequence[Check]) -> Column:
    """Name of the first check a row breaks, null when it passes all."""
    expr = F.lit(None).cast("string")
    for name, pred in reversed(list(checks)):
        expr = F.when(_breaks(pred), F.lit(name)).otherwise(expr)
    return expr


def failed_checks(checks: Sequence[Check]) -> Column:
    """Names of all checks a row breaks, as an array."""
    return F.array_compact(F.array(*[F.when(_breaks(pred), F.lit(name)) for name, pred in checks]))


def violation_counts(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """``(check, violations)`` for every check, from one aggregate over ``df``."""
    counts = df.agg(*[F.count_if(_breaks(p)).alias(f"_c{i}") for i, (_, p) in enumerate(checks)])
    pairs = [
        F.struct(F.lit(name).alias("check"), F.col(f"_c{i}").cast("long").alias("violations"))
        for i, (name, _) in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*pairs)))


def raise_on_violations(report: DataFrame, what: str) -> DataFrame:
    """Fail when any check of a ``(check, violations)`` report is above zero."""
    bad = [r for r in report.collect() if (r["violations"] or 0) > 0]
    if bad:
        detail = ", ".join(f"{r['check']}={r['violations']}" for r in bad)
        raise CheckFailed(f"{what}: {detail}")
    return report

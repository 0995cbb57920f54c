"""Rule bounds, cutoffs and seeds used across the pipeline, in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Invoices due before this date are outside the modelled period.
    due_cutoff: dt.date = dt.date(2011, 10, 1)
    # Accepted range of the USD-to-USD exchange rate; outside it the rate is a data error.
    usd_rate_low: float = 0.7
    usd_rate_high: float = 1.3
    # Longest accepted payment term and clearing delay, in calendar months.
    max_months_allowed: int = 3
    max_months_to_clear: int = 12
    # Payments from this date on belong to the incomplete last month of the extract.
    training_cutoff: dt.date = dt.date(2021, 5, 1)
    # Seed text for the repeatable forecast-month draw.
    seed: str = "42"
    # Number of time folds (0..n) and the folds that make the train and test splits.
    time_folds: int = 6
    last_train_fold: int = 3
    last_test_fold: int = 4
    # Currency with too few invoices to model.
    thin_currency: str = "NZD"
    # Payments of one invoice that one task handles, about; an invoice with more is spread over several.
    payments_per_range: int = 1_000_000
    # Largest grouped table that may be broadcast to every task.
    broadcast_max_rows: int = 200_000


DEFAULTS = Settings()

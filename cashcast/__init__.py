"""Accounts-receivable collection forecasting on Spark.

From invoice and payment tables the package validates and cleans the data
with an audit report, builds a running payment ledger, derives
point-in-time features and labels, trains MLlib models that forecast the
month in which each open invoice is collected, scores those forecasts
against a due-date benchmark, and produces profiling and cash-flow
reports. Every step is a lazy DataFrame transformation; nothing runs on
import.
"""

from cashcast.config import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]

"""Structured Streaming jobs: the invoice change feed, the payment ledger and daily collections."""

"""Column expressions shared by every job; all are native Spark expressions."""

from cashcast.functions.columns import (
    clip,
    draw_month,
    month_diff,
    month_start,
    reciprocal,
    round_even,
    seeded_hash,
    to_usd,
)

__all__ = [
    "clip",
    "draw_month",
    "month_diff",
    "month_start",
    "reciprocal",
    "round_even",
    "seeded_hash",
    "to_usd",
]

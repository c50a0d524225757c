"""Column expressions shared by the operators."""

from spendlens.functions.exprs import (
    accuracy_label,
    confidence_label,
    funnel_stage,
    parse_iso_day,
    row_hash,
    safe_div,
    strip_ws,
    utc_date,
)
from spendlens.functions.rounding import exact_sum, r2, round_half_even

__all__ = [
    "accuracy_label",
    "confidence_label",
    "exact_sum",
    "funnel_stage",
    "parse_iso_day",
    "r2",
    "round_half_even",
    "row_hash",
    "safe_div",
    "strip_ws",
    "utc_date",
]

"""Column -> Column helpers shared by the operators."""

from ledgerline.functions.money import (
    cents,
    negate,
    pct,
    round_half_even,
    safe_ratio,
    sum_exact,
    sum_rounded,
)
from ledgerline.functions.text import (
    has_ws_run,
    normalize_text,
    strip_ws,
    upper_norm,
    whole_word_pattern,
)

__all__ = [
    "cents",
    "has_ws_run",
    "negate",
    "normalize_text",
    "pct",
    "round_half_even",
    "safe_ratio",
    "strip_ws",
    "sum_exact",
    "sum_rounded",
    "upper_norm",
    "whole_word_pattern",
]

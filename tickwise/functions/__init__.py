"""Column builders shared by the operators."""

from tickwise.functions.windows import (
    BlockSums,
    above,
    add_ewm,
    add_positions,
    cumulative_product,
    diff,
    div,
    pct_change,
    rolling,
    rolling_mean,
    rolling_std,
    rolling_sum,
    running,
    series_window,
    shift,
    trailing,
)

__all__ = [
    "BlockSums", "above", "add_ewm", "add_positions", "cumulative_product", "diff", "div", "pct_change",
    "rolling", "rolling_mean", "rolling_std", "rolling_sum", "running", "series_window",
    "shift", "trailing",
]

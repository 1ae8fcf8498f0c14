"""Reusable column expressions and distributed ordering statistics."""

from shoplens.functions.columns import (
    count_if,
    date_spine,
    div_or_zero,
    flag,
    gross,
    month_spine,
    month_start,
    net,
    np_round,
    pct,
    safe_div,
    week_of_month,
    weekday_monday0,
    weekday_sunday0,
    zero_if_null,
)
from shoplens.functions.stats import (
    exact_quantiles,
    global_positions,
    pearson,
    rank_quartile,
    sample_skewness,
    value_quartile_score,
)

__all__ = [
    "count_if", "date_spine", "div_or_zero", "flag", "gross", "month_spine", "month_start", "net",
    "np_round", "pct", "safe_div", "week_of_month", "weekday_monday0", "weekday_sunday0",
    "zero_if_null", "exact_quantiles", "global_positions", "pearson", "rank_quartile",
    "sample_skewness", "value_quartile_score",
]

"""Reusable DataFrame operators: each takes DataFrames and column names and returns a lazy DataFrame."""

from quotelake.operators.filters import drop_headers, in_box, in_years, matching, project, trading_days
from quotelake.operators.joins import as_of, broadcast_if_small, portfolios_of, positions, rows_at_max
from quotelake.operators.aggregates import (
    arg_max, by_period, count_primes_below, distinct_values, extremes, is_prime, mean_std,
    min_max_by_file, summarize, to_wide, totals, weighted_sum,
)
from quotelake.operators.windows import with_change
from quotelake.operators.topk import high_low, nearest, ordered, top_k
from quotelake.operators.sets import merge_feeds

__all__ = [
    "drop_headers", "in_box", "in_years", "matching", "project", "trading_days",
    "as_of", "broadcast_if_small", "portfolios_of", "positions", "rows_at_max",
    "arg_max", "by_period", "count_primes_below", "distinct_values", "extremes", "is_prime",
    "mean_std", "min_max_by_file", "summarize", "to_wide", "totals", "weighted_sum",
    "with_change", "high_low", "nearest", "ordered", "top_k", "merge_feeds",
]

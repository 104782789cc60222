"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from pricecast.functions.columns import (
    by_series,
    finite,
    finite_or_null,
    nan_to_null,
    parse_iso_date,
    ratio,
    round_half_up,
    trading_date,
)

__all__ = [
    "by_series",
    "finite",
    "finite_or_null",
    "nan_to_null",
    "parse_iso_date",
    "ratio",
    "round_half_up",
    "trading_date",
]

"""Null, NaN, date and arithmetic helpers expressed as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; everything else, NULL included, is kept."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def finite(c: Column | str) -> Column:
    """True for a non-NULL, non-NaN, non-infinite number."""
    x = _col(c).cast("double")
    return F.coalesce(
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), F.lit(False))


def finite_or_null(c: Column | str) -> Column:
    """The value when finite, else NULL."""
    x = _col(c).cast("double")
    return F.when(finite(x), x)


def parse_iso_date(text: Column | str) -> Column:
    """A DATE from exactly ``YYYY-MM-DD`` text; NULL for anything else or impossible dates."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def trading_date(text: Column | str) -> Column:
    """Trading date of a landed date string.

    White space is trimmed and only the first ten characters are read, so a
    midnight time or a zone offset after them never shifts the day.
    """
    return parse_iso_date(F.substring(F.btrim(_col(text), F.lit(" \t\n\x0b\f\r")), 1, 10))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when the divisor is zero or NULL (ANSI-safe)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals (Spark ``round``)."""
    return F.round(_col(c), places)


def by_series(*order: str, keys: tuple[str, ...] = ("series_id",)) -> WindowSpec:
    """Window over one series in the given order (rows, not days)."""
    return Window.partitionBy(*keys).orderBy(*order)

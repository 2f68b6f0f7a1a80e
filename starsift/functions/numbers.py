"""Numeric expressions that return null instead of failing on empty, constant or non-finite input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in the named column with null."""
    return F.expr(f"if(abs({col_name}) < double('inf'), {col_name}, null)")


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two integers using decimal arithmetic and round half away from zero, as SQL databases do."""
    return F.round(
        F.try_divide(numerator.cast("decimal(20, 0)"), denominator), digits
    ).cast("double")


def round_half_away(mean: Column, digits: int) -> Column:
    """Round a mean of doubles half away from zero, first removing floating-point error so it cannot affect ties."""
    return F.round(F.round(mean, 12), digits)


def round_half_even(value: Column, digits: int) -> Column:
    """Scale, round half to even and scale back, matching NumPy and pandas. Never returns -0.0."""
    scale = 10.0**digits
    return F.rint(value * scale) / scale + 0.0


def pearson(x: str, y: str) -> Column:
    """Aggregate two non-null columns to their Pearson correlation; null if either is constant, where ``corr`` fails."""
    return F.expr(
        f"if(min({x}) < max({x}) and min({y}) < max({y}),"
        f" try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), null)"
    )

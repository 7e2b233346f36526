"""SQL expressions for price arithmetic. Missing values are always null, never NaN or infinity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from closecast.functions.sql import with_sql_columns


def finite_or_null(value: str) -> str:
    """Return the value if it is finite, otherwise null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def nullify_non_finite(df: DataFrame, *columns: str) -> DataFrame:
    """Replace NaN and infinite values in the given columns with null."""
    return with_sql_columns(df, **{name: finite_or_null(name) for name in columns})


def span(min_value: str, max_value: str) -> str:
    """Return the width of a min-max range, or 1 for a constant column so that it scales to 0."""
    return f"IF({max_value} = {min_value}, 1D, {max_value} - {min_value})"


def min_max_scale(value: str, min_value: str, max_value: str) -> str:
    """Apply min-max scaling without clipping."""
    return f"(({value} - {min_value}) / {span(min_value, max_value)})"


def min_max_unscale(value: str, min_value: str, max_value: str) -> str:
    """Invert :func:`min_max_scale`."""
    return f"({value} * {span(min_value, max_value)} + {min_value})"


def percentage_error(predicted: str, actual: str) -> str:
    """Return the absolute error as a fraction of the actual value, or null if the actual value is 0."""
    return f"try_divide(abs({predicted} - {actual}), abs({actual}))"


def same_direction(predicted_change: str, actual_change: str) -> str:
    """Return 1.0 if the two changes have the same sign, otherwise 0.0. A zero change only matches another zero."""
    return f"double(sign({predicted_change}) = sign({actual_change}))"

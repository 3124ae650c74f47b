"""Rules that turn raw forecasts into quantities and score them against actuals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def clip_round(prediction: str | Column = "prediction") -> Column:
    """Sellable quantity: negatives become 0, then round half to even (0.5 -> 0, 2.5 -> 2).

    ``+ 0.0`` turns the negative zero that rounding a small negative could leave into 0.
    """
    p = _c(prediction)
    return F.bround(F.when(p < 0, F.lit(0.0)).otherwise(p), 0) + F.lit(0.0)


def row_ape(actual: str | Column = "target_07", prediction: str | Column = "prediction") -> Column:
    """Absolute percentage error |a - p| / a with 0/0 -> 0 and x/0 -> 1; not capped."""
    a, p = _c(actual), _c(prediction)
    return (
        F.when(a.isNull() | p.isNull(), F.lit(None).cast("double"))
        .when(a == 0, F.when(p == 0, F.lit(0.0)).otherwise(F.lit(1.0)))
        .otherwise(F.abs(a - p) / a)
    )


def strict_ape(actual: str | Column = "target_07", prediction: str | Column = "prediction") -> Column:
    """Unpatched |a - p| / a: x/0 is +infinity and 0/0 is NaN, as plain float division gives."""
    a, p = _c(actual), _c(prediction)
    return (
        F.when(a == 0, F.when(p == a, F.lit(float("nan"))).otherwise(F.lit(float("inf"))))
        .otherwise(F.abs(a - p) / a)
    )


def lag_ratio(a: str | Column, b: str | Column) -> Column:
    """Ratio of consecutive lags a / b: 1 when both are 0, 2 when a > 0 and b = 0, NULL when
    either is NULL or a < 0 and b = 0."""
    a, b = _c(a), _c(b)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b == 0, F.when(a == 0, F.lit(1.0)).when(a > 0, F.lit(2.0)))
        .otherwise(a / b)
    )

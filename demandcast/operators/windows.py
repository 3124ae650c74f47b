"""Per-series window features over the zero-filled panel.

Every feature here is a window over ``partitionBy(unit).orderBy(date)``: lags, the
forecast label (a lead), and trailing frames of 7, 14 and 21 rows. Frames count panel
rows, include the current row and give NULL until they are full. All expressions share
one partitioning and one ordering, so Spark plans them as one exchange (none when the
panel is already partitioned by unit), one sort and one Window operator; the functions
are JVM built-ins and stay inside whole-stage code generation around the window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from demandcast.functions.forecast import lag_ratio

ROLLING_WINDOWS = (7, 14, 21)
ROLLING_QUANTILES = (0.1, 0.5, 0.9)
LAGS = tuple(range(15))
# Year-ago lags: the rows 365 +- 7 back, with no leap-year adjustment.
YEAR_AGO_CENTER = 365
YEAR_AGO_SPREAD = 7
HORIZONS = (7,)


def series_window(unit: str = "unit_id", order: str = "date") -> WindowSpec:
    return Window.partitionBy(unit).orderBy(order)


def _quantile_name(q: float) -> str:
    return f"q{int(round(q * 100))}"


def rolling_columns(y: str = "unit_sales", windows=ROLLING_WINDOWS) -> list[str]:
    """Output names of :func:`add_rolling_stats`, in order."""
    names = []
    for w in windows:
        names += [f"{y}_roll_{_quantile_name(q)}_w{w}" for q in ROLLING_QUANTILES]
        names += [
            f"{y}_roll_mean_w{w}",
            f"non_zero_{y}_roll_mean_w{w}",
            f"{y}_roll_std_w{w}",
            f"{y}_roll_squared_sum_w{w}",
            f"{y}_roll_nonzero_prop_w{w}",
            f"{y}_roll_zero_prop_w{w}",
        ]
    return names


def _interpolated(sorted_values: Column, q: float, w: int) -> Column:
    """Quantile q of a full, sorted frame of w values: linear interpolation at q(w - 1)."""
    position = q * (w - 1)
    lower = int(math.floor(position))
    frac = position - lower
    low = sorted_values.getItem(lower)
    if frac == 0 or lower + 1 >= w:
        return low
    return low + (sorted_values.getItem(lower + 1) - low) * F.lit(frac)


def rolling_stage(y: str = "unit_sales", unit: str = "unit_id", windows=ROLLING_WINDOWS) -> list[Column]:
    """Window expressions behind :func:`rolling_finish`: ``abs_change`` and the lags
    ``_rl1`` .. ``_rl{w-1}`` that, with the current value, make up the largest frame."""
    spec = series_window(unit)
    v = F.col(y).cast("double")
    stage = [F.abs(v - F.lag(v).over(spec)).alias("abs_change")]
    stage += [F.lag(v, k).over(spec).alias(f"_rl{k}") for k in range(1, max(windows))]
    return stage


def _sum(cols: list[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def _squared_distances(cols: list[Column], mean: Column) -> Column:
    return F.aggregate(F.array(*cols), F.lit(0.0), lambda total, x: total + (x - mean) * (x - mean))


def _frame_parts(y: str, windows) -> list[Column]:
    """Per window: the frame's sum, non-zero count, sum of squares and sorted values,
    NULL until the frame is full (the row w - 1 back exists)."""
    v = F.col(y).cast("double")
    out = []
    for w in windows:
        vals = [v] + [F.col(f"_rl{k}") for k in range(1, w)]
        full = F.col(f"_rl{w - 1}").isNotNull() if w > 1 else F.lit(True)

        def guarded(e: Column, full=full) -> Column:
            return F.when(full, e)

        out += [
            guarded(_sum(vals)).alias(f"_sum_w{w}"),
            guarded(F.size(F.filter(F.array(*vals), lambda x: x != 0)).cast("double")).alias(f"_nz_w{w}"),
            guarded(_sum([x * x for x in vals])).alias(f"_sq_w{w}"),
            guarded(F.sort_array(F.array(*vals))).alias(f"_sorted_w{w}"),
        ]
    return out


def rolling_finish(y: str = "unit_sales", windows=ROLLING_WINDOWS) -> list[Column]:
    """``abs_change`` and the rolling columns, in order, from :func:`rolling_stage`
    (apply after :func:`rolling_parts`)."""
    v = F.col(y).cast("double")
    out = [F.col("abs_change")]
    for w in windows:
        vals = [v] + [F.col(f"_rl{k}") for k in range(1, w)]
        sorted_vals = F.col(f"_sorted_w{w}")
        spread = _squared_distances(vals, F.col(f"_mean_w{w}"))
        out += [_interpolated(sorted_vals, q, w).alias(f"{y}_roll_{_quantile_name(q)}_w{w}") for q in ROLLING_QUANTILES]
        out += [
            F.col(f"_mean_w{w}").alias(f"{y}_roll_mean_w{w}"),
            F.when(F.col(f"_nz_w{w}") > 0, F.col(f"_sum_w{w}") / F.col(f"_nz_w{w}")).alias(f"non_zero_{y}_roll_mean_w{w}"),
            (F.sqrt(spread / F.lit(float(w - 1))) if w > 1 else F.lit(None).cast("double")).alias(f"{y}_roll_std_w{w}"),
            F.col(f"_sq_w{w}").alias(f"{y}_roll_squared_sum_w{w}"),
            (F.col(f"_nz_w{w}") / F.lit(float(w))).alias(f"{y}_roll_nonzero_prop_w{w}"),
            (F.lit(1.0) - F.col(f"_nz_w{w}") / F.lit(float(w))).alias(f"{y}_roll_zero_prop_w{w}"),
        ]
    return out


def rolling_parts(df: DataFrame, y: str = "unit_sales", windows=ROLLING_WINDOWS) -> DataFrame:
    """Per-frame sums, counts, squares, sorted values and means, as plain projections
    over the lag columns of :func:`rolling_stage`.

    Functions over arrays, here and in :func:`rolling_finish`, let Spark generate many short
    methods. Without them it makes one that is too long for the JVM to compile."""
    parts = df.select("*", *_frame_parts(y, windows))
    return parts.select("*", *[(F.col(f"_sum_w{w}") / F.lit(float(w))).alias(f"_mean_w{w}") for w in windows])


def add_rolling_stats(
    panel: DataFrame, y: str = "unit_sales", unit: str = "unit_id", windows=ROLLING_WINDOWS
) -> DataFrame:
    """Append ``abs_change`` and, per window size, exact quantiles 0.1/0.5/0.9, mean,
    mean of non-zero values, sample std, sum of squares and the non-zero and zero shares.

    The frame of w rows is the current value and the lags 1 .. w - 1, all produced by
    one Window pass of cheap offset functions; every statistic is then a row-wise
    expression over those w columns. Quantiles sort the w values once and interpolate
    linearly at q(w - 1); the standard deviation is the two-pass sum of squared
    deviations from the frame mean.
    """
    staged = rolling_parts(panel.select("*", *rolling_stage(y, unit, windows)), y, windows)
    return staged.select(*panel.columns, *rolling_finish(y, windows))


def lag_columns(y: str = "unit_sales", lags=LAGS) -> list[str]:
    names = [f"{y}_lag{k}" for k in lags]
    names += [f"{y}_lag{k}_over_lag{k + 1}" for k in lags[:-1]]
    return names


def lag_stage(y: str = "unit_sales", unit: str = "unit_id", lags=LAGS) -> list[Column]:
    spec = series_window(unit)
    v = F.col(y).cast("double")
    return [(v if k == 0 else F.lag(v, k).over(spec)).alias(f"{y}_lag{k}") for k in lags]


def lag_finish(y: str = "unit_sales", lags=LAGS) -> list[Column]:
    """Lag columns and the ratios of consecutive lags, from :func:`lag_stage`."""
    ratios = [
        lag_ratio(F.col(f"{y}_lag{k}"), F.col(f"{y}_lag{k + 1}")).alias(f"{y}_lag{k}_over_lag{k + 1}")
        for k in lags[:-1]
    ]
    return [F.col(f"{y}_lag{k}") for k in lags] + ratios


def add_lags(panel: DataFrame, y: str = "unit_sales", unit: str = "unit_id", lags=LAGS) -> DataFrame:
    """Append lags 0..14 (lag 0 is the value itself) and the ratios of consecutive lags."""
    staged = panel.select("*", *lag_stage(y, unit, lags))
    return staged.select(*panel.columns, *lag_finish(y, lags))


def year_ago_columns(y: str = "unit_sales", center=YEAR_AGO_CENTER, spread=YEAR_AGO_SPREAD) -> list[str]:
    return [f"{y}_y_ago_lag{k}" for k in range(center - spread, center + spread + 1)]


def add_year_ago_lags(
    panel: DataFrame,
    y: str = "unit_sales",
    unit: str = "unit_id",
    center: int = YEAR_AGO_CENTER,
    spread: int = YEAR_AGO_SPREAD,
) -> DataFrame:
    """Append the values ``center - spread`` .. ``center + spread`` rows back."""
    return panel.select("*", *year_ago_stage(y, unit, center, spread))


def year_ago_stage(
    y: str = "unit_sales", unit: str = "unit_id", center: int = YEAR_AGO_CENTER, spread: int = YEAR_AGO_SPREAD
) -> list[Column]:
    spec = series_window(unit)
    v = F.col(y).cast("double")
    return [F.lag(v, k).over(spec).alias(f"{y}_y_ago_lag{k}") for k in range(center - spread, center + spread + 1)]


def target_name(h: int) -> str:
    return f"target_{h:02d}"


def add_horizon_targets(
    panel: DataFrame, y: str = "unit_sales", unit: str = "unit_id", horizons=HORIZONS
) -> DataFrame:
    """Append ``target_{h:02d}``: the value h rows ahead, NULL on a unit's last h rows."""
    spec = series_window(unit)
    return panel.select("*", *[F.lead(F.col(y), h).over(spec).alias(target_name(h)) for h in horizons])

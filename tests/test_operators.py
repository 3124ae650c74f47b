"""Hand-built edge cases for the panel, window, calendar, holiday, selection, fold,
post-processing, metric and encoding operators."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from demandcast.functions.calendar import calendar_features
from demandcast.functions.forecast import clip_round, row_ape
from demandcast.operators.holidays import holiday_distance, holiday_flags
from demandcast.operators.metrics import error_summary, model_comparison, post_process
from demandcast.operators.panel import daily_unit_sales, densify
from demandcast.operators.selection import select_stable, series_profile, stability_flags
from demandcast.operators.windows import add_horizon_targets, add_lags, add_rolling_stats, add_year_ago_lags
from demandcast.plans.features import series_features

D = dt.date


def _approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_densify_sums_duplicates_and_fills_observed_dates_only(spark):
    rows = [("a", D(2016, 1, 1), 2.0), ("a", D(2016, 1, 1), 3.0), ("a", D(2016, 1, 4), 1.0), ("b", D(2016, 1, 2), 7.0),
            (None, D(2016, 1, 3), 9.0), ("b", D(2016, 1, 4), None)]
    sales = spark.createDataFrame(rows, "unit_id string, date date, unit_sales double")
    got = {(r.unit_id, r.date): r.unit_sales for r in densify(sales).collect()}
    assert got == {
        ("a", D(2016, 1, 1)): 5.0, ("a", D(2016, 1, 2)): 0.0, ("a", D(2016, 1, 4)): 1.0,
        ("b", D(2016, 1, 1)): 0.0, ("b", D(2016, 1, 2)): 7.0, ("b", D(2016, 1, 4)): 0.0,
    }
    daily = {(r.unit_id, r.date): r.unit_sales for r in daily_unit_sales(sales).collect()}
    assert daily[("b", D(2016, 1, 4))] == 0.0 and ("a", D(2016, 1, 1)) in daily and len(daily) == 4


def test_densify_ignores_input_order_and_partitioning(spark):
    rows = [(f"u{u}", D(2016, 1, 1) + dt.timedelta(days=d), float(u * d)) for u in range(5) for d in range(0, 40, u + 1)]
    a = spark.createDataFrame(rows, "unit_id string, date date, unit_sales double")
    b = spark.createDataFrame(list(reversed(rows)), "unit_id string, date date, unit_sales double").repartition(7)
    assert sorted(densify(a).collect()) == sorted(densify(b).collect())
    assert densify(a).count() == 5 * a.select("date").distinct().count()


def test_rolling_lag_and_target_windows(spark):
    ys = [0, 0, 0, 4, 2, 0, 6]
    rows = [("u", D(2016, 1, 1) + dt.timedelta(days=i), float(y)) for i, y in enumerate(ys)]
    panel = spark.createDataFrame(rows, "unit_id string, date date, unit_sales double")
    out = add_horizon_targets(add_lags(add_rolling_stats(panel, windows=(3,)), lags=(0, 1)), horizons=(2,))
    got = out.orderBy("date").collect()
    expected = [
        # abs_change, q10, q50, q90, mean, nz_mean, std, sq, nz_prop, ratio, target
        (None, None, None, None, None, None, None, None, None, None, 0),
        (0, None, None, None, None, None, None, None, None, 1, 4),
        (0, 0, 0, 0, 0, None, 0, 0, 0, 1, 2),
        (4, 0, 0, 3.2, 1.333333, 4, 2.309401, 16, 0.333333, 2, 0),
        (2, 0.4, 2, 3.6, 2, 3, 2, 20, 0.666667, 0.5, 6),
        (2, 0.4, 2, 3.6, 2, 3, 2, 20, 0.666667, 0, None),
        (6, 0.4, 2, 5.2, 2.666667, 4, 3.055050, 40, 0.666667, 2, None),
    ]
    for r, e in zip(got, expected):
        actual = (
            r.abs_change, r.unit_sales_roll_q10_w3, r.unit_sales_roll_q50_w3, r.unit_sales_roll_q90_w3,
            r.unit_sales_roll_mean_w3, r.non_zero_unit_sales_roll_mean_w3, r.unit_sales_roll_std_w3,
            r.unit_sales_roll_squared_sum_w3, r.unit_sales_roll_nonzero_prop_w3, r.unit_sales_lag0_over_lag1, r.target_02,
        )
        for x, y in zip(actual, e):
            assert _approx(x, y), (actual, e)
        if r.unit_sales_roll_nonzero_prop_w3 is not None:
            assert _approx(r.unit_sales_roll_zero_prop_w3, 1 - r.unit_sales_roll_nonzero_prop_w3)


def test_lag_ratio_of_return_after_zero_is_null(spark):
    rows = [("u", D(2016, 1, 1), 0.0), ("u", D(2016, 1, 2), -3.0), ("u", D(2016, 1, 3), 0.0)]
    panel = spark.createDataFrame(rows, "unit_id string, date date, unit_sales double")
    got = add_lags(panel, lags=(0, 1)).orderBy("date").collect()
    assert got[1].unit_sales_lag0_over_lag1 is None
    assert got[2].unit_sales_lag0_over_lag1 == 0.0


def test_year_ago_lags_count_rows(spark):
    rows = [("u", D(2015, 1, 1) + dt.timedelta(days=i), float(i + 1)) for i in range(400)]
    panel = spark.createDataFrame(rows, "unit_id string, date date, unit_sales double")
    got = add_year_ago_lags(panel).orderBy("date").collect()
    assert got[372].unit_sales_y_ago_lag358 == 15.0 and got[372].unit_sales_y_ago_lag372 == 1.0
    assert got[371].unit_sales_y_ago_lag372 is None


def test_calendar_parts_and_wraparound(spark):
    df = spark.createDataFrame([(D(2016, 1, 1),), (D(2016, 12, 31),), (D(2017, 8, 14),)], "date date")
    got = {r.date: r for r in df.select("date", *calendar_features("date")).collect()}
    a = got[D(2016, 1, 1)]
    assert (a.year, a.dayofweek, a.dayofyear, a.week) == (2016, 4, 1, 53)
    assert _approx(a.week_sin, 0.120537)
    b = got[D(2016, 12, 31)]
    assert (b.dayofweek, b.dayofyear, b.week) == (5, 366, 52) and _approx(b.dayofyear_sin, 0.017213)
    c = got[D(2017, 8, 14)]
    assert (c.dayofweek, c.dayofyear, c.week) == (0, 226, 33) and abs(c.dayofweek_sin) < 1e-12


def test_holiday_flags_and_distance(spark):
    hol = spark.createDataFrame(
        [(D(2016, 1, 2), "L1", False), (D(2016, 1, 2), "L2", False), (D(2016, 1, 4), "L1", False), (D(2016, 1, 5), "L1", True)],
        "date date, locale_name string, transferred boolean",
    )
    dates = spark.createDataFrame([(D(2016, 1, d),) for d in range(1, 6)], "date date")
    flags = {r.date.day: r.is_holiday for r in holiday_flags(dates, hol).collect()}
    assert flags == {1: 0, 2: 2, 3: 0, 4: 1, 5: 0}
    dist = {r.date.day: (r.d_to_holiday_future, r.d_to_holiday_past) for r in holiday_distance(dates, hol).collect()}
    assert dist == {1: (1, None), 2: (0, 0), 3: (1, 1), 4: (0, 0), 5: (None, 1)}


def test_selection_boundaries(spark):
    profile = spark.createDataFrame(
        [("gap2", 2.0, 0.95, 10), ("pres09", 1.0, 0.9, 10), ("rec91", 1.0, 0.95, 91), ("single", None, 0.95, 0), ("ok", 1.5, 0.91, 90)],
        "unit_id string, mean_gap double, presence double, recency int",
    )
    got = {r.unit_id: r.selected for r in stability_flags(profile).collect()}
    assert got == {"gap2": True, "pres09": False, "rec91": False, "single": False, "ok": True}


def test_series_profile_and_selection_on_sparse_rows(spark):
    days = [D(2016, 1, 1) + dt.timedelta(days=i) for i in range(10)]
    rows = [("a", d, 1.0) for d in days] + [("b", days[0], 1.0), ("b", days[9], 2.0), ("b", days[9], 1.0)]
    sales = spark.createDataFrame(rows, "unit_id string, date date, unit_sales double")
    prof = {r.unit_id: r for r in series_profile(sales).collect()}
    assert prof["a"].sale_days == 10 and prof["a"].mean_gap == 1.0 and prof["a"].presence == 1.0
    assert prof["b"].sale_days == 2 and prof["b"].mean_gap == 9.0 and prof["b"].recency == 0
    kept = select_stable(sales)
    assert {r.unit_id for r in kept.collect()} == {"a"} and kept.count() == 10


def test_clip_round_and_row_errors(spark):
    df = spark.createDataFrame([(-0.4,), (0.5,), (1.5,), (2.5,), (2.6,)], "prediction double")
    assert [r[0] for r in df.select(clip_round("prediction")).collect()] == [0.0, 0.0, 2.0, 2.0, 3.0]
    pairs = spark.createDataFrame([(0.0, 0.0), (0.0, 3.0), (2.0, 1.0), (4.0, 5.0), (10.0, 10.0)], "target_07 double, prediction double")
    assert [r[0] for r in pairs.select(row_ape()).collect()] == [0.0, 1.0, 0.5, 0.25, 0.0]


def test_metrics_and_strict_median(spark):
    pairs = [(0.0, 0.0), (0.0, 3.0), (2.0, 1.0), (4.0, 5.0), (10.0, 10.0)]
    df = spark.createDataFrame([("m",) + p for p in pairs], "model string, target_07 double, prediction double")
    s = error_summary(df, ["model"]).first()
    assert _approx(s.wape, 0.3125) and _approx(s.mae, 1.0) and s.median_ape is None
    s2 = error_summary(df.where(~((F.col("target_07") == 0) & (F.col("prediction") == 0))), ["model"]).first()
    assert _approx(s2.median_ape, 0.375)
    c = model_comparison(post_process(df)).first()
    assert c.rows == 5 and _approx(c.median_ape, 0.25) and _approx(c.mape, 0.35)


@pytest.mark.parametrize("n_units", [1, 3])
def test_horizon_targets_leave_h_nulls_per_unit(spark, n_units):
    rows = [(f"u{u}", D(2016, 1, 1) + dt.timedelta(days=i), float(i)) for u in range(n_units) for i in range(20)]
    panel = spark.createDataFrame(rows, "unit_id string, date date, unit_sales double")
    out = add_horizon_targets(panel, horizons=(7,))
    nulls = out.where(F.col("target_07").isNull()).groupBy("unit_id").count().collect()
    assert sorted(r["count"] for r in nulls) == [7] * n_units


def test_series_features_run_as_compiled_methods(spark, capsys):
    """The JVM interprets methods of more than 8,000 bytes for good, which made the features three times slower."""
    panel = spark.createDataFrame([("1_1", dt.date(2017, 1, 1), 2.0)], "unit_id string, date date, unit_sales double")
    # An adaptive plan has no generated code before it runs.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        series_features(panel).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000

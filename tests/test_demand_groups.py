"""Groups of series by demand pattern."""

import datetime as dt
import math

from demandcast.operators.demand_groups import demand_patterns, group_by_demand

SCHEMA = "unit_id string, date date, unit_sales double"


def weekly(unit, best_day, scale):
    days = [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(400)]
    return [(unit, day, scale * (5.0 if day.weekday() == best_day else 1.0)) for day in days]


def test_patterns_ignore_scale_and_split_by_shape(spark):
    rows = []
    for k in range(12):
        rows += weekly(f"{k}_1", k % 3, 1.0 + 0.37 * k)
    rows += [("none_1", day, 0.0) for _, day, _ in weekly("", 0, 1.0)]
    found = {row.unit_id: row for row in group_by_demand(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 13
    for k in range(12):
        assert found[f"{k}_1"].demand_group == found[f"{k % 3}_1"].demand_group
        assert math.isclose(found[f"{k}_1"].distance, 0.0, abs_tol=1e-6)
    assert len({row.demand_group for row in found.values()}) == 4


def test_pattern_is_the_mean_of_each_day_and_month(spark):
    rows = [("a", dt.date(2015, 1, 4), 2.0), ("a", dt.date(2015, 1, 5), 4.0), ("a", dt.date(2015, 2, 1), 6.0)]
    pattern = demand_patterns(spark.createDataFrame(rows, SCHEMA)).first().pattern
    assert pattern[:7] == [1.0, 1.0, 0, 0, 0, 0, 0] and pattern[7:] == [0.75, 1.5, *[0.0] * 10]


def test_one_pattern_is_one_group(spark):
    found = group_by_demand(spark.createDataFrame(weekly("a", 1, 1.0) + weekly("b", 1, 3.0), SCHEMA)).collect()
    assert {row.demand_group for row in found} == {0}

"""Runs of open days without a sale, on made-up sales of one store."""

import datetime as dt

from demandcast.operators.stockouts import likely_stockouts


def day(n: int) -> dt.date:
    return dt.date(2020, 1, n)


def test_runs_skip_closed_days_and_end_with_a_sale(spark):
    sold = {1: 4.0, 2: 2.0, 5: 1.0, 7: 3.0, 10: 0.0}  # the 10th sums to nothing, the 7th is no open day
    rows = [("1_1", 1, 1, day(n), units) for n, units in sold.items()] + [("1_1", 1, 1, day(1), 2.0), ("1_2", 1, 2, day(3), 5.0)]
    sales = spark.createDataFrame(rows, "unit_id string, item_nbr long, store_nbr long, date date, unit_sales double")
    opened = [(day(n), 1, 9) for n in (1, 2, 3, 5, 6, 8, 10, 10, 11)]
    got = likely_stockouts(sales, spark.createDataFrame(opened, "date date, store_nbr long, transactions int")).collect()
    runs = {r.first_date.day: (r.unit_id, r.last_date.day, r.open_days, r.ongoing, r.usual_units, r.lost_units) for r in got}
    assert runs == {3: ("1_1", 3, 1, False, 4.0, 4.0), 6: ("1_1", 6, 1, False, 3.0, 3.0), 8: ("1_1", 11, 3, True, 3.0, 9.0)}

"""What each arriving batch changes in the history, on made-up sales records."""

import datetime as dt
import posixpath
import tempfile

from demandcast.sources.feed import merge_with_changes, read_merged
from demandcast.sources.tables import SALES_FEED


def record(id_: int | None, units: float | None, hour: int) -> tuple:
    values = {"id": id_, "date": dt.date(2020, 1, 1), "store_nbr": 1, "item_nbr": 2, "unit_sales": units, "onpromotion": None, "loaded_at": dt.datetime(2020, 1, 2, hour)}
    return tuple(values[f.name] for f in SALES_FEED.fields)


def test_changes_retract_the_stored_version(spark):
    table = posixpath.join(tempfile.mkdtemp(prefix="history-"), "records")
    batches = [
        ([record(1, 5.0, 1), record(1, 6.0, 2), record(2, 1.0, 1)], [(1, 1.0), (1, 6.0)]),
        ([record(1, 5.5, 1), record(2, 1.0, 1)], []),  # an older arrival and an exact copy
        ([record(1, None, 3), record(3, 7.0, 1)], [(-1, 6.0), (1, None), (1, 7.0)]),
    ]
    for _ in range(2):  # the second pass merges every batch again, as after a failure
        for k, (rows, want) in enumerate(batches):
            changes = merge_with_changes(spark, table, spark.createDataFrame(rows, SALES_FEED), f"{k:03d}").collect()
            assert sorted(((r.sign, r.unit_sales) for r in changes), key=str) == sorted(want, key=str)
    assert {r.id: r.unit_sales for r in read_merged(spark, table).collect()} == {1: None, 2: 1.0, 3: 7.0}

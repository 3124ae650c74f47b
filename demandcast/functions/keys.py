"""Series keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_key(item: str | Column = "item_nbr", store: str | Column = "store_nbr") -> Column:
    """Series key ``"{item}_{store}"``, item first, both numbers in plain decimal."""
    item_col = F.col(item) if isinstance(item, str) else item
    store_col = F.col(store) if isinstance(store, str) else store
    return F.concat(item_col.cast("string"), F.lit("_"), store_col.cast("string"))

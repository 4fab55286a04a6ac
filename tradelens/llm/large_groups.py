"""Joining rows with what is known of their group, where one group may hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most this many groups can hold so large a part of all rows each.
PARTS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str) -> DataFrame:
    """``rows`` joined with the row of ``groups`` that has the same ``keys``.

    ``groups`` has one row per group and the number of its ``rows`` in column ``size``. Groups with a
    thousandth of all rows or more are sent to every task: there are at most a thousand of those, whatever
    the data. Only rows of smaller groups are shuffled, so no task gets a large one. Both tables are read
    several times, so pass stored ones.
    """
    keys = list(keys)
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * PARTS >= total
    large = F.broadcast(groups.where(is_large))
    in_large = rows.join(large, keys)
    others = rows.join(F.broadcast(large.select(*keys)), keys, "left_anti")
    return in_large.unionByName(others.join(groups.where(~is_large), keys))

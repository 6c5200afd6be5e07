"""Joins whose small side is broadcast only after its size was checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most some tens of MB for rows of a few numbers.
BROADCAST_ROWS = 2_000_000


def sized(stored: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table, marked for broadcast if it has few rows, else left to a shuffled join."""
    return F.broadcast(stored) if stored.limit(most_rows + 1).count() <= most_rows else stored

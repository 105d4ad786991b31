"""Join helpers for small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) shipped whole to every task.  A sensor registry
# row is under 100 bytes, so this bound keeps a broadcast well under 100 MB.
BROADCAST_ROWS = 1_000_000


def dimension(dim: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored dimension for broadcast when its row count is within bounds.

    The count reads only Parquet footers for a stored table.  A larger
    dimension stays a shuffled join, which adaptive execution may still turn
    into a broadcast from runtime sizes.
    """
    if dim.isStreaming:
        return dim
    return F.broadcast(dim) if dim.count() <= max_rows else dim

"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables below this many rows are shipped to every task instead of
# shuffling the fact table.  Alias maps and catalogs hold a few columns per
# row, so this keeps a broadcast well under a few hundred megabytes.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    Counting runs one job over the (small) dimension.  Above the bound the
    join falls back to a shuffle join, where adaptive execution still splits
    skewed keys.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df

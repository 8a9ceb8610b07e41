"""Size-checked broadcasts.

A table is broadcast only when its row count has a proven bound: the
caller passes a cheap DataFrame whose row count bounds the table (for
example the distinct tags of the article store bound any per-tag table),
and the bound is checked with a limited count. Above the limit the join
stays a shuffle join, which adaptive execution may still convert once it
has measured the real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row limit for broadcasting a dimension-sized table.
MAX_BROADCAST_ROWS = 2_000_000


def within(bound: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``bound`` has at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return bound.limit(max_rows + 1).count() <= max_rows


def broadcast_if(small: DataFrame, bounded: bool) -> DataFrame:
    """Mark ``small`` for broadcast when its bound was checked."""
    return F.broadcast(small) if bounded else small

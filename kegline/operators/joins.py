"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension-like side may have to be broadcast.
BROADCAST_MAX_ROWS = 200_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | str,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it has at
    most ``max_rows`` rows; otherwise a shuffle join (with adaptive skew
    handling) is left to the planner. ``small`` should be a stored table or a
    cheap aggregate: its size check runs one extra job."""
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)

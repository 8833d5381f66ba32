"""Scaling of reaction counts for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

# Number of reactions per display unit.
SCALE_THRESHOLD = 1000


def scaled_count(count: Column, threshold: int = SCALE_THRESHOLD) -> Column:
    """Return `count / threshold` with a minimum of 1.0; by default, 1500 scales to 1.5."""
    return greatest(lit(1.0), count / threshold)

"""Money columns: integer cents in, exact 2-place dollars out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents_to_dollars(col: Column | str, scale: int = 2) -> Column:
    """Cents to dollars as ``decimal(16, scale)``, exactly (no float on the way)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(18,0)") / F.lit(100)).cast(f"decimal(16,{scale})")

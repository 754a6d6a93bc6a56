"""Size checks before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most bytes we hint as a broadcast side; beyond it the join is left to the planner.
BROADCAST_BYTES = 256 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint ``df`` as a broadcast side only after measuring it; larger inputs go through a normal join.

    Rows are measured as JSON text, which is longer than their binary form for all but the smallest numbers.
    The measured frame is cached so the join reuses it instead of recomputing its lineage.  A small one is then checkpointed:
    cached frames built on each other repeat their plans in every later plan, which fills the driver's memory.
    """
    mine = not df.is_cached
    df = df.persist()
    size = df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] if df.columns else 0
    if (size or 0) > max_bytes:
        return df
    small = df.checkpoint()
    if mine:
        df.unpersist()
    return F.broadcast(small)

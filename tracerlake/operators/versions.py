"""Current versions in append-only tables.

Loads append and never deduplicate, so a key may hold several versions. The
current one has the greatest ``last_updated`` (null ranks lowest). This is a
``max_by`` aggregation keyed by the table key: it combines partially on each
executor before the shuffle, so a key holding a large share of rows costs one
partial row per partition, never a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "last_updated") -> DataFrame:
    """One row per key with the greatest ``order_col``; ties pick any one row."""
    cols = df.columns
    # Null order values rank lowest; a row with a null order wins only when the
    # key has no other row.
    rank = F.struct(F.col(order_col).isNotNull().alias("known"), F.col(order_col).alias("at"))
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), rank).alias("row"))
            .select("row.*"))

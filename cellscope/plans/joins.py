"""Join strategy helpers.

A side is broadcast only after its row count has been measured and found
below a limit; otherwise the join is left to a shuffle, where adaptive query
execution splits skewed partitions (one dataset may hold a large share of all
rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold.  Broadcast tables here are narrow (a key and
# a few short columns), so this keeps them to tens of megabytes.
BROADCAST_ROW_LIMIT = 2_000_000
# Bytes a broadcast side may hold when its row width is known.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# A key is heavy when it holds more than one in this many rows.
HEAVY_SHARE = 1_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
                       bound: int | None = None, row_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``limit`` rows, or —
    when the width of a row is known (``row_bytes``) — at most
    ``BROADCAST_BYTE_LIMIT`` bytes.

    ``bound`` is a known upper bound of the row count (for example the size of
    the table ``df`` was aggregated from); when given, no counting job runs.
    """
    rows = bound if bound is not None else df.count()
    if row_bytes:
        limit = BROADCAST_BYTE_LIMIT // row_bytes
    return F.broadcast(df) if rows <= limit else df


def join_on_heavy_key(rows: DataFrame, side: DataFrame, key: str, how: str = "inner",
                      byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Join ``rows`` with the unique ``key`` of ``side``, whatever the size of ``side``.

    A side of up to ``byte_limit`` bytes is broadcast.  Of a larger one, only the entries
    of heavy keys are: those that hold more than a thousandth of ``rows``, so fewer than a
    thousand.  Their rows stay where they are; all others are shuffled, and no
    task gets more than a small share.  ``how`` is ``inner`` or ``left``.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct(*side.columns))))
    if (side.agg(size.alias("bytes")).first()["bytes"] or 0) <= byte_limit:
        return rows.join(F.broadcast(side), key, how)
    total = rows.count()
    heavy = side.join(F.broadcast(rows.groupBy(key).count().where(F.col("count") * HEAVY_SHARE > total).select(key)),
                      key, "left_semi")
    values = [c for c in side.columns if c != key]
    placed = rows.join(F.broadcast(heavy.select(key, F.struct(*values).alias("_side"))), key, "left")
    found = placed.where(F.col("_side").isNotNull()).select(*rows.columns, "_side.*")
    rest = placed.where(F.col("_side").isNull()).drop("_side").join(side, key, how)
    return found.unionByName(rest.select(*found.columns))

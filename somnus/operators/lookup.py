"""Joins against lookup tables with a checked size bound.

A lookup side is broadcast only after measuring it against limits of rows and
bytes (reading at most limit + 1 rows); beyond either the join stays a shuffle
join and adaptive execution decides at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DEFAULT_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20
_DECISIONS: dict = {}


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The decision is remembered per logical plan, so a lookup used in several
    joins of one job is counted once.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``MAX_BROADCAST_BYTES`` as text."""
    key = (df.semanticHash(), max_rows)
    known = _DECISIONS.get(key)
    if known is None or not known[0].sameSemantics(df):  # different plans can share a hash
        if len(_DECISIONS) > 1024:
            _DECISIONS.clear()
        size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
        rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), size).first()
        known = _DECISIONS[key] = df, rows <= max_rows and (size or 0) <= MAX_BROADCAST_BYTES
    return known[1]


def lookup_key(rows: DataFrame, dim: DataFrame, natural_key: str, surrogate: str,
               row_key: str | None = None, broadcast_rows: int | None = None) -> DataFrame:
    """Attach ``surrogate`` from ``dim`` by exact equality of the natural key.

    Every matching dimension row yields a row (duplicates multiply), a missing
    or null key gives a null surrogate, as a left join does.
    """
    row_key = row_key or natural_key
    side = dim.select(F.col(natural_key).alias("_lk"), F.col(surrogate))
    if broadcast_rows:
        side = bounded_broadcast(side, broadcast_rows)
    return (rows.join(side, rows[row_key] == side["_lk"], "left").drop("_lk"))

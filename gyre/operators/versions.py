"""Current version of re-delivered documents.

Landed documents arrive more than once; the current version of a key is the
row with the latest ``landed_at``, ties broken by the given columns (ascending,
nulls first) and then by a hash of the whole row so the choice never depends
on arrival order. The reduction is one aggregation on the key: ``min_by`` is
combined map-side, so a key re-delivered a huge number of times never lands
whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LAST = 2**63 - 1


def current_version(df: DataFrame, key: str, tie_breaks: list[str],
                    extra: dict[str, Column] | None = None) -> DataFrame:
    """The current row of each ``key`` (all columns), plus ``extra`` aggregates by name.

    ``extra`` maps output names to aggregates over all rows of the key, such
    as the number of copies.
    """
    ordering: list[Column] = [F.coalesce(-F.unix_micros("landed_at"), F.lit(_LAST)).alias("_l")]
    for i, c in enumerate(tie_breaks):
        ordering += [F.col(c).isNotNull().alias(f"_t{i}n"), F.col(c).alias(f"_t{i}")]
    ordering.append(F.xxhash64(*[F.col(c) for c in df.columns]).alias("_h"))
    extra = extra or {}
    aggs = [F.min_by(F.struct(*[F.col(c) for c in df.columns]), F.struct(*ordering)).alias("_row")]
    aggs += [c.alias(name) for name, c in extra.items()]
    return df.groupBy(key).agg(*aggs).select("_row.*", *extra)
